"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

_SYLLABLES = "ba co di fu ge ha ji ko lu me ni po ra su té vi".split()
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """key _key _key_ _hash _words _lines _windows _first _leaked _found _row _own _above
    _template kept n_words removed removed_lines secrets fingerprint score length block host
    license original changed personal_data spans sign mask part layer words text_hash position
    initial edit fault""".split()


def random_text(seed, num_words):
    """Generate ``num_words`` random words; different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def documents(spark, rows):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    records = [dict(zip(_DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, _DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df):
    """Add ``CONFLICTING_COLUMNS``, plus columns with unusual names and nested types."""
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS),
        "map('a', array(1.5)) AS `meta.data, etc`",
        "named_struct('at', TIMESTAMP '2024-03-10 12:00:00Z') AS Fetched",
    )


def sorted_tuples(rows):
    return sorted((tuple(row) for row in rows), key=repr)


EDGE_CASE_ROWS = [
    (100, None, None),
    (101, "", "a"),
    (102, " \t\n\r\x0b\x0c", "a"),
    (103, "one", None),
    (104, "ÉCOLE École école \x1c 𠮷野家 \x00 İ", "a"),
    (None, random_text("no id", 80), "a"),
    (None, random_text("no id either", 80), None),
    (None, None, None),
    (105, random_text("twice", 70), "a"),
    (105, random_text("twice", 70), "a"),
    (106, random_text("one id", 60), "b"),
    (106, random_text("two texts", 60), "b"),
    (-(2**63), random_text("least", 60), "b"),
    (2**63 - 1, random_text("least", 60), "b"),
    (107, "\n".join(random_text(f"long {line}", 20) for line in range(3000)), "b"),
]
