"""Generate training data for the PII tagger without manual annotation.

Corpus excerpts are weakly labelled with the PII regexes. Synthetic values, including formats that
the regexes miss, are then inserted between words, along with unlabelled hard negatives.
"""

import random
import re
import string
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from musterbook.llm.corpus import bounded_sample, document_key, text_or_empty
from musterbook.llm.personal_data import (
    is_valid_match,
    luhn_checksum,
    find_pattern_matches,
)
from musterbook.llm.span_tagger import SPANS_SCHEMA

# Templates per PII type; None holds hard negatives. Placeholders: N digit, O octet (0-255),
# H up to four hex digits, W word, M email local part, T top-level domain, P punctuation.
PII_TEMPLATES = {
    "email": (
        *("M@W.T", "M@WN.W.T", "M@W-W.T", "M @ W.T"),
        *("M[at]W.T", "M(at)W.T", "M [at] W [dot] T", "M (at) W (dot) T"),
    ),
    "ip": ("O.O.O.O", "O.O.O.O", "O[.]O[.]O[.]O", "2NNN:H:H:H:H:H:H:H", "2NNN:H::H:H"),
    "card": (
        *("NNNNNNNNNNNNNNNN", "NNNN NNNN NNNN NNNN", "NNNN-NNNN-NNNN-NNNN"),
        *("NNNN.NNNN.NNNN.NNNN", "NNNN NNNNNN NNNNN"),
    ),
    "phone": (
        *("+N (NNN) NNN-NNNN", "+NN NN NNNN NNNN", "+NNNNNNNNNNN", "(NNN) NNN-NNNN"),
        *(
            "NNN-NNN-NNNN",
            "NNN.NNN.NNNN",
            "0NN NNNN NNNN",
            "0N NN NN NN NN",
            "0NNN/NNNNNNN",
        ),
    ),
    None: (
        *(
            "20NN-0N-NN",
            "NN.NN.20NN",
            "NN/NN/19NN",
            "NN:NN:NN",
            "20NN-NN-NN NN:NN",
            "19NN-20NN",
        ),
        *(
            "O",
            "O O O",
            "(20NN)",
            "O.N",
            "vN.O.N",
            "$O,NNN.NN",
            "O NNN NNN",
            "O%",
            "N.NNNNNNNNN",
        ),
        *(
            "1NNNNNNNNN",
            "978-N-NNN-NNNNN-N",
            "HHHHHHHHHH",
            'W = "HHHHHHHH"',
            "HH-H-H-H-HHH",
        ),
        *(
            "@W",
            "W @ O",
            "www.W.T",
            "https://W.T/W",
            "W.W(W)",
            "W::W",
            "[W]",
            "(W)",
            "at W",
        ),
        *("WPPP", "P", "PWP", "WPW"),
    ),
}

_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "io", "info", "co.uk")
_EXCERPT_CHARS = 140


def generate_labelled_examples(
    documents: DataFrame, num_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Return ``num_examples`` rows of ``text`` and ``spans``, from at most that many excerpts.

    Sampling favours documents with a digit or ``@``, and takes the excerpt around the first one.
    Synthetic text fills in when the corpus is small or empty.
    """
    anchor_expr = "regexp_instr(text, '[0-9@]')"
    start_expr = f"if(sign > 0, sign - {_EXCERPT_CHARS // 3}, pmod(xxhash64(text), length(text) + 1))"
    candidates_df = (
        documents.select(
            text_or_empty().alias("text"), xxhash64(document_key()).alias("hash")
        )
        .selectExpr("*", f"{anchor_expr} AS sign")
        .selectExpr(
            f"substr(text, greatest({start_expr}, 1), {_EXCERPT_CHARS}) AS excerpt",
            "shiftrightunsigned(hash, if(sign > 0, 2, 0)) AS hash",
        )
    )
    sample = bounded_sample(candidates_df, col("hash"), num_examples)
    rng = random.Random(seed)
    # Drop the first and last words, which may be truncated.
    excerpts = [
        text.partition(" ")[2].rpartition(" ")[0]
        for text in sample["excerpt"].to_pylist()
    ]
    excerpts += [
        fill_template("W W W, W W W W. W W W W W W W", rng)
        for _ in range(num_examples // 10 + 1)
    ]
    rows = [
        _build_example(excerpt, rng)
        for excerpt in islice(cycle(excerpts), num_examples)
    ]
    table = pa.Table.from_pylist(rows)
    return documents.sparkSession.createDataFrame(
        table, f"text string, spans {SPANS_SCHEMA}"
    )


def generate_fake_value(pii_type: str | None, rng: random.Random) -> str:
    """Generate a random value from one of the ``PII_TEMPLATES`` for ``pii_type``."""
    value = fill_template(rng.choice(PII_TEMPLATES[pii_type]), rng)
    if pii_type == "card":
        digits = [*map(int, re.findall("[0-9]", value[:-1])), 0]
        return value[:-1] + str(-luhn_checksum(digits) % 10)
    return value


def fill_template(template: str, rng: random.Random) -> str:
    """Replace each placeholder in ``template`` with a random value."""

    def expand_placeholder(char: str) -> str:
        match char:
            case "N":
                return rng.choice(string.digits)
            case "O":
                return str(rng.randrange(rng.choice((20, 256, 256))))
            case "H":
                return f"{rng.getrandbits(rng.choice((8, 16, 16))):x}"
            case "W":
                word = "".join(
                    rng.choices(string.ascii_lowercase + "aeté", k=rng.randint(2, 9))
                )
                return word.title() if rng.random() < 0.15 else word
            case "M":
                return fill_template(
                    rng.choice(("W", "W.W", "W_W", "WNN", "W.NN")), rng
                )
            case "T":
                return rng.choice(_TOP_LEVEL_DOMAINS)
            case "P":
                return rng.choice(string.punctuation)
        return char

    return "".join(map(expand_placeholder, template))


def _build_example(excerpt: str, rng: random.Random) -> dict:
    tokens, offset = [], 0
    for pii_type, start, end in sorted(
        find_pattern_matches(excerpt), key=lambda span: span[1]
    ):
        value = excerpt[start:end]
        # The tagger only learns the card number format; the check digit is validated later.
        if start >= offset and (
            is_valid_match(pii_type, value) or re.fullmatch("[0-9]{16}", value)
        ):
            tokens += [
                *((word, None) for word in excerpt[offset:start].split()),
                (value, pii_type),
            ]
            offset = end
    tokens += [(word, None) for word in excerpt[offset:].split()]
    for pii_type in (None, None, *rng.choices(list(PII_TEMPLATES), k=2)):
        tokens.insert(
            rng.randint(0, len(tokens)), (generate_fake_value(pii_type, rng), pii_type)
        )

    text, spans = "", []
    for value, pii_type in tokens:
        wrapper = rng.choice(
            ("{},", "{}.", "({})", "<{}>", '"{}"', "W:{}", "W={}", "{};", "{}?")
        )
        prefix, suffix = (
            fill_template(wrapper, rng) if rng.random() < 0.2 else "{}"
        ).split("{}")
        start = len(text) + len(prefix)
        spans += [{"kind": pii_type, "start": start, "end": start + len(value)}] * bool(
            pii_type
        )
        text += f"{prefix}{value}{suffix} "
    return {"text": text[:-1], "spans": spans}
