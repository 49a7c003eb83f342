"""Reader for LDIF (RFC 2849), the text export format of directory servers and their tools."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from musterbook.functions.entries import ATTRIBUTES, attribute
from musterbook.functions.sql import text_literal
from musterbook.operators.projection import with_pushdown_barrier

KEY_ATTRIBUTE = ATTRIBUTES["username"]

# The directory's update sequence number for an entry's last change.
_SEQUENCE_ATTRIBUTE = "uSNChanged"

# Matches "name:: base64" or "name: text". URL values ("name:< url") are rejected.
_VALID_LINE_PATTERN = (
    r"(?s)\A[A-Za-z0-9][A-Za-z0-9;.-]*:(: *[A-Za-z0-9+/]*={0,2}|(?![:<]).*)\z"
)

# A record ends at a blank line, or at the next "dn:" line if the blank line is missing.
_RECORDS_EXPR = r"explode(split(value, r'(?i)\r?\n(\r?\n|(?=dn:))')) AS record"

_LINES_EXPR = r"""filter(
    split(regexp_replace(record, r'\r?\n ', ''), r'\r?\n|\r\z'),
    line -> line != '' AND NOT startswith(line, '#'))"""
_LINES_WITHOUT_VERSION_EXPR = f"filter({_LINES_EXPR}, (line, at) -> at > 0 OR line NOT RLIKE '(?i)^version: *1 *$')"

_VALUE_EXPR = """if(pair.encoded,
    coalesce(try_validate_utf8(string(try_to_binary(pair.text, 'base64'))), pair.text),
    pair.text)"""

_PAIRS_EXPR = """transform(lines, line -> struct(
    substring_index(line, ':', 1) AS name,
    lower(substring_index(line, ':', 1)) AS folded,
    substr(line, instr(line, ':') + 1, 1) = ':' AS encoded,
    regexp_replace(line, '^[^:]*::? *', '') AS text))"""


def read_ldif(
    spark: SparkSession,
    path: str,
    key_attribute: str = KEY_ATTRIBUTE,
    attributes: Iterable[str] = (),
) -> DataFrame:
    """Parse LDIF files into one row per record, with the text of corrupt ones in ``unreadable``.

    Only comments and the version line are skipped. A record is corrupt if it does not start with
    ``dn:`` or has a malformed line; its key is still extracted if present.

    Attribute names are case-insensitive. Those used by the mirror or listed in ``attributes`` get
    their canonical casing, and others keep the casing of their first occurrence. Multi-valued
    attributes are joined with newlines, and binary values stay base64-encoded. ``seq`` is the
    entry's ``uSNChanged``, or a hash of the entry if that was not exported. Files are split on
    blank lines, so large ones are read in parallel.
    """
    known_names = ("dn", _SEQUENCE_ATTRIBUTE, *ATTRIBUTES.values(), *attributes)
    canonical_names = {name.lower(): name for name in (key_attribute, *known_names)}
    names_expr = f"map({', '.join(text_literal(part) for pair in canonical_names.items() for part in pair)})"
    values_expr = (
        f"transform(filter(pairs, pair -> pair.folded = folded), pair -> {_VALUE_EXPR})"
    )
    attrs_expr = rf"""map_from_entries(transform(array_distinct(pairs.folded), folded -> struct(
        coalesce({names_expr}[folded], pairs[int(array_position(pairs.folded, folded)) - 1].name),
        array_join({values_expr}, '\n'))))"""

    first_line = spark.read.text(path, lineSep="\n").first()
    record_separator = (
        "\n\r\n" if first_line and first_line.value.endswith("\r") else "\n\n"
    )
    records_df = spark.read.text(path, lineSep=record_separator).selectExpr(
        _RECORDS_EXPR
    )
    lines_df = with_pushdown_barrier(
        records_df, lines=_LINES_WITHOUT_VERSION_EXPR
    ).filter("size(lines) > 0")
    pairs_df = with_pushdown_barrier(lines_df, pairs=_PAIRS_EXPR)
    is_valid_expr = f"pairs[0].folded = 'dn' AND forall(lines, line -> line RLIKE r'{_VALID_LINE_PATTERN}')"
    return with_pushdown_barrier(pairs_df, attrs=attrs_expr).selectExpr(
        f"coalesce(try_cast({attribute(_SEQUENCE_ATTRIBUTE)} AS BIGINT), xxhash64(lines)) AS seq",
        f"{attribute(canonical_names[key_attribute.lower()])} AS entry_key",
        "attrs",
        f"if({is_valid_expr}, NULL, record) AS unreadable",
    )
