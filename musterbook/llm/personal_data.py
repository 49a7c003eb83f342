"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regexes match the common formats. A trained character-level ``span_tagger`` detects the rest:
national phone formats, obfuscated addresses, or numbers not delimited from adjacent ones.
Constraints that the model cannot learn, such as check digits, are validated afterwards.
"""

import ipaddress
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from musterbook.llm.arrays import slice_by_bytes
from musterbook.llm.corpus import unique_column_name, text_or_empty
from musterbook.llm.span_tagger import SPANS_SCHEMA, TAGGING_BATCH_BYTES, Tagger

Span = tuple[str, int, int]

# Regexes for the common format of each PII type.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PATTERNS = {
    "email": rf"{_EMAIL_LOCAL_CHAR}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PII_TYPES = tuple(_PATTERNS)
# Avoid quadratic retries: a match that fails at the start of a run also fails anywhere inside it.
_START_BOUNDARIES = {"email": f"(?<!{_EMAIL_LOCAL_CHAR})", "ip": "(?<![0-9])"}
_IN_NUMBER = re.compile("(?<=[0-9])[0-9]")


def redact_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return every input row with PII in ``text`` replaced by a marker such as ``[EMAIL]``.

    Adds a ``personal_data`` column of ``(kind, start, end, learned)`` spans, with code point
    offsets into the original text, sorted by start and then by ``PII_TYPES`` order. Valid regex
    matches are always included. A tagger span (``learned``) is included if it is valid, covers new
    characters and does not split a number. Overlapping spans share the first span's marker. Null
    text stays null and has no spans. Rows are processed independently, without a shuffle; see
    ``corpus`` for other edge cases.
    """
    findings_schema = DataType.fromDDL(
        f"spans {SPANS_SCHEMA[:-2]}, learned: boolean>>, redacted string"
    )

    @arrow_udf(findings_schema)
    def scan(texts: pa.Array) -> pa.Array:
        predicted_spans = defaultdict(list)
        for batch_slice in slice_by_bytes(texts, TAGGING_BATCH_BYTES):
            for row_index, *span in tagger.spans(texts[batch_slice]):
                predicted_spans[batch_slice.start + row_index].append(span)
        # Prefilter rows: every pattern requires a digit or an "@".
        candidate_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist()
        results = [([], None)] * len(texts)
        for row_index in {*candidate_indices, *predicted_spans}:
            text = texts[row_index].as_py()
            if findings := _find_pii_spans(text, predicted_spans[row_index]):
                results[row_index] = (findings, _redact_spans(text, findings))
        return pa.array(results, to_arrow_type(findings_schema))

    temp_name = unique_column_name(documents, "found")
    # Mark the UDF nondeterministic so a downstream filter on its result does not re-evaluate it.
    scanned_df = documents.withColumn(
        temp_name, scan.asNondeterministic()(text_or_empty())
    )
    findings_col = col(temp_name)
    columns = {
        "text": coalesce(findings_col["redacted"], "text"),
        "personal_data": findings_col["spans"],
    }
    return scanned_df.withColumns(columns).drop(temp_name)


def find_pattern_matches(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches for each PII type, without validation."""
    for pii_type, pattern in _PATTERNS.items():
        regex = re.compile(pattern)
        boundary_regex = re.compile(_START_BOUNDARIES.get(pii_type, "") + pattern)
        end = 0
        while match := regex.match(text, end) or boundary_regex.search(text, end):
            end = match.end()
            yield pii_type, match.start(), end


def is_valid_match(pii_type: str, value: str) -> bool:
    """Return whether the deobfuscated value is valid for its type. Unknown types always pass."""
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    deobfuscated = re.sub(
        r" ?[\[(](?:dot|\.)[\])] ?", ".", re.sub(r" ?[\[(]at[\])] ?| @ ", "@", value)
    )
    match pii_type:
        case "email":
            return bool(re.fullmatch(r"[^\s@]+@[^\s@.]+(?:\.[^\s@.]+)+", deobfuscated))
        case "ip":
            return _is_ipv6_address(deobfuscated)
        case "card":
            return 14 <= len(digits) <= 19 and luhn_checksum(digits) % 10 == 0
        case "phone":
            return 10 <= len(digits) <= 15 and bool(
                re.fullmatch(r"\+?[ ()./0-9-]+", value)
            )
    return True


def luhn_checksum(digits: list[int]) -> int:
    """Return the Luhn sum, which is a multiple of ten for a valid card number."""
    return sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )


def _is_ipv6_address(value: str) -> bool:
    if ipv4_match := re.fullmatch(r"\.".join(["(?=[0-9])0*+([0-9]{0,3})"] * 4), value):
        return all(int(octet or 0) <= 255 for octet in ipv4_match.groups())
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _find_pii_spans(
    text: str, predicted_spans: Iterable[Span]
) -> list[tuple[str, int, int, bool]]:
    findings, covered = [], bytearray(len(text))
    aligned_spans = (
        span
        for span in predicted_spans
        if not any(_IN_NUMBER.match(text, pos) for pos in span[1:])
    )
    for spans, learned in ((find_pattern_matches(text), False), (aligned_spans, True)):
        for pii_type, start, end in spans:
            if (not learned or 0 in covered[start:end]) and is_valid_match(
                pii_type, text[start:end]
            ):
                findings.append((pii_type, start, end, learned))
                covered[start:end] = b"\1" * (end - start)
    return sorted(
        findings, key=lambda span: (span[1], (*PII_TYPES, span[0]).index(span[0]))
    )


def _redact_spans(text: str, spans: Iterable[tuple[str, int, int, bool]]) -> str:
    parts, offset = [], 0
    for pii_type, start, end, _ in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{pii_type.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
