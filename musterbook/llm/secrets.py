"""Detect and redact credentials using known patterns and Shannon entropy.

A candidate is a long run of characters commonly used in keys. For each character class, a sliding
window scans the candidate's runs of that class, computing entropy from incrementally updated
character counts. Prose, paths and identifiers have much lower entropy than random strings of the
same class. An allow-list suppresses high-entropy false positives.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from musterbook.llm.corpus import unique_column_name, text_or_empty


class CharacterClass(NamedTuple):
    """Entropy rule: a run of ``characters`` is a secret if any window has at least ``min_entropy``
    bits per character and the run contains a match for every pattern in ``needs``."""

    name: str
    characters: str
    window: int
    min_entropy: float
    needs: tuple[str, ...]


class AllowList(NamedTuple):
    """False-positive patterns, matched within ``candidates`` or directly ``before`` them.

    The text on either side of an allow-listed substring is rescanned for candidates.
    """

    candidates: tuple[str, ...] = ()
    before: tuple[str, ...] = ()


class Span(NamedTuple):
    """Location of a secret as zero-based code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


# About 99% of random window-length strings meet each entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("base64", "A-Za-z0-9+/_-", 20, 3.6, ("[a-z]", "[A-Z]")),
    CharacterClass("base32", "A-Z0-9", 20, 3.3, ("[G-Z]", "[0-9][A-Z]+[0-9]")),
    CharacterClass("base36", "a-z0-9", 20, 3.3, ("[g-z]", "[0-9][a-z]+[0-9]")),
    CharacterClass("hex", "0-9A-Fa-f", 24, 3.0, ("[0-9]", "[A-Fa-f]")),
)

# Identifier and path tokens: words with an optional acronym prefix, short words, numbers, separators.
_NAME_PARTS = (
    "[A-Z]{0,5}[a-z]{3,}+",
    "[A-Z][a-z]{2}",
    "[A-Z][a-z](?=[A-Z][a-z]{2})",
    "(?<![A-Za-z0-9])(?:[A-Z]{1,12}+|[A-Za-z]?[a-z])[0-9]*+(?![A-Za-z])",
    "[0-9]++(?![a-z])",
    "[/_-]",
)

_ALPHABETS = (string.ascii_lowercase, string.digits + "0", "qwertyuiopasdfghjklzxcvbnm")
_SEQUENTIAL_CHAR_PATTERN = "|".join(
    f"{a}(?={b})" for alphabet in _ALPHABETS for a, b in pairwise(alphabet)
)

ALLOW_LIST = AllowList(
    candidates=(
        # UUIDs, example keys from documentation, placeholders and sequential characters.
        r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        r"^[A-Za-z0-9+/]{,33}EXAMPLE(KEY)?$",
        r"(?i)example|sample|placeholder|changeme|redacted|dummy|x{6,}",
        f"(?i)(?:{_SEQUENTIAL_CHAR_PATTERN}){{7,}}.",
        # Identifiers or paths made of words, and subresource integrity hashes.
        rf"^(?:{'|'.join(_NAME_PARTS)})++$",
        r"^sha(1|256|384|512)-[A-Za-z0-9+/]+$",
    ),
    before=(
        r"(?i)\b(commit|checksum|digest|etag|md5|sha-?(1|256|384|512))\W{1,4}",
        r";base64,",
    ),
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_CHARS = 6
_SECRET_PATTERNS = {"access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
PATTERN_KINDS = ("assign", *_SECRET_PATTERNS)

_CONTEXT_CHARS = 24
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_FINDINGS_SCHEMA = (
    "struct<spans:array<struct<kind:string,start:bigint,end:bigint>>,redacted:string>"
)


def redact_secrets(
    documents: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = ALLOW_LIST,
    marker: str = "[REDACTED]",
    whole_assignments: bool = False,
) -> DataFrame:
    """Return every input row with each secret in ``text`` replaced by ``marker``.

    Adds a ``secrets`` column of ``(kind, start, end)`` spans, with code point offsets into the
    original text, sorted by start and then by kind in this order: ``assign`` (a value assigned to a
    name like ``password``), ``access`` (a cloud access key), ``hex`` and ``entropy_<class name>``.
    Entropy spans are included only if they cover new characters, and ``allowed`` applies only to
    them. Overlapping spans share a marker. Null text stays null and has no secrets. Rows are
    processed independently, without a shuffle; see ``corpus`` for other edge cases.

    With ``whole_assignments``, an ``assign`` span and its redaction start at the variable name.
    """
    prefilter = "|".join(
        [
            _build_candidate_pattern(char_classes),
            *_SECRET_PATTERNS.values(),
            _ASSIGNMENT_PATTERN,
        ]
    )

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        # A single-pass regex prefilter rules out most texts much faster than the exact patterns.
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            text = texts[row_index].as_py()
            if findings := find_secrets(text, char_classes, allowed, whole_assignments):
                spans[row_index], redacted[row_index] = findings, _redact_spans(
                    text, findings, marker
                )
        columns = [pa.array(spans, _SPANS_ARROW_TYPE), pa.array(redacted, pa.string())]
        return pa.StructArray.from_arrays(columns, ["spans", "redacted"])

    temp_name = unique_column_name(documents, "found")
    # Mark the UDF nondeterministic so a downstream filter on its result does not re-evaluate it.
    scanned_df = documents.withColumn(
        temp_name, scan.asNondeterministic()(text_or_empty())
    )
    findings_col = col(temp_name)
    columns = {
        "text": coalesce(findings_col["redacted"], "text"),
        "secrets": findings_col["spans"],
    }
    return scanned_df.withColumns(columns).drop(temp_name)


def find_secrets(
    text: str,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = ALLOW_LIST,
    whole_assignments: bool = False,
) -> list[Span]:
    """Return the secret spans in a single text, as described in ``redact_secrets``."""
    spans = [
        Span("assign", *match.span(0 if whole_assignments else 2))
        for match in re.finditer(_ASSIGNMENT_PATTERN, text, re.ASCII)
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_CHARS
    ]
    for kind, pattern in _SECRET_PATTERNS.items():
        spans += (Span(kind, *match.span()) for match in re.finditer(pattern, text))
    covered = bytearray(len(text))
    for span in [*spans, *_find_high_entropy_spans(text, char_classes, allowed)]:
        if span.kind not in PATTERN_KINDS and 0 in covered[span.start : span.end]:
            spans.append(span)
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(spans, key=lambda span: span.start)


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, left to right, in bits per character."""
    terms = [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    counts = Counter(text[: window_size - 1])
    total = sum(terms[count] for count in counts.values())
    for outgoing, incoming in zip(text, text[window_size - 1 :], strict=False):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        yield (terms[window_size] - total) / window_size
        counts[outgoing] -= 1
        total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]


def _build_candidate_pattern(char_classes: Sequence[CharacterClass]) -> str:
    if not char_classes:
        raise ValueError("name at least one character class")
    alternatives = "|".join(f"[{char_class.characters}]" for char_class in char_classes)
    return f"(?:{alternatives}){{{min(char_class.window for char_class in char_classes)},}}"


def _find_candidates(
    text: str, candidate_regex: re.Pattern, allowed: AllowList
) -> Iterator[re.Match]:
    """Yield the candidates, or candidate substrings, that are not allow-listed."""
    pending = list(candidate_regex.finditer(text))
    while pending:
        candidate = pending.pop()
        start, end = candidate.span()
        prefix = text[max(start - _CONTEXT_CHARS, 0) : start]
        if any(re.search(rf"{pattern}\Z", prefix) for pattern in allowed.before):
            continue
        matches = (
            match
            for pattern in allowed.candidates
            for match in re.finditer(pattern, candidate[0])
        )
        allowed_spans = sorted(
            (start + match.start(), start + match.end())
            for match in matches
            if match[0]
        )
        if not allowed_spans:
            yield candidate
            continue
        for allowed_start, allowed_end in [*allowed_spans, (end, end)]:
            pending += candidate_regex.finditer(text, start, allowed_start)
            start = max(start, allowed_end)


def _find_high_entropy_spans(
    text: str, char_classes: Sequence[CharacterClass], allowed: AllowList
) -> Iterator[Span]:
    for candidate in _find_candidates(
        text, re.compile(_build_candidate_pattern(char_classes)), allowed
    ):
        offset = candidate.start()
        for char_class in char_classes:
            for match in re.finditer(
                f"[{char_class.characters}]{{{char_class.window},}}", candidate[0]
            ):
                if all(
                    re.search(pattern, match[0]) for pattern in char_class.needs
                ) and any(
                    entropy >= char_class.min_entropy
                    for entropy in window_entropies(match[0], char_class.window)
                ):
                    yield Span(
                        f"entropy_{char_class.name}",
                        offset + match.start(),
                        offset + match.end(),
                    )


def _redact_spans(text: str, spans: Sequence[Span], marker: str) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], marker]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
