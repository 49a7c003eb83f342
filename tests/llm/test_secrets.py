"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest

from musterbook.llm.corpus import read_table
from musterbook.llm.secrets import (
    AllowList,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    random_text,
    with_conflicting_columns,
)

HEX_SECRET = "9f3a07c1e5b2d8460fa7c3e1"
RANDOM_SECRET = "q7ZpK2vXw9LmT4cRb8NyHd3F"
AWS_ACCESS_KEY = "AKIA" + "Q7" * 8


def extract_secrets(text, **options):
    return [
        (kind, text[start:end]) for kind, start, end in find_secrets(text, **options)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("𠮷 API_Key' :  'hunter2' passwd=short", [("assign", "hunter2")]),
        ("token=token:abcdefg", []),
        ("paſſword=abcdefg toKen=abcdefg", []),
        (f'token = "{HEX_SECRET}"', [("assign", HEX_SECRET), ("hex", HEX_SECRET)]),
        (
            f"{HEX_SECRET[1:]} {AWS_ACCESS_KEY[:-1]} x{AWS_ACCESS_KEY}",
            [("access", AWS_ACCESS_KEY)],
        ),
        (f"Bearer {RANDOM_SECRET}.", [("entropy_base64", RANDOM_SECRET)]),
        (HEX_SECRET.upper(), [("entropy_hex", HEX_SECRET.upper())]),
        (f"commit {HEX_SECRET}", [("hex", HEX_SECRET)]),
    ],
)
def test_detects_known_patterns_and_high_entropy_strings(text, expected):
    assert extract_secrets(text) == expected


def test_sliding_window_detects_key_in_low_entropy_padding():
    padded = "Z" * 200 + RANDOM_SECRET + "Z" * 200
    assert extract_secrets(padded) == [("entropy_base64", padded)]


@pytest.mark.parametrize(
    "text",
    [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "AbstractSingletonProxyFactoryBean getHTTPResponseByJobQueue",
        "src/main/java/org/v2/Quickly_Fixed-Problem",
        "THEQUICKBROWNFOXJUMPSOVERTHELAZYDOG 31415926535897932384626",
        f"{string.ascii_letters}{string.digits}+/ exampleQuickBrownFoxJumpingFactory",
        "3F2504E0-4f89-41D3-9a0c-0305E82C3301",
        f"sha256: {HEX_SECRET.upper()} data:image/png;base64,{RANDOM_SECRET} {RANDOM_SECRET}EXAMPLE",
    ],
)
def test_benign_strings_are_not_flagged(text):
    assert extract_secrets(text) == []


@pytest.mark.parametrize(
    "path", ["/services/T12345678/", "/samples/", "resampler_", "xxxxxxxx-"]
)
def test_detects_key_adjacent_to_benign_substring(path):
    for text in (f"https://hooks.test{path}{RANDOM_SECRET}", f"{RANDOM_SECRET}{path}"):
        assert any(RANDOM_SECRET in value for _, value in extract_secrets(text))


def test_known_patterns_match_reference_regexes(spark, sample_dir):
    patterns = {
        "assign": r"""(?ai)(?:passw(?:or)?d|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        "access": "(AKIA[A-Z0-9]+)",
        "hex": "([0-9a-f]+)",
    }
    rng = random.Random(3)
    min_lengths = {"assign": 6, "access": 20, "hex": 24}
    fragments = [
        *" \n:=\"'é𠮷.",
        "Token",
        "api_key",
        "PASSWD=",
        "AKIA",
        "Q7Q7Q7Q7",
        "a1b",
        HEX_SECRET[:12],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(fragments, k=40))) for n in range(4000)),
    ]
    sample_df = read_table(spark, sample_dir, "documents").select(
        "doc_id", "text", "source"
    )
    docs_df = (
        documents(spark, rows).union(sample_df).selectExpr("*", "text AS original")
    )
    for row in redact_secrets(docs_df).collect():
        expected = (
            (kind, *match.span(1))
            for kind, pattern in patterns.items()
            for match in re.finditer(pattern, row.original or "")
            if len(match[1]) >= min_lengths[kind]
        )
        actual = [span for span in row.secrets if span.kind in patterns]
        assert actual == sorted(expected, key=lambda span: span[1])


def test_custom_allow_list_replaces_default():
    assert (
        extract_secrets(RANDOM_SECRET, allowed=AllowList(candidates=("^q7Z.*",))) == []
    )
    assert extract_secrets(f"sha256: {RANDOM_SECRET}", allowed=AllowList()) == [
        ("entropy_base64", RANDOM_SECRET)
    ]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_detects_random_keys_with_high_recall(alphabet):
    rng = random.Random(1)
    assert (
        sum(
            bool(extract_secrets("".join(rng.choices(alphabet, k=32))))
            for _ in range(1000)
        )
        >= 970
    )


def test_incremental_entropy_matches_full_recomputation():
    text = "".join(random.Random(2).choices("aaabbcdefg", k=300))
    distributions = (
        [n / 20 for n in Counter(text[i : i + 20]).values()] for i in range(281)
    )
    expected = [
        -sum(prob * math.log2(prob) for prob in probs) for probs in distributions
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


def test_redacts_secrets_and_leaves_edge_case_rows_unchanged(spark):
    long_text = random_text(1, 50_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f'é secret="{HEX_SECRET}.x" {long_text} {RANDOM_SECRET}', "a"),
        (2, "ToKeN:abcdef", "a"),
    ]
    redacted_df = redact_secrets(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (1, f'é secret="[REDACTED]" {long_text} [REDACTED]', "a"),
        (2, "ToKeN:[REDACTED]", "a"),
    ]
    assert sorted_tuples(row[:3] for row in redacted_df.collect()) == sorted_tuples(
        EDGE_CASE_ROWS + expected
    )
    assert (
        redact_secrets(redacted_df)
        .filter("size(secrets) > 0 OR _found != 'mine'")
        .isEmpty()
    )
