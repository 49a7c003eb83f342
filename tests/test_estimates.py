"""Tests that approximate results stay within their documented error bounds."""

import math

import pytest

from musterbook.definitions import load_sql_definition
from musterbook.directory.profiling import approx_noisy_accounts
from tests.support.compare import run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def get_exact_rows(data_dir, definition_name):
    return run_sql(data_dir, load_sql_definition(definition_name))[1]


def assert_close(estimate, exact):
    assert estimate >= 1
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_finds_noisy_accounts(reported_rows, exact_counts):
    total = sum(exact_counts.values())
    assert {name for name, count in exact_counts.items() if count >= 0.005 * total} <= {
        row.username for row in reported_rows
    }
    for username, estimate, total_rows in reported_rows:
        assert total_rows == total
        assert exact_counts[username] >= 0.0025 * total
        assert abs(estimate - exact_counts[username]) <= 0.0025 * total


def test_finds_noisy_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "if(id % 200 = 0, 'just in', if(id % 410 = 1, 'just out', string(id)))"
    feed_df = spark.range(0, 400_000, 1, 12).selectExpr(
        f"{key_expr} AS entry_key", "map('c', 'SE') AS attrs"
    )
    exact_counts = {"just in": 2000, "just out": 976}
    exact_counts |= dict.fromkeys(range(400_000 - sum(exact_counts.values())), 1)
    assert_finds_noisy_accounts(approx_noisy_accounts(feed_df).collect(), exact_counts)
