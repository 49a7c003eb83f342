"""Primary-key and not-null checks, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from musterbook.functions.sql import exprs

MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when a table violates a primary-key or not-null constraint."""


def find_constraint_violations(
    df: DataFrame, key: str, required_cols: Sequence[str]
) -> DataFrame:
    """Return ``(rule, key, n)`` per violated rule and key, where ``n`` counts the offending rows.

    The rules are ``duplicate_key`` and ``null_<column>`` for each required column.
    """
    rules = {
        "duplicate_key": f"if(count({key}) > 1, count({key}), 0)",
        **{f"null_{column}": f"count_if({column} IS NULL)" for column in required_cols},
    }
    return (
        df.groupBy(key)
        .agg(*exprs(*(f"{count_sql} AS {rule}" for rule, count_sql in rules.items())))
        .filter(" OR ".join(f"{rule} > 0" for rule in rules))
        .unpivot(key, list(rules), "rule", "n")
        .filter("n > 0")
        .select("rule", key, "n")
    )


def require_constraints(
    df: DataFrame, key: str, required_cols: Sequence[str] = ()
) -> None:
    """Raise ``ConstraintError`` on duplicate keys, null keys or nulls in ``required_cols``."""
    violations = find_constraint_violations(df, key, [key, *required_cols])
    examples = violations.orderBy("rule", key).take(MAX_ERROR_EXAMPLES)
    if examples:
        details = "; ".join(
            f"{rule} on {n} row(s) of {key} {value!r}" for rule, value, n in examples
        )
        raise ConstraintError(f"refusing to store the table: {details}")
