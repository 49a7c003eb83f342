"""Reconstruct account history from the change feed, since the mirror holds only current state.

No deduplication is needed: a duplicate entry sorts right after its original and changes no state.
"""

from pyspark.sql import DataFrame

from musterbook.directory.entries import filter_dated_entries
from musterbook.functions.dates import month_of
from musterbook.functions.entries import ENTRY_ORDER
from musterbook.functions.sql import exprs
from musterbook.operators.ordered import with_ordered_columns

HISTORY_COLUMNS = ("title", "department", "managerdn", "is_active")


def with_previous_values(entries: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous_NAME`` with each column's last value from the account's earlier entries."""
    previous_columns = {f"previous_{name}": name for name in columns}
    return with_ordered_columns(
        entries, "username", ENTRY_ORDER, previous=previous_columns
    )


def account_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's title, department, manager and status."""
    entries_df = filter_dated_entries(feed).selectExpr(
        "username", *ENTRY_ORDER, "changed", *HISTORY_COLUMNS
    )
    change_condition = " OR ".join(
        f"({name} IS NOT NULL AND {name} IS DISTINCT FROM previous_{name})"
        for name in HISTORY_COLUMNS
    )
    forward_fill_exprs = (
        f"coalesce({name}, previous_{name}) AS {name}" for name in HISTORY_COLUMNS
    )
    state_changes_df = (
        with_previous_values(entries_df, *HISTORY_COLUMNS)
        .filter(change_condition)
        .selectExpr(
            "username", *ENTRY_ORDER, "changed AS valid_from", *forward_fill_exprs
        )
    )
    versions_df = with_ordered_columns(
        state_changes_df,
        "username",
        ENTRY_ORDER,
        following={"valid_to": "valid_from"},
        position="version",
    )
    return versions_df.selectExpr(
        "username",
        "int(version) AS version",
        "seq",
        "valid_from",
        "valid_to",
        *HISTORY_COLUMNS,
    )


def department_transfers(feed: DataFrame) -> DataFrame:
    """Count transfers and distinct accounts by month, source department and target department."""
    entries_df = filter_dated_entries(feed).filter("department != ''")
    entries_df = entries_df.selectExpr(
        "username", *ENTRY_ORDER, "changed", "department"
    )
    return (
        with_previous_values(entries_df, "department")
        .filter("department != previous_department")
        .selectExpr(
            f"{month_of('changed')} AS month",
            "previous_department AS from_department",
            "department AS to_department",
            "username",
        )
        .groupBy("month", "from_department", "to_department")
        .agg(*exprs("count(*) AS transfers", "count(DISTINCT username) AS accounts"))
    )
