"""SQL expressions for issue tracker data."""

from datetime import date

from musterbook.functions.dates import hours_between
from musterbook.functions.sql import date_literal

# Issues with a security level are hidden from views and reports.
VISIBLE = "(security IS NULL)"
OPEN = "(resolution IS NULL)"

# Null if the resolution date is missing or earlier than the creation date.
RESOLUTION_HOURS = (
    f"if(resolutiondate >= created, {hours_between('created', 'resolutiondate')}, NULL)"
)

# Predicates for tracker record types.
ATTACHMENT = "(source_table = 'fileattachment')"
COMMENT = "(source_table = 'jiraaction')"
EDIT = "(source_table = 'changegroup')"
WORKFLOW_RUN = "(source_table = 'os_wfentry')"

GIBIBYTE = 1 << 30


def past_due(as_of: date) -> str:
    """Return a predicate matching issues due before the start of ``as_of``."""
    return f"(duedate < CAST({date_literal(as_of)} AS TIMESTAMP_NTZ))"


def exact_sum(amount: str) -> str:
    """Sum 64-bit integers as decimals to avoid overflow."""
    return f"sum(CAST({amount} AS DECIMAL(28, 0)))"


def round_to_gibibytes(size_bytes: str) -> str:
    """Round bytes to the nearest GiB (ties away from zero) using integer arithmetic."""
    return f"(({size_bytes} + if({size_bytes} < 0, -1, 1) * {GIBIBYTE // 2}) DIV {GIBIBYTE})"
