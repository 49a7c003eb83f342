"""Parse raw directory entries into typed account rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.entries import (
    ATTRIBUTES,
    DISABLED_FLAG,
    ENTRY_RANK,
    SYNCED_COLUMNS,
    TEXT_COLUMNS,
    TYPED_COLUMNS,
    USERNAME,
    attribute,
    parse_account_control,
    raw_attribute,
    parse_ldap_date,
    text_columns,
)
from musterbook.functions.sql import exprs
from musterbook.operators.projection import (
    with_pushdown_barrier,
    without_whole_stage_codegen,
)

_REJECT_REASON = """CASE
    WHEN coalesce(username, '') = '' THEN 'missing_key'
    WHEN useraccountcontrol IS NULL THEN 'bad_control'
    WHEN when_created IS NOT NULL AND created IS NULL THEN 'bad_date'
    WHEN when_changed IS NOT NULL AND changed IS NULL THEN 'bad_date'
END"""


def account_status(accounts: DataFrame) -> DataFrame:
    """Set ``is_active`` from the disabled flag of ``useraccountcontrol``, ignoring other flags."""
    return accounts.withColumn(
        "is_active", expr(f"(useraccountcontrol & {DISABLED_FLAG}) = 0")
    )


def parse_entries(
    entries: DataFrame, mapping: Mapping[str, str] = ATTRIBUTES
) -> DataFrame:
    """Add the mirror's columns, the raw ``when_changed`` and a ``reject_reason`` to each entry.

    ``mapping`` maps each text column to its source attribute; missing attributes become null.
    Spark prunes any columns that are not used downstream.
    """
    extracted_df = with_pushdown_barrier(
        entries,
        username=USERNAME,
        control=raw_attribute("useraccountcontrol"),
        when_created=raw_attribute("created"),
        when_changed=raw_attribute("changed"),
    )
    typed_df = with_pushdown_barrier(
        extracted_df,
        useraccountcontrol=parse_account_control("control"),
        created=parse_ldap_date("when_created"),
        changed=parse_ldap_date("when_changed"),
    )
    return account_status(typed_df).selectExpr(
        f"{without_whole_stage_codegen('seq')} AS seq",
        "* EXCEPT (seq, control, when_created)",
        *(
            f"{attribute(mapping[column])} AS {column}"
            for column in text_columns(mapping)
        ),
        f"{_REJECT_REASON} AS reject_reason",
    )


def valid_entries(
    entries: DataFrame, mapping: Mapping[str, str] = ATTRIBUTES
) -> DataFrame:
    """Return parsed entries with a username, an account control value and no malformed dates."""
    return parse_entries(entries, mapping).filter("reject_reason IS NULL")


def filter_dated_entries(entries: DataFrame) -> DataFrame:
    """Return valid entries that have a change date."""
    return valid_entries(entries).filter("when_changed IS NOT NULL")


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return invalid entries with their original columns and a ``reject_reason``."""
    rejected_df = parse_entries(entries).filter("reject_reason IS NOT NULL")
    return rejected_df.selectExpr(*entries.columns, "reject_reason")


def normalize_accounts(entries: DataFrame) -> DataFrame:
    """Return one typed row per sequence number.

    Rejected entries keep their text columns, but their parsed columns are set to null.
    """
    return (
        parse_entries(entries)
        .selectExpr(
            "seq",
            "username",
            *TEXT_COLUMNS,
            *(
                f"if(reject_reason IS NULL, {name}, NULL) AS {name}"
                for name in TYPED_COLUMNS
            ),
            "reject_reason",
        )
        .distinct()
    )


def latest_entries(
    parsed_entries: DataFrame, columns: Sequence[str] = SYNCED_COLUMNS
) -> DataFrame:
    """Return ``username`` and ``columns`` from the latest entry for each account.

    Partial aggregation reduces each task's output to one row per account before the shuffle.
    """
    latest_entry = expr(f"max_by(struct({', '.join(columns)}), {ENTRY_RANK}) AS newest")
    return (
        parsed_entries.groupBy("username")
        .agg(latest_entry)
        .selectExpr("username", "newest.*")
    )


def compact_entries(entries: DataFrame) -> DataFrame:
    """Return each account's latest valid entry with all input columns and a ``versions`` count."""
    valid_df = valid_entries(entries)
    version_counts_df = valid_df.groupBy("username").agg(
        *exprs("count(DISTINCT seq) AS versions")
    )
    return latest_entries(valid_df, [*entries.columns, "when_changed"]).join(
        version_counts_df, "username"
    )
