"""Find deleted accounts past their retention period and redact their personal data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.directory.mirror import (
    get_snapshot_usernames,
    require_non_empty_snapshot,
)
from musterbook.functions.accounts import DELETED, DEPARTURE_DATE
from musterbook.functions.entries import USERNAME
from musterbook.functions.pictures import avatar_url
from musterbook.functions.sql import date_literal
from musterbook.operators.joins import lookup_join
from musterbook.settings import get_avatar_service_url

# PII columns that identify or locate a person. Headcount and turnover reports do not use them.
PERSONAL_COLUMNS = (
    "mail",
    "name",
    "givenname",
    "distinguishedname",
    "phone",
    "fax",
    "mobile",
    "streetaddress",
    "postalcode",
    "info",
)


def find_expired_accounts(
    mirror: DataFrame, snapshot: DataFrame, as_of: date, retention_days: int
) -> DataFrame:
    """Return deleted usernames that are past ``retention_days`` and absent from the snapshot."""
    require_non_empty_snapshot(snapshot)
    is_expired = f"{DELETED} AND datediff({date_literal(as_of)}, {DEPARTURE_DATE}) > {retention_days}"
    return (
        mirror.filter(is_expired)
        .select("username")
        .join(get_snapshot_usernames(snapshot), "username", "anti")
    )


def find_expired_avatar_urls(mirror: DataFrame, expired: DataFrame) -> DataFrame:
    """Return the avatar ``url`` of each email address used only by expired accounts."""
    url = avatar_url("mail", get_avatar_service_url(mirror.sparkSession))
    by_url = flag_expired(mirror.filter("mail IS NOT NULL"), expired).groupBy(
        expr(f"{url} AS url")
    )
    return (
        by_url.agg(expr("bool_and(expired) AS expired")).filter("expired").select("url")
    )


def flag_expired(
    df: DataFrame, expired: DataFrame, join_key: str = "username"
) -> DataFrame:
    """Add an ``expired`` flag: true if ``join_key`` is in the single-column ``expired`` table."""
    expired_keys = expired.toDF("_owner").selectExpr("*", "true AS expired")
    joined = lookup_join(
        df.selectExpr("*", f"{join_key} AS _owner"), expired_keys, "_owner"
    )
    return joined.selectExpr(*df.columns, "expired IS TRUE AS expired")


def flag_expired_entries(entries: DataFrame, expired: DataFrame) -> DataFrame:
    """Apply ``flag_expired`` to directory entries, including invalid ones."""
    return flag_expired(entries, expired, USERNAME)


def find_unredacted_accounts(mirror: DataFrame, expired: DataFrame) -> DataFrame:
    """Return the rows of expired accounts that still contain PII."""
    accounts_with_pii = mirror.filter(
        f"coalesce({', '.join(PERSONAL_COLUMNS)}) IS NOT NULL"
    )
    return accounts_with_pii.join(expired, "username", "semi")


def redact_expired_accounts(mirror: DataFrame, expired: DataFrame) -> DataFrame:
    """Return the mirror with the PII columns of expired accounts set to null."""
    redactions = {name: expr(f"if(expired, NULL, {name})") for name in PERSONAL_COLUMNS}
    flags = expired.selectExpr("username", "true AS expired")
    return (
        mirror.join(flags, "username", "left").withColumns(redactions).drop("expired")
    )
