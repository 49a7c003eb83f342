"""Review tracker access and find resources still owned by former employees."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.accounts import (
    DELETED,
    DISABLED,
    DEPARTURE_DATE,
    LIVE_AND_ACTIVE,
)
from musterbook.functions.sql import date_literal, exprs
from musterbook.functions.tracker import OPEN, VISIBLE
from musterbook.operators.joins import lookup_join
from musterbook.tracker.metrics import LAST_LOGIN, PREVIOUS_LOGIN
from musterbook.tracker.views import active_directories, share_counts, with_issue_key
from musterbook.workforce.leavers import departures

MILLIS_PER_DAY = 86_400_000


def effective_users(users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate logins by lowercase name, keeping the one from the first active directory."""
    precedence = "struct(directory_position IS NULL, directory_position, id)"
    login_struct = "struct(id AS user_id, directory_id, active, email_address)"
    return (
        users.filter("user_name IS NOT NULL")
        .join(active_directories(catalog), "directory_id")
        .groupBy(expr("lower(user_name) AS login"))
        .agg(
            *exprs(
                f"min_by({login_struct}, {precedence}) AS effective",
                "count(*) - 1 AS shadowed",
            )
        )
        .selectExpr("login", "effective.*", "shadowed")
    )


def leavers_with_access(users: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return active logins that match a deleted or disabled account, ignoring case."""
    active_logins = users.filter("active = 1").selectExpr(
        "lower(user_name) AS login", "id AS user_id", "directory_id"
    )
    inactive_accounts = mirror.filter(f"{DELETED} OR {DISABLED}").selectExpr(
        "lower(username) AS login",
        "username",
        f"if({DELETED}, 'deleted', 'disabled') AS reason",
        f"if({DELETED}, {DEPARTURE_DATE}, changed) AS since",
        "manager",
    )
    return lookup_join(active_logins, inactive_accounts, "login", how="inner").select(
        "user_id", "username", "directory_id", "reason", "since", "manager"
    )


def dormant_users(
    users: DataFrame, attributes: DataFrame, as_of: date, max_idle_days: int = 90
) -> DataFrame:
    """Return active logins that were never used or last used over ``max_idle_days`` days ago."""
    last_login_expr = (
        f"date_from_unix_date(int(max(bigint(attribute_value)) DIV {MILLIS_PER_DAY}))"
    )
    last_logins = (
        attributes.filter(f"attribute_name IN ('{LAST_LOGIN}', '{PREVIOUS_LOGIN}')")
        .filter(r"attribute_value RLIKE r'\A[0-9]{1,13}\z'")
        .groupBy("user_id")
        .agg(expr(f"{last_login_expr} AS last_login"))
    )
    return (
        users.filter("active = 1")
        .selectExpr("id AS user_id", "user_name")
        .join(last_logins, "user_id", "left")
        .selectExpr("*", f"datediff({date_literal(as_of)}, last_login) AS idle_days")
        .filter(f"idle_days IS NULL OR idle_days > {max_idle_days}")
    )


def orphaned_open_issues(
    issues: DataFrame, catalog: DataFrame, mirror: DataFrame
) -> DataFrame:
    """Return open issues of deleted accounts, with the manager to reassign to if still active."""
    active_managers = mirror.filter(LIVE_AND_ACTIVE).selectExpr(
        "username AS manager", "username AS hand_to"
    )
    leavers = departures(mirror).selectExpr(
        "username AS assignee", "left_on", "manager"
    )
    open_issues = with_issue_key(issues.filter(f"{VISIBLE} AND {OPEN}"), catalog)
    orphaned_issues = lookup_join(
        open_issues,
        lookup_join(leavers, active_managers, "manager"),
        "assignee",
        how="inner",
    )
    return orphaned_issues.selectExpr(
        "id AS issue_id", "issuekey", "assignee", "left_on", "hand_to"
    )


def orphaned_shared_filters(
    filters: DataFrame, shares: DataFrame, users: DataFrame, mirror: DataFrame
) -> DataFrame:
    """Return shared filters whose author has left, is not a tracker user or has no active login."""
    leavers = mirror.filter(DELETED).selectExpr(
        "username AS authorname", "true AS has_left"
    )
    authors = (
        users.selectExpr("user_name AS authorname", "active")
        .unionByName(leavers, allowMissingColumns=True)
        .groupBy("authorname")
        .agg(
            *exprs(
                "bool_or(has_left) AS has_left", "count_if(active = 1) AS active_logins"
            )
        )
    )
    reason_expr = """CASE
        WHEN has_left THEN 'left'
        WHEN active_logins IS NULL THEN 'unknown'
        WHEN active_logins = 0 THEN 'inactive'
    END AS reason"""
    return (
        lookup_join(filters.join(share_counts(shares), "id"), authors, "authorname")
        .selectExpr(
            "id AS filter_id",
            "filtername",
            "authorname",
            "fav_count",
            "shares",
            reason_expr,
        )
        .filter("reason IS NOT NULL")
    )
