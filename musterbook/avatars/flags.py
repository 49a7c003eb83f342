"""Flag accounts that have a custom avatar."""

from datetime import date

from pyspark.sql import DataFrame

from musterbook.avatars.fingerprints import picture_verdicts, get_placeholder_digests
from musterbook.functions.accounts import LIVE
from musterbook.functions.pictures import avatar_url
from musterbook.functions.sql import date_literal
from musterbook.operators.joins import lookup_join
from musterbook.settings import get_avatar_service_url


def check_is_due(last_check_expr: str, as_of: date) -> str:
    """Build a SQL predicate for whether an avatar check is due (at most once per day)."""
    return f"coalesce({last_check_expr} < {date_literal(as_of)}, true)"


def avatar_check_due(mirror: DataFrame, as_of: date) -> DataFrame:
    """Return a single row with the ``last_check`` date and whether another check is ``due``."""
    last_check_df = mirror.selectExpr("max(gravatar_check_date) AS last_check")
    return last_check_df.selectExpr(
        "last_check", f"{check_is_due('last_check', as_of)} AS due"
    )


def avatar_urls(mirror: DataFrame) -> DataFrame:
    """Return ``(username, url)`` for live accounts. Accounts without an email have no URL."""
    url_expr = avatar_url("mail", get_avatar_service_url(mirror.sparkSession))
    return mirror.filter(LIVE).selectExpr("username", f"{url_expr} AS url")


def avatar_fetch_list(mirror: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each live account's avatar URL and whether it has been ``fetched``."""
    fetched_df = payloads.filter("content IS NOT NULL").selectExpr(
        "url", "true AS fetched"
    )
    return lookup_join(avatar_urls(mirror), fetched_df, "url").selectExpr(
        "username", "url", "fetched IS TRUE AS fetched"
    )


def update_avatar_flags(
    mirror: DataFrame, payloads: DataFrame, as_of: date
) -> DataFrame:
    """Update the avatar flag and check date of live accounts.

    The flag is false if the account has no email or its avatar was not fetched.
    """
    check_results_df = picture_verdicts(payloads, get_placeholder_digests(payloads))
    return apply_avatar_check_results(mirror, check_results_df, as_of)


def apply_avatar_check_results(
    mirror: DataFrame, check_results: DataFrame, as_of: date
) -> DataFrame:
    """Apply the same update as ``update_avatar_flags`` using precomputed check results."""
    custom_avatars_df = check_results.filter("is_personal")
    flagged_df = lookup_join(avatar_urls(mirror), custom_avatars_df, "url", how="semi")
    # distinct() lets the optimizer eliminate the left join from plans that do not read the flag.
    flagged_df = (
        flagged_df.selectExpr("username")
        .distinct()
        .selectExpr("*", "true AS is_personal")
    )
    update_exprs = {
        "has_gravatar": f"if({LIVE}, is_personal IS TRUE, has_gravatar)",
        "gravatar_check_date": f"if({LIVE}, {date_literal(as_of)}, gravatar_check_date)",
    }
    return mirror.join(flagged_df, "username", "left").selectExpr(
        *(f"{update_exprs.get(name, name)} AS {name}" for name in mirror.columns)
    )
