"""Compare fetched avatars. Payloads are hashed during the scan, so raw bytes are never shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, expr

from musterbook.functions.pictures import CHUNK_BYTES, chunk_digests
from musterbook.functions.sql import exprs, text_literal
from musterbook.operators.projection import with_pushdown_barrier
from musterbook.settings import get_avatar_service_url


def payload_fingerprints(
    payloads: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``(url, chunk_no, digest)`` for each consecutive chunk of each payload."""
    digests_expr = chunk_digests("content", chunk_bytes)
    return payloads.selectExpr(
        "url", f"posexplode({digests_expr}) AS (chunk_no, digest)"
    )


def _is_placeholder(payloads: DataFrame) -> str:
    return f"(url = {text_literal(get_avatar_service_url(payloads.sparkSession))})"


def _placeholder_value(payloads: DataFrame, value_expr: str) -> Column:
    """Return ``value_expr`` for the placeholder row as a scalar subquery (null if not fetched)."""
    return payloads.filter(_is_placeholder(payloads)).selectExpr(value_expr).scalar()


def get_placeholder_digests(payloads: DataFrame) -> Column:
    """Return the placeholder image's chunk digests, or an empty array if it was not fetched."""
    digests = _placeholder_value(payloads, chunk_digests("content"))
    return coalesce(digests, expr("CAST(array() AS ARRAY<STRING>)"))


def payload_matches(payloads: DataFrame) -> DataFrame:
    """Return chunks that also occur in the placeholder or earlier in the same payload."""
    candidates_df = payloads.filter(f"NOT {_is_placeholder(payloads)}")
    return (
        with_pushdown_barrier(candidates_df, digests=chunk_digests("content"))
        .selectExpr("url", "digests", "posexplode(digests) AS (chunk_no, digest)")
        .withColumn(
            "in_placeholder",
            array_contains(get_placeholder_digests(payloads), col("digest")),
        )
        .filter("in_placeholder OR array_position(digests, digest) <= chunk_no")
        .drop("digests")
    )


def picture_verdicts(payloads: DataFrame, placeholder: Column) -> DataFrame:
    """Classify each image, replacing ``content`` with an ``is_personal`` flag.

    An image is personal if it was fetched and has no ``placeholder`` chunks or duplicate chunks.
    """
    chunked_df = with_pushdown_barrier(
        payloads, fetched="content IS NOT NULL", digests=chunk_digests("content")
    )
    # array_except also deduplicates, so one comparison detects placeholder and duplicate chunks.
    no_match_condition = "size(array_except(digests, placeholder)) = size(digests)"
    return chunked_df.withColumn("placeholder", placeholder).selectExpr(
        *payloads.drop("content").columns,
        f"fetched AND {no_match_condition} AS is_personal",
    )


def shared_avatars(payloads: DataFrame, account_urls: DataFrame) -> DataFrame:
    """Find non-placeholder images that are served from multiple URLs.

    ``account_urls`` holds each live account's ``url`` and is used to count accounts per image.
    """
    images_df = (
        payloads.filter("length(content) > 0")
        .filter(~col("content").eqNullSafe(_placeholder_value(payloads, "content")))
        .selectExpr("url", "md5(content) AS digest", "bigint(length(content)) AS bytes")
    )
    return (
        images_df.join(account_urls.groupBy("url").count(), "url", "left")
        .groupBy("digest")
        .agg(
            *exprs(
                "max(bytes) AS bytes",
                "count(*) AS urls",
                "coalesce(sum(count), 0) AS live_accounts",
            )
        )
        .filter("urls > 1")
    )
