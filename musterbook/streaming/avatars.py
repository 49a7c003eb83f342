"""Streaming job that classifies avatar images as they are downloaded."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.avatars.fingerprints import picture_verdicts, get_placeholder_digests
from musterbook.avatars.flags import avatar_urls
from musterbook.operators.joins import lookup_join
from musterbook.streaming.runner import Pace, StreamJob


def stream_avatar_flags(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Append to ``avatar_flags`` whether each live account has a custom avatar, as images arrive.

    The mirror and the placeholder image are snapshots taken when the job starts.
    """
    job = StreamJob(spark, "avatar_flags", source, target, pace)
    placeholder_digests = get_placeholder_digests(job.inputs.payloads)
    classified_df = picture_verdicts(job.stream("avatar_payloads"), placeholder_digests)
    flags_df = lookup_join(
        avatar_urls(job.inputs.mirror), classified_df, "url", how="inner"
    )
    return job.append(
        flags_df.selectExpr("username", "url", "is_personal AS has_gravatar"), job.name
    )
