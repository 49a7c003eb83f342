"""Classify each fetched avatar once and cache the verdict for later daily checks."""

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from musterbook.avatars.fingerprints import picture_verdicts, get_placeholder_digests
from musterbook.plans.job import Job
from musterbook.schemas import PAYLOADS_SCHEMA
from musterbook.sources.files import file_identity_expr

log = logging.getLogger(__name__)


def refresh_verdicts(job: Job) -> DataFrame:
    """Refresh the target's ``avatar_verdicts`` and return ``(url, file, is_personal)`` per payload.

    Only files without a cached verdict are read and hashed. A verdict is invalidated when its file
    is removed or changes size or modification time. A new placeholder image invalidates them all.
    """
    table = job.table("avatar_verdicts")
    payload_table = job.inputs.growing("avatar_payloads")
    payloads = payload_table.read(
        *PAYLOADS_SCHEMA, f"{file_identity_expr('file_path')} AS file"
    )
    ((digests,),) = (
        job.spark.range(0, 1, 1, 1).select(get_placeholder_digests(payloads)).collect()
    )
    placeholder_hash = hashlib.sha256(" ".join(digests).encode()).hexdigest()

    def classify(df: DataFrame) -> DataFrame:
        return picture_verdicts(df, lit(digests).cast("array<string>"))

    if table.progress.get("placeholder") != placeholder_hash:
        return table.commit(
            classify(payloads), progress={"placeholder": placeholder_hash}
        )
    cached_df = table.read()
    current = _files(payloads)
    cached = _files(cached_df)
    log.info("%d of %d payload files are new", len(current - cached), len(current))
    if current == cached:
        return cached_df
    valid_df = cached_df.filter(~col("file").isin(cached - current))
    return table.commit(
        valid_df.union(classify(payloads.filter(col("file").isin(current - cached))))
    )


def invalidate_verdicts(job: Job) -> None:
    """Clear all cached verdicts, including the URLs they contain."""
    table = job.table("avatar_verdicts")
    table.commit(table.read().limit(0))


def _files(df: DataFrame) -> set[str]:
    """Collect distinct file IDs. The set is no larger than Spark's file listing for the scan."""
    return {file_id for (file_id,) in df.select("file").distinct().collect()}
