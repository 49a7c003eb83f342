"""Jobs that ingest directory exports.

Unreadable records never fail a job. They are skipped, counted in the log and appended to
``quarantine/unreadable_records`` in the job's target folder.
"""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from musterbook.directory.entries import parse_entries
from musterbook.directory.mirror import require_non_empty_snapshot
from musterbook.functions.entries import attribute
from musterbook.functions.sql import text_literal
from musterbook.operators.joins import lookup_join
from musterbook.plans.job import Job
from musterbook.schemas import ENTRY_SCHEMA, FEED_SCHEMA
from musterbook.sources.appends import AppendTable
from musterbook.sources.exports import scan_directory_exports
from musterbook.sources.ldif import KEY_ATTRIBUTE
from musterbook.sources.tables import CHANGE_DAY, PARTITION_DAY_EXPR, Tables
from musterbook.workspace import materialize_with_counts, scratch_scope

log = logging.getLogger(__name__)

_UNREADABLE_SCHEMA = {"export": "string", "record": "string"}


def extract_attributes(
    spark: SparkSession,
    exports: str,
    columns: Mapping[str, str],
    file_format: str = "json",
    target: str | None = None,
) -> DataFrame:
    """Extract raw attributes from each exported entry. ``columns`` maps columns to attributes."""
    raw_df = scan_directory_exports(spark, exports, file_format, list(columns.values()))
    attribute_exprs = (
        f"{attribute(name)} AS {column}" for column, name in columns.items()
    )
    projected_df = raw_df.selectExpr("seq", "entry_key", *attribute_exprs, "unreadable")
    return _filter_readable(
        _report_unreadable(Job(spark, exports, target), projected_df)
    )


@scratch_scope()
def land_changes(
    spark: SparkSession,
    exports: str,
    file_format: str,
    data_dir: str,
    exported_at: datetime,
    key_attribute: str = KEY_ATTRIBUTE,
) -> None:
    """Append an incremental export to the feed in ``data_dir``, partitioned by change date.

    Partitioning lets a sync skip dates before its watermark. Entries are deduplicated against the
    feed by sequence number, so exports may overlap. A naive ``exported_at`` is treated as UTC.
    """
    if exported_at.tzinfo:
        exported_at = exported_at.astimezone(UTC)
    job = Job(spark, exports, data_dir)
    tables = Tables(spark, data_dir)
    entries = _filter_readable(
        _report_unreadable(job, _scan_exports(job, file_format, key_attribute))
    )
    if tables.has("directory_feed"):
        in_seq_range = col("seq").between(
            *entries.selectExpr("min(seq)", "max(seq)").first()
        )
        entries = entries.join(tables.feed.filter(in_seq_range), "seq", "anti")
    feed_df = parse_entries(entries.dropDuplicates(["seq"])).selectExpr(
        *ENTRY_SCHEMA,
        f"TIMESTAMP_NTZ '{exported_at:%Y-%m-%d %H:%M:%S}' AS exported_at",
        f"{PARTITION_DAY_EXPR} AS {CHANGE_DAY}",
    )
    schema = {**FEED_SCHEMA, CHANGE_DAY: "string"}
    AppendTable(spark, job.path("directory_feed.parquet"), schema, CHANGE_DAY).append(
        feed_df
    )


@scratch_scope()
def land_listing(
    spark: SparkSession,
    exports: str,
    file_format: str,
    data_dir: str,
    key_attribute: str = KEY_ATTRIBUTE,
) -> DataFrame:
    """Commit a full directory export as the snapshot in ``data_dir`` and return the stored rows.

    Corrupt records must not cause the next sync to mark an account as deleted. An unreadable record
    with a recoverable key therefore stays in the snapshot, without attributes. A record without a
    key is also quarantined, and the mirror accounts that match its DN are included in its place.
    """
    job = Job(spark, exports, data_dir)
    tables = Tables(spark, data_dir)
    is_keyless = "coalesce(entry_key, '') = ''"
    raw_df = _report_unreadable(
        job,
        _scan_exports(job, file_format, key_attribute),
        record=f"coalesce(unreadable, if({is_keyless}, to_json(struct(seq, attrs)), NULL))",
    ).withColumn("seq", expr("coalesce(seq, xxhash64(unreadable))"))
    # When corruption merges two records, entry_key holds both keys separated by a newline.
    corrupt_df = raw_df.filter(r"unreadable IS NOT NULL OR contains(entry_key, '\n')")
    recovered_df = corrupt_df.selectExpr(
        "seq", r"explode(split(entry_key, '\n')) AS entry_key"
    )
    if tables.has("account_mirror"):
        dn_expr = f"lower(coalesce({attribute('dn')}, {attribute('distinguishedName')})) AS dn"
        keyless_df = (
            raw_df.filter(is_keyless)
            .groupBy(expr(dn_expr))
            .agg(expr("min(seq) AS seq"))
        )
        account_dns = tables.mirror.selectExpr(
            "lower(distinguishedname) AS dn", "username"
        )
        matches = lookup_join(account_dns, keyless_df, "dn", how="inner")
        recovered_df = recovered_df.union(
            matches.selectExpr("xxhash64(seq, username)", "username")
        )
    snapshot = _filter_readable(raw_df).unionByName(
        recovered_df, allowMissingColumns=True
    )
    return job.table("directory_snapshot").commit(snapshot, check=_require_keys)


def _scan_exports(job: Job, file_format: str, key_attribute: str) -> DataFrame:
    attr_names = list(Tables(job.spark, job.target).mapping.values())
    return scan_directory_exports(
        job.spark,
        job.inputs.folder,
        file_format,
        key_attribute=key_attribute,
        spellings=attr_names,
    )


def _require_keys(listing: DataFrame) -> None:
    require_non_empty_snapshot(listing.filter("entry_key != ''"))


def _report_unreadable(
    job: Job, raw_df: DataFrame, record: str = "unreadable"
) -> DataFrame:
    """Materialize and return ``raw_df``, quarantining non-null ``record`` expression values."""
    df, counts = materialize_with_counts(raw_df, faulty=f"{record} IS NOT NULL")
    if counts["faulty"]:
        quarantine = AppendTable(
            job.spark, job.path("quarantine/unreadable_records"), _UNREADABLE_SCHEMA
        )
        records = df.selectExpr(
            f"{text_literal(job.inputs.folder)} AS export", f"{record} AS record"
        )
        quarantine.append_new(
            records.filter("record IS NOT NULL"), ["record", "export"]
        )
        log.warning(
            "skipped %d unreadable records; see %s", counts["faulty"], quarantine.path
        )
    return df


def _filter_readable(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter("unreadable IS NULL").drop("unreadable")
