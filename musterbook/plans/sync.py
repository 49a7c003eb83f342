"""Jobs that sync the account mirror with the directory, end to end or one step at a time."""

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.avatars.flags import apply_avatar_check_results
from musterbook.directory import managers, mirror
from musterbook.directory.changes import replay_changes
from musterbook.directory.entries import latest_entries, parse_entries, valid_entries
from musterbook.functions.entries import EXPORT_DAY, override_mapping, synced_columns
from musterbook.functions.sql import date_literal
from musterbook.plans.concurrency import meanwhile
from musterbook.plans.job import Job, MirrorStore
from musterbook.plans.pictures import refresh_verdicts
from musterbook.plans.stats import store_daily_stats
from musterbook.schemas import TABLE_SCHEMAS
from musterbook.settings import REPORT_DATE
from musterbook.sources.tables import Tables
from musterbook.workspace import materialize, new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

# Sync mode -> source table of the entries to apply.
MODES = {"incremental": "directory_feed", "full": "directory_snapshot"}
# Skippable sync step -> input tables that only this step reads.
OPTIONAL_STEPS = {
    "avatars": ("avatar_payloads",),
    "stats": tuple(name for name in TABLE_SCHEMAS if name.startswith("tracker_")),
}

# Columns written by the post-merge steps, and the additional columns those steps read.
_STATE_COLUMNS = (
    "has_gravatar",
    "gravatar_check_date",
    "is_deleted",
    "deleted",
    "manager",
)
_STATE_INPUT_COLUMNS = ("mail", "distinguishedname", "managerdn")


@scratch_scope()
def run_sync(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    as_of: date,
    mode: str,
    max_missing: float | None = None,
    skip: Collection[str] = (),
) -> DataFrame:
    """Refresh the mirror and the daily stats in ``target`` and return the committed mirror.

    The steps run in order: merge directory entries, check avatars if due, soft-delete accounts
    missing from the snapshot, and resolve managers. Deletion precedes manager resolution so that a
    newly deleted account is never assigned as a manager. Tracker metrics are recorded and malformed
    entries quarantined concurrently. Deployments without avatars or a tracker should pass
    ``avatars`` or ``stats`` in ``skip``.

    Nothing is written if an input is missing, if the snapshot is empty, or if the fraction of live
    accounts missing from it exceeds ``max_missing`` (when set).

    All four steps produce one change set, so the mirror's wide rows are read and written once.
    It is committed last, with a progress marker identifying the merged entries. A run interrupted
    before the commit starts over. A rerun that finds a matching marker skips the merge, the only
    step that is not idempotent.

    If the last job left managers resolved, an incremental run looks up only the accounts whose
    manager may have changed. A full run always resolves all of them.
    """
    _require_settings(source=source, target=target, as_of=as_of, mode=mode)
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    job = Job(spark, source, target)
    store = MirrorStore(job)
    _require_inputs(job, skip)
    snapshot = job.inputs.snapshot
    mirror_df = store.current()
    mirror.require_non_empty_snapshot(snapshot)
    if max_missing is not None:
        mirror.require_coverage(mirror_df, snapshot, max_missing)

    with meanwhile(
        spark,
        lambda: "stats" in skip or store_daily_stats(job, as_of),
        lambda: (
            None if "avatars" in skip else _refresh_verdicts_if_due(job, store, as_of)
        ),
    ) as (_, verdicts_future):
        with _stage_pending_changes(job, store, MODES[mode], f"{mode}_sync", as_of) as (
            accounts,
            progress,
        ):
            state = materialize(_build_merged_state(mirror_df, accounts))
            state = _with_avatar_and_deletion_flags(
                state, snapshot, verdicts_future.result(), as_of
            )
    if mode == "incremental" and store.managers_resolved:
        return store.apply_and_resolve(
            materialize(_build_change_set(state).drop("manager")), **progress
        )
    changes = _build_change_set(managers.resolve_managers(state))
    return store.apply(changes, managers_resolved=True, **progress)


def sync_cycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Run all sync steps incrementally, using the changes since the watermark."""
    target = target or new_scratch_path(spark, "output")
    return run_sync(
        spark, source=source, target=target, as_of=as_of, mode="incremental"
    )


def sync_cycle_full(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Run all sync steps from the full snapshot, picking up changes that the watermark missed."""
    target = target or new_scratch_path(spark, "output")
    return run_sync(spark, source=source, target=target, as_of=as_of, mode="full")


@scratch_scope()
def mirror_initial_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create the mirror from the full snapshot, unless the target already has one.

    ``mapping`` overrides the source attributes of text columns and also applies to later syncs.
    """
    job = Job(spark, source, target)
    target_tables = Tables(spark, job.target)
    if target_tables.has("account_mirror"):
        log.info("%s already has a mirror", job.target)
        return target_tables.mirror
    store = MirrorStore(job)
    snapshot = job.inputs.snapshot
    mapping = override_mapping(store.mapping, mapping or {})
    with job.quarantining("directory_snapshot", snapshot):
        accounts = latest_entries(
            valid_entries(snapshot, mapping), synced_columns(mapping)
        )
        mirror_df = mirror.conform_to_mirror_schema(materialize(accounts))
    return store.store(
        managers.resolve_managers(mirror_df), mapping=mapping, managers_resolved=True
    )


@scratch_scope()
def sync_catch_up(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days_per_commit: int | None = None,
) -> DataFrame:
    """Replay the export backlog as one sync per export day, then resolve managers.

    Applied days are committed with the mirror and never reapplied. By default they all go into one
    commit; set ``days_per_commit`` for smaller, resumable batches. Late-arriving exports for an
    already applied day are left to the regular sync.
    """
    job = Job(spark, source, target)
    store = MirrorStore(job)
    feed = job.inputs.feed
    export_day_expr = f"string({EXPORT_DAY})"
    applied_days = store.progress.get("export_days", [])
    export_days = {
        day for (day,) in feed.selectExpr(export_day_expr).distinct().collect()
    }
    pending_days = sorted(export_days.difference(applied_days))
    if applied_days and not pending_days:
        return store.read()

    batch_size = days_per_commit or len(pending_days)
    while True:
        batch_days = pending_days[:batch_size]
        pending_days = pending_days[batch_size:]
        applied_days = sorted([*applied_days, *batch_days])
        batch_df = feed.filter(expr(export_day_expr).isin(batch_days))
        with job.quarantining("directory_feed", batch_df):
            changes = materialize(
                replay_changes(batch_df, store.current(), store.mapping)
            )
        if not pending_days:
            return store.apply_and_resolve(changes, export_days=applied_days)
        store.apply(changes, export_days=applied_days)


@scratch_scope()
def upsert_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the changes since the watermark into the mirror, preserving values they omit."""
    job = Job(spark, source, target)
    store = MirrorStore(job)
    with _stage_pending_changes(job, store, "directory_feed", "upsert", as_of=None) as (
        accounts,
        progress,
    ):
        changes = materialize(accounts)
    return store.apply(changes, **progress) if progress else store.read()


def soft_delete_accounts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Soft-delete the accounts that are missing from the full snapshot."""
    job = Job(spark, source, target)
    store = MirrorStore(job)
    mirror_df = store.store(
        mirror.soft_delete(store.current(), job.inputs.snapshot, as_of)
    )
    return mirror_df.select(
        "username", "is_deleted", "deleted", "is_active", "changed", "counter"
    )


def resolve_managers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Resolve each account's manager DN to a username and store it in the mirror."""
    store = MirrorStore(Job(spark, source, target))
    mirror_df = store.store(
        managers.resolve_managers(store.current()), managers_resolved=True
    )
    return mirror_df.select("username", "managerdn", "manager")


def avatar_check(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Flag accounts that have a custom avatar, unless already checked on or after ``as_of``."""
    job = Job(spark, source, target)
    store = MirrorStore(job)
    mirror_df = store.current()
    verdicts = _refresh_verdicts_if_due(job, store, as_of)
    if verdicts is not None:
        mirror_df = store.store(apply_avatar_check_results(mirror_df, verdicts, as_of))
    return mirror_df.select("username", "has_gravatar", "gravatar_check_date")


def _require_settings(**settings: object) -> None:
    missing = [name for name, value in settings.items() if not value]
    if missing:
        raise ValueError(f"missing sync settings: {', '.join(missing)}")


def _require_inputs(job: Job, skip: Collection[str]) -> None:
    if unknown := sorted(set(skip) - OPTIONAL_STEPS.keys()):
        raise ValueError(
            f"only {' and '.join(OPTIONAL_STEPS)} can be skipped, not {unknown}"
        )
    for step, tables in OPTIONAL_STEPS.items():
        if missing := [
            table for table in tables if step not in skip and not job.inputs.has(table)
        ]:
            raise FileNotFoundError(
                f"{job.inputs.folder} has no {', '.join(missing)}; supply that or skip {step!r}"
            )


@contextmanager
def _stage_pending_changes(
    job: Job, store: MirrorStore, origin: str, step: str, as_of: date | None
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield the pending entries of ``origin`` as a change set, along with the progress to commit.

    Malformed entries are quarantined and a progress marker is computed while the block runs. The
    marker is added to the progress dict on exit. If the entries covered by the step's last marker
    are unchanged, both the change set and the progress dict stay empty.
    """
    last_marker = store.progress.get(step, {})
    as_of_str = as_of and str(as_of)
    is_feed = origin == "directory_feed"
    watermark = store.latest("changed") if is_feed else None
    # The last run advanced the watermark, so use that run's start date to detect a rerun.
    start_dates = [watermark]
    if "since" in last_marker and last_marker["as_of"] == as_of_str:
        start_dates.append(
            last_marker["since"] and date.fromisoformat(last_marker["since"])
        )
    earliest_date = None if None in start_dates else min(start_dates)

    entries = (
        job.inputs.feed_from(earliest_date) if is_feed else job.inputs.read(origin)
    )
    parsed_df = materialize(
        parse_entries(entries, store.mapping)
        .filter(f"reject_reason IS NOT NULL OR {_pending_predicate(earliest_date)}")
        .withColumn(
            "digest", expr("xxhash64(seq, entry_key, sort_array(map_entries(attrs)))")
        )
        .withColumn("attrs", expr("if(reject_reason IS NULL, NULL, attrs)"))
    )
    rejected_df = parsed_df.filter("reject_reason IS NOT NULL").select(
        *TABLE_SCHEMAS[origin]
    )
    columns = synced_columns(store.mapping)
    progress = {}
    with meanwhile(
        job.spark,
        lambda: job.quarantine(origin, rejected_df),
        lambda: _summarize_progress(parsed_df, start_dates, as_of_str),
    ) as (_, markers_future):
        accounts = latest_entries(
            parsed_df.filter(_pending_predicate(watermark)), columns
        )
        accounts = accounts.selectExpr("*", "1L AS sightings")
        if len(start_dates) > 1 and last_marker == markers_future.result()[-1]:
            log.info("%s has already applied %s", step, last_marker)
            yield accounts.limit(0), progress
        else:
            yield accounts, progress
            progress[step] = markers_future.result()[0]


def _pending_predicate(since: date | None) -> str:
    return "(reject_reason IS NULL" + (
        f" AND changed >= {date_literal(since)})" if since else ")"
    )


def _summarize_progress(
    parsed_df: DataFrame, start_dates: list[date | None], as_of: str | None
) -> list[dict]:
    """Return a marker per start date with the count and checksum of its pending entries.

    Duplicate entries change a marker, but row order does not.
    """
    agg_exprs = (
        f"""struct(count_if({is_pending}) AS entries,
            string(sum(CAST(digest AS DECIMAL(28))) FILTER (WHERE {is_pending})) AS checksum)"""
        for is_pending in map(_pending_predicate, start_dates)
    )
    return [
        {"as_of": as_of, "since": since and str(since), **summary.asDict()}
        for since, summary in zip(
            start_dates, parsed_df.selectExpr(*agg_exprs).first(), strict=True
        )
    ]


def _build_merged_state(mirror_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Merge ``accounts`` into the subset of mirror columns that the post-merge steps need.

    Each row also has its previous state in ``before`` and any incoming changes in ``seen``.
    """
    before_expr = f"struct({', '.join(_STATE_COLUMNS)}) AS before"
    state = mirror_df.selectExpr(
        "username", *_STATE_INPUT_COLUMNS, *_STATE_COLUMNS, before_expr
    )
    changes = accounts.selectExpr(
        "username", *_STATE_INPUT_COLUMNS, "struct(* EXCEPT (username)) AS seen"
    )
    return mirror.apply_changes(state, changes)


def _with_avatar_and_deletion_flags(
    state: DataFrame, snapshot: DataFrame, verdicts: DataFrame | None, as_of: date
) -> DataFrame:
    """Apply any avatar verdicts, then soft-delete accounts missing from the snapshot."""
    if verdicts is not None:
        state = apply_avatar_check_results(state, verdicts, as_of)
    return mirror.soft_delete(state, snapshot, as_of)


def _build_change_set(state: DataFrame) -> DataFrame:
    """Return the accounts updated by any step, with nulls in unchanged state columns."""
    is_updated = f"seen IS NOT NULL OR before IS DISTINCT FROM struct({', '.join(_STATE_COLUMNS)})"
    diff_exprs = (f"nullif({name}, before.{name}) AS {name}" for name in _STATE_COLUMNS)
    return state.filter(is_updated).selectExpr("username", "seen.*", *diff_exprs)


def _refresh_verdicts_if_due(
    job: Job, store: MirrorStore, as_of: date
) -> DataFrame | None:
    last_check = store.latest("gravatar_check_date")
    return refresh_verdicts(job) if last_check is None or last_check < as_of else None
