"""An audit trail of the mirror, which itself only holds the current values."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.directory.audits import diff_mirrors
from musterbook.plans.job import Job
from musterbook.schemas import MIRROR_SCHEMA
from musterbook.sources.appends import AppendTable
from musterbook.sources.files import SharedPath
from musterbook.sources.tables import empty_table

_CHANGELOG_SCHEMA = {
    "username": "string",
    "action": "string",
    "column_name": "string",
    "old_value": "string",
    "new_value": "string",
    "version": "int",
}


def log_mirror_changes(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Append each new mirror version's changes to ``mirror_changelog`` and return the full log.

    The first version is diffed against the source's mirror, if there is one. After this runs, all
    but the latest version can be deleted without losing change history. If a version is deleted
    before it is logged, its changes are attributed to the next available version.
    """
    job = Job(spark, source, target)
    mirror = job.table("account_mirror")
    changelog = changelog_table(job)
    last_logged = last_logged_version(job)
    for version in filter(mirror.holds, range(last_logged + 1, mirror.version + 1)):
        previous_mirror = (
            mirror.read(last_logged) if last_logged else _read_initial_mirror(job)
        )
        changes = diff_mirrors(previous_mirror, mirror.read(version))
        last_logged = version
        versioned_changes = changes.selectExpr("*", f"{version} AS version")
        changelog.append_new(versioned_changes, ["username", "column_name"])
        _note_logged(changelog, version)
    return changelog.read()


def last_logged_version(job: Job) -> int:
    """Return the latest mirror version committed to the changelog, or 0 if there is none."""
    changelog = changelog_table(job)
    if not SharedPath(job.spark, changelog.path).exists():
        return 0
    version = job.table("account_mirror").version
    while version and not _commit_marker_path(changelog, version).exists():
        version -= 1
    return version


def changelog_table(job: Job) -> AppendTable:
    """Return the changelog table in the job's target, partitioned by version."""
    return AppendTable(
        job.spark, job.path("mirror_changelog"), _CHANGELOG_SCHEMA, "version"
    )


def _read_initial_mirror(job: Job) -> DataFrame:
    if job.inputs.was_delivered("account_mirror"):
        return job.inputs.delivered("account_mirror")
    return empty_table(job.spark, MIRROR_SCHEMA)


def _commit_marker_path(changelog: AppendTable, version: int) -> SharedPath:
    return SharedPath(changelog.spark, f"{changelog.path}/_logged/{version:08d}")


def _note_logged(changelog: AppendTable, version: int) -> None:
    _commit_marker_path(changelog, version).create_text("")
