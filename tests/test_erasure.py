"""Tests for erasing former accounts' personal data. All test data is synthetic."""

import shutil
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from musterbook.cli import main
from musterbook.directory.mirror import EmptySnapshotError
from musterbook.plans import feed, sync
from musterbook.plans.changelog import log_mirror_changes
from musterbook.plans.erasure import former_account_erasure
from musterbook.plans.job import Job
from musterbook.schemas import TABLE_SCHEMAS
from musterbook.sources.tables import Tables
from musterbook.workforce.queries import joiners_leavers
from tests.support.awkward import make_avatar_url
from tests.support.failures import InjectedFailure, fail_on_nth_call
from tests.support.rows import (
    AS_OF,
    make_account,
    collect_by_key,
    append_to_table,
    entry,
    collect_tuples,
    write_tables,
)

SENSITIVE_EMAIL = "secret@example.com"


def make_deleted_account(username, days_ago, **overrides):
    dates = {"deleted": AS_OF - timedelta(days_ago), "created": date(2020, 1, 1)}
    return make_account(
        username, is_deleted=True, **dates | {"mail": username} | overrides
    )


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path / "data",
        account_mirror=[
            make_deleted_account(
                "gone", 31, mail=SENSITIVE_EMAIL, info=SENSITIVE_EMAIL, title="Dev"
            ),
            make_deleted_account("rehired", 99, mail="ANN"),
            make_deleted_account("recent", 30),
            make_deleted_account("back", 99),
            make_deleted_account("undated", 99, deleted=None),
            make_account("ann", mail="ann", changed=date(2024, 3, 25)),
        ],
        directory_snapshot=[entry(1, "ann"), entry(2, "back", control="x")],
        directory_feed=[
            entry(1, "gone", "20240101000000.0Z", mail=SENSITIVE_EMAIL),
            entry(2, "alias", control="x", sAMAccountName="gone", mail=SENSITIVE_EMAIL),
            *[entry(3, "ann")] * 2,
            entry(4, "Gone", control="x"),
        ],
        avatar_payloads=[
            {"url": make_avatar_url(mail), "content": mail.encode()}
            for mail in (SENSITIVE_EMAIL, "ann")
        ],
    )


def files(root_dir):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(root_dir).rglob("*")
        if file.is_file()
    }


def test_erases_details_feed_rows_and_avatars_of_expired_accounts_only(
    spark, folder, target
):
    source_mtimes = files(folder)
    result_df = former_account_erasure(spark, folder, target)
    assert sorted(
        collect_tuples(
            result_df, "username", "expired", "mail", "feed_rows", "has_payload"
        )
    ) == [
        ("ann", False, "ann", 2, True),
        ("back", False, "back", 0, False),
        ("gone", True, None, 0, False),
        ("recent", False, "recent", 0, False),
        ("rehired", True, None, 0, True),
        ("undated", False, "undated", 0, False),
    ]
    target_tables = Tables(spark, target)
    target_mtimes = files(target)
    for table_name in ("account_mirror", "directory_feed", "avatar_payloads"):
        assert target_tables.read(table_name).dtypes == list(
            TABLE_SCHEMAS[table_name].items()
        )
    turnover = [
        set(collect_tuples(joiners_leavers(spark, path))) for path in (folder, target)
    ]
    assert turnover[0] == turnover[1]
    assert collect_by_key(
        former_account_erasure(spark, folder, target)
    ) == collect_by_key(result_df)
    assert (files(folder), files(target)) == (source_mtimes, target_mtimes)
    shorter_retention_df = former_account_erasure(
        spark, folder, target, retention_days=29
    )
    assert collect_by_key(shorter_retention_df)["recent"].mail is None


@pytest.mark.parametrize(
    "stop",
    [
        "sources.rewrites.GrowingTable.replace_by",
        "sources.versions.VersionedTable.revise",
    ],
)
def test_erased_data_remains_only_in_superseded_paths(
    spark, folder, tmp_path, capsys, stop
):
    sync.sync_cycle(spark, folder, folder)
    append_to_table(
        folder, "directory_feed", [entry(5, "gone", mobile=SENSITIVE_EMAIL)]
    )
    sync.upsert_accounts(spark, folder, folder)
    feed.feed_compaction(spark, folder, folder)
    changelog_count = log_mirror_changes(spark, folder, folder).count()
    with fail_on_nth_call(f"musterbook.{stop}"), pytest.raises(InjectedFailure):
        former_account_erasure(spark, folder, folder)
    in_place_args = ["--source", folder, "--target", folder, "--as-of", str(AS_OF)]
    main(["job", "former_account_erasure", *in_place_args, "--retention-days", "30"])
    assert sorted(collect_tuples(Tables(spark, folder).feed, "seq")) == [
        (3,),
        (3,),
        (4,),
    ]

    main(["superseded", "--data", folder])
    superseded_paths = {
        urlparse(line).path for line in capsys.readouterr().out.splitlines()
    }
    purged_dir = shutil.copytree(
        folder,
        str(tmp_path / "purged"),
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in superseded_paths
        ],
    )
    for file in (file for file in files(purged_dir) if file.suffix == ".parquet"):
        content = str(pq.ParquetFile(file).read().to_pylist())
        assert (
            SENSITIVE_EMAIL not in content
            and make_avatar_url(SENSITIVE_EMAIL) not in content
        ), file

    next_batch = [entry(6, "ann", title="Lead"), entry(4, "Gone", control="x")]
    append_to_table(purged_dir, "directory_feed", next_batch)
    ann = collect_by_key(
        sync.sync_cycle(spark, purged_dir, purged_dir, date(2024, 3, 31))
    )["ann"]
    assert (ann.title, ann.has_gravatar) == ("Lead", True)
    quarantine = Job(spark, purged_dir, purged_dir).quarantine_table("directory_feed")
    assert collect_tuples(quarantine.read(), "seq") == [(4,)]
    assert (
        log_mirror_changes(spark, purged_dir, purged_dir).count() == changelog_count + 1
    )


def test_empty_snapshot_raises_without_writing_output(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "source", account_mirror=[make_deleted_account("gone", 99)]
    )
    with pytest.raises(EmptySnapshotError):
        former_account_erasure(spark, source, target)
    assert not Path(target).exists()
