"""Tests for parsing and landing directory exports, using synthetic valid and malformed records."""

import base64
import json
from datetime import datetime

import pytest

from musterbook.directory.mirror import EmptySnapshotError, missing_accounts
from musterbook.plans.landing import extract_attributes, land_changes, land_listing
from musterbook.sources.exports import scan_directory_exports
from musterbook.sources.tables import Tables
from tests.support.rows import (
    make_account,
    collect_by_key,
    append_to_table,
    collect_tuples,
)

LDIF = f"""# extended LDIF
version: 1

# ann, Staff
dn: CN=Ann,OU=Staff,DC=exam
 ple,DC=com
uSNChanged: 41
sAMAccountName: ann
title:: {base64.b64encode(" Chef d’équipe\n".encode()).decode()}
description: see: page 2
department:
memberOf: CN=one
memberOf: CN=two
objectGUID:: //4A

dn:: {base64.b64encode("CN=Žofia".encode()).decode()}
sAMAccountName: zofia

dn: CN=Cut
sAMAccountName: cut
this line has no colon

dn: CN=Last
sAMAccountName: last
uSNChanged: 44

# search result
search: 2
result: 0 Success
"""


def test_malformed_lines_are_skipped_and_quarantined(spark, tmp_path, target, caplog):
    valid_line = json.dumps(
        {"seq": 1, "entry_key": "ann", "attrs": {"mail": "", "c": "SE"}}
    )
    malformed_lines = [
        '{"seq": 2, "entry_key": "cut',
        "[1, 2]",
        '{"seq": 3, "attrs": 5}',
        '{"entry_key": "x"}',
    ]
    export_path = tmp_path / "export.jsonl"
    export_path.write_text("\n".join([valid_line, *malformed_lines, "", valid_line]))
    result_df = extract_attributes(
        spark, str(export_path), {"country": "c", "mail": "mail"}, target=target
    )
    assert collect_tuples(result_df) == [(1, "ann", "SE", "")] * 2
    quarantine_df = spark.read.parquet(f"{target}/quarantine/unreadable_records")
    assert sorted(collect_tuples(quarantine_df)) == [
        (str(export_path), line) for line in sorted(malformed_lines)
    ]
    assert "skipped 4 unreadable records" in caplog.text


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ldif_is_unfolded_and_decoded_across_input_splits(
    spark, configure, tmp_path, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "61"})
    export_path = tmp_path / "export.ldif"
    export_path.write_text(LDIF, newline=line_end)
    entries = collect_by_key(
        scan_directory_exports(spark, str(export_path), "ldif"), "entry_key"
    )
    assert entries.keys() == {"ann", "zofia", "cut", "last", None}
    assert (entries["ann"].seq, entries["last"].seq) == (41, 44)
    assert entries["ann"].attrs == {
        "dn": "CN=Ann,OU=Staff,DC=example,DC=com",
        "uSNChanged": "41",
        "sAMAccountName": "ann",
        "title": " Chef d’équipe\n",
        "description": "see: page 2",
        "department": "",
        "memberOf": "CN=one\nCN=two",
        "objectGUID": "//4A",
    }
    assert entries["zofia"].attrs["dn"] == "CN=Žofia"
    assert "result" not in entries["last"].attrs
    assert {name for name, row in entries.items() if row.unreadable} == {"cut", None}
    assert "result: 0 Success" in entries[None].unreadable


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "opening", ["", "version: 1\n", "version: 1\n\n", "# made up\n"]
)
def test_ldif_attribute_names_are_case_insensitive(
    spark, configure, tmp_path, opening, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "61"})
    export_path = tmp_path / "export.ldif"
    records = (
        f"DN: CN={name}\nsamaccountname: {name}\nOwn: 1\nOWN: 2\n" for name in "abc"
    )
    export_path.write_text(opening + "\n".join(records), newline=line_end)
    scanned_df = scan_directory_exports(spark, str(export_path), "ldif")
    scanned_df = scanned_df.selectExpr("*", "spark_partition_id() AS task")
    entries = collect_by_key(scanned_df.filter("unreadable IS NULL"), "entry_key")
    assert {name: row.attrs for name, row in entries.items()} == {
        name: {"dn": f"CN={name}", "sAMAccountName": name, "Own": "1\n2"}
        for name in "abc"
    }
    assert len({row.task for row in entries.values()}) > 1


def test_malformed_records_do_not_mark_accounts_as_missing(spark, tmp_path, target):
    malformed_records = [
        "sAMAccountName: lost-dn\ntitle: Dev",
        "dn: cn=lost-key\ntitle: Dev",
        "dn: CN=one\nsAMAccountName: one\nsAMAccountName: run-on",
    ]
    parseable_ldif = (
        "dn: CN=sound\nsAMAccountName: sound\ndn: CN=next\nsAMAccountName: next"
    )
    export_path = tmp_path / "export.ldif"
    export_path.write_text("\n\n".join([parseable_ldif, *malformed_records]))
    usernames = ("sound", "next", "lost-dn", "lost-key", "one", "run-on", "leaver")
    append_to_table(
        target,
        "account_mirror",
        [make_account(n, distinguishedname=f"CN={n}") for n in usernames],
    )
    snapshot_df = land_listing(spark, str(export_path), "ldif", target)
    assert collect_tuples(
        missing_accounts(Tables(spark, target).mirror, snapshot_df)
    ) == [("leaver",)]
    quarantine_df = spark.read.parquet(f"{target}/quarantine/unreadable_records")
    record_without_dn, record_without_key = sorted(
        row.record for row in quarantine_df.collect()
    )
    assert record_without_dn == malformed_records[0]
    assert "cn=lost-key" in record_without_key


def test_account_with_malformed_record_stays_in_snapshot(spark, tmp_path, target):
    export_path = tmp_path / "export.ldif"
    export_path.write_text(LDIF)
    land_listing(spark, str(export_path), "ldif", target)
    export_path.write_text("# no entries\n")
    with pytest.raises(EmptySnapshotError):
        land_listing(spark, str(export_path), "ldif", target)
    snapshot_by_key = collect_by_key(Tables(spark, target).snapshot, "entry_key")
    assert (len(snapshot_by_key), snapshot_by_key["cut"].attrs) == (4, None)


def test_changes_from_overlapping_exports_are_deduplicated(spark, tmp_path, target):
    export_path = tmp_path / "export.ldif"
    morning = datetime(2024, 3, 30, 6)
    noon = datetime(2024, 3, 30, 12)
    for exported_at, seqs in ((morning, [1, 2]), (noon, [2, 3])):
        export_path.write_text(
            "".join(f"dn: CN=Ann\nuSNChanged: {seq}\n\n" for seq in seqs)
        )
        land_changes(spark, str(export_path), "ldif", target, exported_at)
    feed_df = Tables(spark, target).feed
    assert sorted(collect_tuples(feed_df, "seq", "exported_at")) == [
        (1, morning),
        (2, morning),
        (3, noon),
    ]
