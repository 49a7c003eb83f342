"""Tests for avatar URLs, fingerprints and flags. All addresses and payloads are synthetic."""

import hashlib
import random

from musterbook.avatars.fingerprints import payload_fingerprints
from musterbook.avatars.flags import update_avatar_flags, avatar_urls
from musterbook.settings import AVATAR_SERVICE_CONF
from tests.support.awkward import PLACEHOLDER_URL, make_avatar_url
from tests.support.rows import AS_OF, make_account, make_df, collect_tuples


def make_payloads_df(spark, content_by_url):
    rows = [{"url": url, "content": content} for url, content in content_by_url.items()]
    return make_df(spark, "avatar_payloads", rows)


def test_avatar_urls_ignore_email_case_but_not_whitespace(spark):
    emails = ["Ann@Example.com", "ann@example.com ", "İÜΣ@example.com", ""]
    mirror_df = make_df(
        spark, "account_mirror", [make_account(email, mail=email) for email in emails]
    )
    assert dict(collect_tuples(avatar_urls(mirror_df))) == {
        email: make_avatar_url(email) for email in emails
    }


def test_avatar_service_url_is_read_from_session_config(spark, configure):
    configure({AVATAR_SERVICE_CONF: "http://faces.example/"})
    url = (
        avatar_urls(make_df(spark, "account_mirror", [make_account("ann", mail="")]))
        .first()
        .url
    )
    digest = hashlib.md5(b"").hexdigest()
    assert url == f"http://faces.example/{digest}?d=http%3A%2F%2Ffaces.example%2F&s=40"


def test_fingerprints_cover_entire_payload(spark):
    content_by_url = {
        str(size): random.Random(size).randbytes(size)
        for size in (0, 4096, 4097, 300_000)
    }
    expected = [
        (url, offset // 4096, hashlib.md5(content[offset : offset + 4096]).hexdigest())
        for url, content in content_by_url.items()
        for offset in range(0, len(content), 4096)
    ]
    fingerprints_df = payload_fingerprints(
        make_payloads_df(spark, content_by_url | {"failed": None})
    )
    assert sorted(collect_tuples(fingerprints_df)) == sorted(expected)


def test_has_gravatar_requires_fetched_payload_without_fingerprint_matches(spark):
    placeholder_block = b"s" * 4096
    custom_block = b"o" * 4096
    content_by_email = {
        "failed": None,
        "shares": custom_block + placeholder_block,
        "repeats": custom_block * 2,
        "own": custom_block,
        "empty": b"",
    }
    content_by_url = {
        make_avatar_url(email): content for email, content in content_by_email.items()
    }
    accounts = [
        make_account(email, mail=email) for email in (*content_by_email, "unfetched")
    ]
    accounts += [
        make_account("no mail"),
        make_account("gone", mail="own", is_deleted=True),
    ]
    flagged_df = update_avatar_flags(
        make_df(spark, "account_mirror", accounts),
        make_payloads_df(
            spark, content_by_url | {PLACEHOLDER_URL: placeholder_block * 2}
        ),
        AS_OF,
    )
    assert dict(collect_tuples(flagged_df, "username", "has_gravatar")) == {
        **dict.fromkeys(["failed", "shares", "repeats", "unfetched", "no mail"], False),
        **dict.fromkeys(["own", "empty"], True),
        "gone": None,
    }
