"""Generators for small random tables that are dense in edge cases.

All names, addresses and malformed values are synthetic. Only the table keys are guaranteed valid.
Values come from small pools, so ties, cycles, duplicate contact details and hot keys are common.
"""

import hashlib
import random
from datetime import date, datetime, timedelta

from musterbook.functions.entries import ATTRIBUTES, TEXT_COLUMNS

PLACEHOLDER_URL = "https://avatars.example/avatar/"

NAMES = ["", "ann", "Ann", "ann ", "o'neil", "Žofia", "žofia", "𠮷田", "ｚ"]
NAMES += [f"u{i}" for i in range(60)]
TEXTS = [
    "",
    " ",
    "Sales",
    "sales",
    "Sales ",
    "R&D\n2",
    'say "hi"\\',
    "𠮷野家 East",
    "ｚone",
    "Zoë",
]
FULL_NAMES = [
    "Jo Li",
    " jo li ",
    "Jo Lim",
    "Jo Lu",
    "Jol i",
    "oJ Li",
    "𠮷o Li",
    "o Li",
    "",
    " ",
]
FULL_NAMES += [
    "J",
    "K",
    "Jo " + "l" * 70,
    "Jo " + "l" * 71,
    "Ja " + "l" * 70,
    "Ja " + "l" * 72,
]
EMAILS = ["", " ", "555", "Ünal@example.com", "ünal@example.com", "ünal@example.com "]
EMAILS += [f"m{i}@example.com" for i in range(50)]
MOBILES = ["", "n/a", "555", "+5 5-5", "٥٥٥", *(f"+999 {i}" for i in range(90))]
DISTINGUISHED_NAMES = ["", "cn=1", *(f"CN={i}" for i in range(30))]
ACCOUNT_CONTROLS = ["512", "514", "66048", "66050", " 512 ", "+2", "-2", "-3", "0" * 18]
INVALID_ACCOUNT_CONTROLS = [
    None,
    "",
    "x",
    "512.0",
    "512\n",
    "\t512",
    "1" * 19,
    "５１２",
    "- 2",
]
EDGE_CASE_TIMESTAMPS = [
    "20240326",
    "20240327250000.0Z",
    "20240327235960Z",
    "20240328010203.0+0200",
]
EDGE_CASE_TIMESTAMPS += [
    "00010101000000.0Z",
    "15821010120000.0Z",
    "20240310023000.0Z",
    "20240229235959.9Z",
]
INVALID_TIMESTAMPS = [
    "",
    "not set",
    "2024-03-27",
    "20230229000000.0Z",
    "00000101000000.0Z",
    "2024032",
]


def make_avatar_url(email):
    digest = hashlib.md5(email.lower().encode()).hexdigest()
    return f"{PLACEHOLDER_URL}{digest}?d=https%3A%2F%2Favatars.example%2Favatar%2F&s=40"


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_rate=0.15):
        return None if self.random() < null_rate else value

    def any(self, pool, null_rate=0.15):
        return self.maybe(self.choice(pool), null_rate)

    def skewed(self, pool, null_rate=0.1):
        """Return the hot key ``pool[1]`` a third of the time, otherwise a random nullable value."""
        return pool[1] if self.random() < 1 / 3 else self.any(pool, null_rate)

    def day(self, max_date=date(2024, 4, 20)):
        return max_date - timedelta(days=self.randrange(self.choice([4, 60, 1500])))

    def recent(self):
        """Return a timestamp on a 6-hour grid, so values are often exactly 24 hours apart."""
        start = self.choice(
            [datetime(2024, 2, 28), datetime(2024, 3, 9), datetime(2024, 3, 24)]
        )
        return start + timedelta(hours=6 * self.randrange(26))

    def moment(self):
        random_midnight = datetime.combine(self.day(), datetime.min.time())
        jitter = timedelta(
            microseconds=self.choice([0, 0, 1, -1, 500_000, 9_000_000_000])
        )
        return self.maybe(self.choice([self.recent(), random_midnight]) + jitter, 0.1)


def _random_text_columns(rng):
    pools = {
        "mail": EMAILS,
        "mobile": MOBILES,
        "name": FULL_NAMES,
        "managerdn": DISTINGUISHED_NAMES,
        "distinguishedname": DISTINGUISHED_NAMES,
        "vp": NAMES[:12],
        "country": ["SE", "SE", "SE", "se", ""],
    }
    return {column: rng.any(pools.get(column, TEXTS)) for column in TEXT_COLUMNS}


def _random_account(rng, username):
    return {
        **_random_text_columns(rng),
        "username": username,
        "manager": rng.any(NAMES, 0.05),
        "is_deleted": rng.any([False, False, False, True], 0.05),
        "is_active": rng.any([True, False]),
        "has_gravatar": rng.any([True, False]),
        "useraccountcontrol": rng.any([512, 514, -2, 2**62 + 1]),
        "created": rng.maybe(rng.day()),
        "changed": rng.maybe(rng.day(date(2024, 3, 25))),
        "deleted": rng.maybe(rng.day(), 0.5),
        "gravatar_check_date": rng.maybe(rng.day(date(2024, 3, 29)), 0.5),
        "info": rng.any(["é" * 40_000, ""], 0.9),
        "counter": rng.randrange(4),
    }


def _random_feed_entries(rng, count):
    entries = []
    for seq in rng.sample(range(-5, 5 * count), count):
        changed_at = rng.recent()
        timestamp_pools = [
            [changed_at.strftime("%Y%m%d%H%M%S.0Z")],
            EDGE_CASE_TIMESTAMPS,
            INVALID_TIMESTAMPS,
        ]
        attrs = {
            ATTRIBUTES[name]: value for name, value in _random_text_columns(rng).items()
        }
        attrs = dict(rng.sample(sorted(attrs.items()), rng.randrange(len(attrs))))
        attrs |= {
            "Mail": rng.any(TEXTS, 0.8),
            "sAMAccountName": rng.any(NAMES, 0.85),
            "userAccountControl": rng.choice(
                rng.choices([ACCOUNT_CONTROLS, INVALID_ACCOUNT_CONTROLS], [10, 1])[0]
            ),
            "whenChanged": rng.any(rng.choices(timestamp_pools, [15, 2, 1])[0], 0.08),
            "whenCreated": rng.any(rng.choices(timestamp_pools, [15, 2, 1])[0], 0.5),
        }
        entries.append(
            {
                "seq": seq,
                "entry_key": rng.skewed(NAMES, 0.05),
                "attrs": rng.maybe(attrs, 0.02),
                "exported_at": changed_at
                + timedelta(hours=rng.choice([0, 0, 6, 6, 70])),
            }
        )
    entries += rng.choices(entries, k=count // 10) + [entries[0]] * (count // 10)
    rng.shuffle(entries)
    return entries


def _random_avatar_payloads(rng):
    blocks = [rng.randbytes(4096) for _ in range(9)]
    suffixes = [b"", b"", b"end", b"\x00\xff"]
    placeholder = blocks[0] * 2 + b"end"
    contents = [b"", placeholder]
    contents += [
        b"".join(rng.choices(blocks, k=rng.randrange(4))) + rng.choice(suffixes)
        for _ in range(18)
    ]
    urls = sorted({make_avatar_url(email) for email in rng.sample(EMAILS, 45)})
    payloads = [{"url": url, "content": rng.any(contents)} for url in urls]
    return [*payloads, {"url": PLACEHOLDER_URL, "content": placeholder}]


def _random_daily_stats(rng):
    days = {date(2024, 4, 3) - timedelta(days=rng.randrange(70)) for _ in range(45)}
    metrics = ("workflows", "customfields", "issues", "projects", "users")
    return [
        {
            "stat_date": day,
            **{metric: rng.any(range(-5, 50), 0.3) for metric in metrics},
        }
        for day in sorted(days)
    ]


def _random_issue(rng, row_id):
    return {
        "id": row_id,
        "project": rng.skewed(range(7)),
        "issuenum": rng.any([-1, 0, 7, 2**40]),
        "assignee": rng.skewed(NAMES),
        "reporter": rng.any(NAMES),
        "creator": rng.any(NAMES),
        "issuetype": rng.any(range(7)),
        "summary": rng.any(TEXTS),
        "priority": rng.any(["1", "1 ", "3", ""]),
        "issuestatus": rng.any(range(7)),
        "resolution": rng.any(range(7), 0.7),
        **{
            name: rng.moment()
            for name in ("created", "updated", "duedate", "resolutiondate")
        },
        "security": rng.any([0, 1], 0.9),
    }


def _random_user(rng, row_id):
    return {
        "id": row_id,
        "user_name": rng.skewed(NAMES),
        "active": rng.any([1, 1, 0, 2]),
        "email_address": rng.any(EMAILS),
        "directory_id": rng.any(range(7)),
    }


def _random_user_attribute(rng, row_id):
    # The first two values fall on either side of the 90-day inactivity threshold.
    values = [
        "1703980799999",
        "1703980800000",
        "0",
        "9" * 13,
        "1" * 14,
        "-1",
        "",
        "never",
        "5\n",
    ]
    names = [
        "login.lastLoginMillis",
        "login.previousLoginMillis",
        "login.previousloginmillis",
    ]
    return {
        "id": row_id,
        "user_id": rng.skewed(range(100)),
        "attribute_name": rng.any(names),
        "attribute_value": rng.any(values),
    }


def _random_saved_filter(rng, row_id):
    text_columns = (
        "filtername",
        "description",
        "username",
        "groupname",
        "reqcontent",
        "filtername_lower",
    )
    return {
        "id": row_id,
        "authorname": rng.skewed(NAMES),
        "projectid": rng.any(range(7)),
        "fav_count": rng.any(range(3)),
        **{name: rng.any(TEXTS) for name in text_columns},
    }


def _random_share_permission(rng, row_id):
    entity_types = ["SearchRequest", "SearchRequest", "searchrequest", "PortalPage"]
    return {
        "id": row_id,
        "entityid": rng.skewed(range(45)),
        "entitytype": rng.any(entity_types),
    }
