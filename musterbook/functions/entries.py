"""Attribute mappings and parsing expressions for directory entries."""

from collections.abc import Mapping

from musterbook.functions.sql import text_literal
from musterbook.schemas import MIRROR_SCHEMA

# Mirror column -> source directory attribute.
ATTRIBUTES = {
    "username": "sAMAccountName",
    "mail": "mail",
    "title": "title",
    "managerdn": "manager",
    "country": "c",
    "locale": "l",
    "state": "st",
    "distinguishedname": "distinguishedName",
    "postalcode": "postalCode",
    "phone": "telephoneNumber",
    "givenname": "givenName",
    "fax": "facsimileTelephoneNumber",
    "department": "department",
    "company": "company",
    "streetaddress": "streetAddress",
    "samaccounttype": "sAMAccountType",
    "mobile": "mobile",
    "vp": "extensionAttribute14",
    "region": "extensionAttribute15",
    "office": "extensionAttribute3",
    "name": "name",
    "useraccountcontrol": "userAccountControl",
    "created": "whenCreated",
    "changed": "whenChanged",
}

# Synced columns are either parsed into typed values or copied as text.
TYPED_COLUMNS = ("useraccountcontrol", "is_active", "created", "changed")
TEXT_COLUMNS = tuple(
    name for name in ATTRIBUTES if name not in ("username", *TYPED_COLUMNS)
)
SYNCED_COLUMNS = TEXT_COLUMNS + TYPED_COLUMNS

# The userAccountControl bit that marks a disabled account.
DISABLED_FLAG = 2

# An account's entries are ordered by change timestamp (nulls first), then by sequence number.
ENTRY_ORDER = ("when_changed", "seq")
ENTRY_RANK = f"struct({', '.join(ENTRY_ORDER)})"

EXPORT_DAY = "CAST(exported_at AS DATE)"


def attribute(name: str) -> str:
    """Extract the raw value of an attribute, or null if it is absent."""
    return f"attrs[{text_literal(name)}]"


def raw_attribute(column: str) -> str:
    """Extract the raw value of the attribute mapped to a mirror column."""
    return attribute(ATTRIBUTES[column])


def override_mapping(
    mapping: Mapping[str, str], overrides: Mapping[str, str]
) -> dict[str, str]:
    """Validate text column ``overrides`` and merge them into a mapping like ``ATTRIBUTES``."""
    string_columns = {
        name for name, dtype in MIRROR_SCHEMA.items() if dtype == "string"
    }
    if invalid_columns := sorted(
        overrides.keys() - (string_columns - {"username", "manager"})
    ):
        raise ValueError(f"no attribute can be mapped to {', '.join(invalid_columns)}")
    if not all(overrides.values()):
        raise ValueError("every mapped column needs the name of an attribute")
    return {**mapping, **overrides}


def text_columns(mapping: Mapping[str, str]) -> tuple[str, ...]:
    """Return the columns in ``mapping`` that are copied as text."""
    return tuple(name for name in mapping if name not in ("username", *TYPED_COLUMNS))


def synced_columns(mapping: Mapping[str, str]) -> tuple[str, ...]:
    """Return ``SYNCED_COLUMNS`` followed by any additional columns in ``mapping``."""
    return SYNCED_COLUMNS + tuple(name for name in mapping if name not in ATTRIBUTES)


USERNAME = f"coalesce({raw_attribute('username')}, entry_key)"


def parse_account_control(text: str) -> str:
    """Parse an optional sign and 1 to 18 digits, ignoring surrounding spaces; null if invalid."""
    return rf"if({text} RLIKE r'\A *[+-]?[0-9]{{1,18}} *\z', try_cast({text} AS BIGINT), NULL)"


def _iso_day(text: str) -> str:
    return f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"


def parse_ldap_date(text: str) -> str:
    """Parse the date prefix of an LDAP timestamp like ``20240213020507.0Z``; null if invalid."""
    return f"if({text} RLIKE '^(?!0000)[0-9]{{8}}', try_cast({_iso_day(text)} AS DATE), NULL)"


def parse_ldap_timestamp(text: str) -> str:
    """Parse an LDAP timestamp to second precision, ignoring its time zone; null if invalid."""
    pattern = "^(?!0000)[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"
    iso_time = f"concat_ws(':', substr({text}, 9, 2), substr({text}, 11, 2), substr({text}, 13, 2))"
    timestamp = (
        f"try_cast(concat_ws(' ', {_iso_day(text)}, {iso_time}) AS TIMESTAMP_NTZ)"
    )
    return f"if({text} RLIKE '{pattern}', {timestamp}, NULL)"


def format_ldap_midnight(date_expr: str) -> str:
    """Format a date as an LDAP timestamp at midnight, for use in an export's search filter."""
    return f"concat(date_format({date_expr}, 'yyyyMMdd'), '000000.0Z')"
