"""Schemas for all input tables, with columns in storage order. Readers never infer a schema."""

from collections.abc import Iterable, Mapping

ENTRY_SCHEMA = {"seq": "bigint", "entry_key": "string", "attrs": "map<string,string>"}

FEED_SCHEMA = {**ENTRY_SCHEMA, "exported_at": "timestamp_ntz"}

MIRROR_SCHEMA = {
    "username": "string",
    "mail": "string",
    "title": "string",
    "managerdn": "string",
    "country": "string",
    "locale": "string",
    "state": "string",
    "distinguishedname": "string",
    "postalcode": "string",
    "phone": "string",
    "created": "date",
    "changed": "date",
    "givenname": "string",
    "fax": "string",
    "department": "string",
    "company": "string",
    "streetaddress": "string",
    "objectguid": "string",
    "samaccounttype": "string",
    "mobile": "string",
    "samaccountname": "string",
    "has_gravatar": "boolean",
    "is_active": "boolean",
    "gravatar_check_date": "date",
    "info": "string",
    "vp": "string",
    "region": "string",
    "office": "string",
    "manager": "string",
    "is_deleted": "boolean",
    "name": "string",
    "useraccountcontrol": "bigint",
    "counter": "bigint",
    "guid": "string",
    "deleted": "date",
}

PAYLOADS_SCHEMA = {"url": "string", "content": "binary"}

DAILY_STATS_SCHEMA = {
    "stat_date": "date",
    "workflows": "bigint",
    "customfields": "bigint",
    "issues": "bigint",
    "projects": "bigint",
    "users": "bigint",
    "users_active": "bigint",
}

ISSUES_SCHEMA = {
    "id": "bigint",
    "project": "bigint",
    "issuenum": "bigint",
    "assignee": "string",
    "reporter": "string",
    "creator": "string",
    "issuetype": "bigint",
    "summary": "string",
    "priority": "string",
    "issuestatus": "bigint",
    "resolution": "bigint",
    "created": "timestamp_ntz",
    "updated": "timestamp_ntz",
    "duedate": "timestamp_ntz",
    "resolutiondate": "timestamp_ntz",
    "security": "bigint",
}

RECORDS_SCHEMA = {
    "id": "bigint",
    "source_table": "string",
    "issue_id": "bigint",
    "author": "string",
    "created": "timestamp_ntz",
    "name": "string",
    "filesize": "bigint",
}

CATALOG_SCHEMA = {
    "id": "bigint",
    "source_table": "string",
    "label": "string",
    "active": "int",
    "directory_position": "int",
    "pluginenabled": "string",
}

# source_table values: the tracker tables combined into tracker_records and tracker_catalog.
RECORD_KINDS = (
    "AO_60DB71_RAPIDVIEW",
    "changegroup",
    "changeitem",
    "fileattachment",
    "jiraaction",
    "os_wfentry",
    "portalpage",
)
CATALOG_KINDS = (
    "customfield",
    "cwd_directory",
    "fieldconfigscheme",
    "fieldlayout",
    "fieldlayoutscheme",
    "fieldscreen",
    "fieldscreenscheme",
    "issuelinktype",
    "issuestatus",
    "issuetype",
    "issuetypescreenscheme",
    "pluginstate",
    "project",
    "projectrole",
    "resolution",
)

USERS_SCHEMA = {
    "id": "bigint",
    "user_name": "string",
    "active": "int",
    "email_address": "string",
    "directory_id": "bigint",
}

USER_ATTRIBUTES_SCHEMA = {
    "id": "bigint",
    "user_id": "bigint",
    "attribute_name": "string",
    "attribute_value": "string",
}

FILTERS_SCHEMA = {
    "id": "bigint",
    "filtername": "string",
    "authorname": "string",
    "description": "string",
    "username": "string",
    "groupname": "string",
    "projectid": "bigint",
    "reqcontent": "string",
    "fav_count": "bigint",
    "filtername_lower": "string",
}

SHARES_SCHEMA = {"id": "bigint", "entityid": "bigint", "entitytype": "string"}

TABLE_SCHEMAS = {
    "directory_feed": FEED_SCHEMA,
    "directory_snapshot": ENTRY_SCHEMA,
    "account_mirror": MIRROR_SCHEMA,
    "avatar_payloads": PAYLOADS_SCHEMA,
    "daily_stats": DAILY_STATS_SCHEMA,
    "tracker_issues": ISSUES_SCHEMA,
    "tracker_records": RECORDS_SCHEMA,
    "tracker_catalog": CATALOG_SCHEMA,
    "tracker_users": USERS_SCHEMA,
    "tracker_user_attributes": USER_ATTRIBUTES_SCHEMA,
    "saved_filters": FILTERS_SCHEMA,
    "share_permissions": SHARES_SCHEMA,
}


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(
    table: str, available: Iterable[str], required: Iterable[str]
) -> None:
    """Raise ``MissingColumnError`` if any required column is missing (case-insensitive)."""
    available_lower = {name.lower() for name in available}
    if missing := [name for name in required if name.lower() not in available_lower]:
        raise MissingColumnError(f"{table} lacks the column(s) {', '.join(missing)}")


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def get_metadata_columns(columns: Iterable[str]) -> list[str]:
    """Return the underscore-prefixed columns that jobs store for internal use."""
    return [name for name in columns if name.startswith("_")]
