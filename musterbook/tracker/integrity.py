"""Find referential integrity violations that the tracker's views and metrics silently ignore."""

from functools import reduce

from pyspark.sql import DataFrame

from musterbook.functions.sql import exprs
from musterbook.sources.tables import Tables
from musterbook.tracker.views import filter_grants

_ISSUE_LOOKUP_COLUMNS = ("project", "issuetype", "issuestatus", "resolution")
_DIRECTORY_FK = "tracker_users.directory_id"
_USER_FK = "tracker_user_attributes.user_id"
_AUTHOR_FK = "saved_filters.authorname"
_FILTER_FK = "share_permissions.entityid"

# Catalog table -> the foreign key column that references it.
_CATALOG_FOREIGN_KEYS = {
    **{column: f"tracker_issues.{column}" for column in _ISSUE_LOOKUP_COLUMNS},
    "cwd_directory": _DIRECTORY_FK,
}
FOREIGN_KEYS = (*_CATALOG_FOREIGN_KEYS.values(), _USER_FK, _AUTHOR_FK, _FILTER_FK)


def tracker_reference_audit(tables: Tables) -> DataFrame:
    """Count total, null, dangling and ambiguous references for each foreign key.

    Referencing and referenced rows are counted per key value in one aggregation. There is no
    join, so partial aggregation reduces a skewed key to one row per task.
    """
    fk_map_args = ", ".join(
        f"'{table}', '{fk}'" for table, fk in _CATALOG_FOREIGN_KEYS.items()
    )
    catalog_keys = tables.catalog.selectExpr(
        f"map({fk_map_args})[source_table] AS reference",
        "string(id) AS value",
        "false AS refers",
    ).filter("reference IS NOT NULL")
    # These rows are not counted; they keep a foreign key in the report when its tables are empty.
    placeholders = tables.spark.range(1).selectExpr(
        f"explode(array({', '.join(map(repr, FOREIGN_KEYS))})) AS reference",
        "string(NULL) AS value",
        "boolean(NULL) AS refers",
    )
    key_dfs = (
        _explode_key_values(
            tables.issues,
            {_CATALOG_FOREIGN_KEYS[column]: column for column in _ISSUE_LOOKUP_COLUMNS},
            {},
        ),
        _explode_key_values(
            tables.users,
            {_DIRECTORY_FK: "directory_id"},
            {_USER_FK: "id", _AUTHOR_FK: "user_name"},
        ),
        _explode_key_values(tables.user_attributes, {_USER_FK: "user_id"}, {}),
        _explode_key_values(
            tables.filters, {_AUTHOR_FK: "authorname"}, {_FILTER_FK: "id"}
        ),
        _explode_key_values(filter_grants(tables.shares), {_FILTER_FK: "entityid"}, {}),
        catalog_keys,
        placeholders,
    )
    return (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("reference", "value")
        .agg(*exprs("count_if(refers) AS referrers", "count_if(NOT refers) AS targets"))
        .groupBy("reference")
        .agg(
            *exprs(
                "sum(referrers) AS checked",
                "sum(if(value IS NULL, referrers, 0)) AS unset",
                "sum(if(value IS NOT NULL AND targets = 0, referrers, 0)) AS dangling",
                "sum(if(value IS NOT NULL AND targets > 1, referrers, 0)) AS ambiguous",
            )
        )
    )


def _explode_key_values(
    df: DataFrame, fk_cols: dict[str, str], referenced_cols: dict[str, str]
) -> DataFrame:
    """Unpivot foreign key and referenced columns into ``(reference, value, refers)`` rows."""
    stack_rows = [f"'{fk}', string({column}), true" for fk, column in fk_cols.items()]
    stack_rows += [
        f"'{fk}', string({column}), false" for fk, column in referenced_cols.items()
    ]
    return df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (reference, value, refers)"
    )
