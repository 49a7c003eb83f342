"""Parse references in saved filters to find those broken by a rename or an employee departure."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.accounts import DELETED
from musterbook.operators.joins import lookup_join
from musterbook.operators.projection import with_pushdown_barrier
from musterbook.tracker.views import catalog_of, issues_view

# Search field -> the entity type it references.
FIELD_KINDS = {
    "project": "project",
    "status": "status",
    "key": "issue",
    "assignee": "user",
    "reporter": "user",
    "creator": "user",
}

_TOKEN_PATTERN = r'"[^"]*+"?|[,=!<>~()]|[^\s",=!<>~()]++'
# Encode each token's type as one character: f for a field, i for "in", n for "not", w for any
# other word and q for quoted text. Operators and punctuation are left as they are.
_TOKEN_TYPE_EXPR = rf"""CASE WHEN startswith(token, '"') THEN 'q'
    WHEN length(token) = 1 AND contains(',=!<>~()', token) THEN token
    WHEN token RLIKE r'(?i)\A(?:{"|".join(FIELD_KINDS)})\z' THEN 'f'
    WHEN token RLIKE r'(?i)\A(?:in|not)\z' THEN lower(left(token, 1))
    ELSE 'w' END"""
# Capture the comparison or IN list after each field, or an empty string if it is not a reference.
_CLAUSE_PATTERN = r"f(?=(!?=(?:q|[finw](?!\())|n?i\((?:[finwq],)*+[finwq]\)|))"


def search_references(filters: DataFrame) -> DataFrame:
    """Extract distinct ``(filter_id, kind, target)`` references from saved filter queries.

    A reference is ``field = value``, ``field != value`` or ``field [not] in (value, ...)``,
    anywhere in the query. Function calls are ignored, as is any list that contains one.
    """
    searches = filters.selectExpr("id AS filter_id", "reqcontent")
    searches = with_pushdown_barrier(
        searches, tokens=f"regexp_extract_all(reqcontent, r'{_TOKEN_PATTERN}', 0)"
    )
    searches = with_pushdown_barrier(
        searches, letters=f"transform(tokens, token -> {_TOKEN_TYPE_EXPR})"
    )
    field_positions = (
        "array_compact(transform(letters, (letter, at) -> if(letter = 'f', at, NULL)))"
    )
    clauses = f"regexp_extract_all(array_join(letters, ''), r'{_CLAUSE_PATTERN}', 1)"
    value_offsets = """CASE WHEN clause = '' THEN array()
        WHEN endswith(clause, ')') THEN sequence(instr(clause, '(') + 1, length(clause), 2)
        ELSE array(length(clause)) END"""
    kind_map_args = ", ".join(
        f"'{field}', '{kind}'" for field, kind in FIELD_KINDS.items()
    )
    reference_struct = f"""struct(map({kind_map_args})[lower(tokens[place])] AS kind,
        replace(tokens[place + distance], '"') AS target)"""
    references_lambda = (
        f"(place, clause) -> transform({value_offsets}, distance -> {reference_struct})"
    )
    return searches.selectExpr(
        "filter_id",
        f"inline(array_distinct(flatten(zip_with({field_positions}, {clauses}, {references_lambda}))))",
    )


def filter_dependencies(
    filters: DataFrame,
    catalog: DataFrame,
    issues: DataFrame,
    users: DataFrame,
    mirror: DataFrame,
) -> DataFrame:
    """Add ``state`` to ``search_references``: ``left``, otherwise ``known`` or ``unknown``."""
    sources = (
        (catalog_of(catalog, "project"), "project", "label", "known"),
        (catalog_of(catalog, "issuestatus"), "status", "label", "known"),
        (issues_view(issues, catalog), "issue", "issuekey", "known"),
        (users, "user", "user_name", "known"),
        (mirror.filter(DELETED), "user", "username", "left"),
    )
    target_dfs = (
        df.selectExpr(f"'{kind}' AS kind", f"{column} AS target", f"'{state}' AS state")
        for df, kind, column, state in sources
    )
    target_states = reduce(DataFrame.union, target_dfs).groupBy("kind", "target")
    target_states = target_states.agg(expr("bool_or(state = 'left') AS has_left"))
    return lookup_join(
        search_references(filters), target_states, "kind", "target"
    ).selectExpr(
        "filter_id",
        "kind",
        "target",
        "CASE WHEN has_left THEN 'left' WHEN NOT has_left THEN 'known' ELSE 'unknown' END AS state",
    )
