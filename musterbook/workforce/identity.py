"""Identity resolution: match accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from musterbook.functions.accounts import DELETED, DEPARTURE_DATE, LIVE
from musterbook.operators.components import connected_components
from musterbook.operators.joins import as_of_join, lookup_join
from musterbook.settings import heavy_key_rows, get_shuffle_partitions
from musterbook.workspace import materialize

# Longer name patterns are replaced by their SHA-256 to bound the shuffle size per pattern.
_MAX_PLAIN_PATTERN_LENGTH = 63
_NAME_WITHOUT_SLOT_EXPR = "concat(left(name, slot), substr(name, slot + 2))"
_NAME_HASH_EXPR = "xxhash64(country, name) AS name_hash"
# A name half outside the top K accounts for less than 0.1% of the rows.
_TOP_K_HALVES = 1000
# Approximate upper bound on the deletion variants per half of a typical name.
_VARIANTS_PER_HALF = 10


def identity_clusters(mirror: DataFrame) -> DataFrame:
    """Cluster accounts by shared email or mobile; ``person`` is the cluster's minimum username.

    Each account is linked only to the minimum username for each of its contacts, so a contact
    shared by n accounts produces n edges instead of one per pair.
    """
    contacts = mirror.selectExpr(
        "username",
        """stack(2, 'mail', lower(trim(mail)), 'mobile', regexp_replace(mobile, '[^0-9]', ''))
           AS (kind, contact)""",
    ).filter("contact != ''")
    shared_contacts = (
        contacts.groupBy("contact", "kind")
        .agg(expr("min(username) AS holder"), expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(contacts, shared_contacts, "contact", "kind", how="inner")
    members = connected_components(edges.selectExpr("username AS a", "holder AS b"))
    members = members.selectExpr("node AS username", "root AS person")
    cluster_sizes = members.groupBy("person").agg(expr("count(*) + 1 AS accounts"))
    roots = cluster_sizes.selectExpr("*", "person AS username")
    clustered = lookup_join(members, cluster_sizes, "person").unionByName(roots)
    return mirror.join(clustered, "username", "left").selectExpr(
        "username",
        "coalesce(person, username) AS person",
        "coalesce(accounts, 1) AS accounts",
    )


def rehire_candidates(mirror: DataFrame) -> DataFrame:
    """Match each live account to the deleted account most likely to belong to the same person.

    A match requires the same country, names within edit distance 1, and a departure on or before
    the new account's creation date. Candidates are ranked by lowest edit distance, then latest
    departure, then lowest username.

    To avoid pairwise comparison, each name is expanded into patterns that two names share if and
    only if they match. An as-of join then finds the latest departure for each pattern.
    """
    accounts = mirror.selectExpr(
        "username",
        "is_deleted",
        "country",
        "lower(trim(name)) AS name",
        f"if({DELETED}, {DEPARTURE_DATE}, created) AS day",
    ).filter(
        "name != '' AND country IS NOT NULL AND day IS NOT NULL AND is_deleted IS NOT NULL"
    )
    accounts = materialize(_prefilter_match_candidates(accounts))
    # Deduplicate by name, country and day, so the date range bounds the rows for a frequent name.
    group_keys = ("name", "country", "day")
    groups = accounts.groupBy(*group_keys, "is_deleted").agg(
        expr("min(username) AS spokesperson")
    )
    groups = materialize(groups)

    leaver_patterns = _explode_name_patterns(groups.filter(DELETED)).selectExpr(
        "country",
        "slot",
        "rest",
        "day",
        "struct(day AS left_on, spokesperson) AS former",
    )
    joiner_patterns = _explode_name_patterns(groups.filter(LIVE)).select(
        "country", "slot", "rest", "day", "spokesperson"
    )
    match_rank = """struct(
        if(slot < 0, 0, 1) AS edits,
        datediff(day, former.left_on) AS gap_days,
        former.spokesperson AS former_username)"""
    best_matches = (
        as_of_join(
            joiner_patterns,
            leaver_patterns,
            ["country", "slot", "rest"],
            "day",
            "former",
        )
        .filter("former IS NOT NULL")
        .groupBy("spokesperson")
        .agg(expr(f"min({match_rank}) AS best"))
        .join(groups, "spokesperson")
        .select(*group_keys, "best")
    )
    return lookup_join(
        accounts.filter(LIVE), best_matches, *group_keys, how="inner"
    ).selectExpr("username", "best.former_username", "best.edits", "best.gap_days")


def _prefilter_match_candidates(accounts: DataFrame) -> DataFrame:
    """Drop rows that cannot match (most of the input) with a cheap hash-based blocking pass.

    Two names within edit distance 1 are equal after deleting at most one character from each.
    They also share the half that the edit did not touch. Names are therefore partitioned by half,
    and their many deletion variants are generated and compared within each partition. Variants
    are shuffled only for skewed halves, which are too frequent for a single task.
    """
    halves = _explode_name_halves(accounts.select("country", "name", "is_deleted"))
    is_skewed = col("half").isin(_find_skewed_halves(halves))
    non_skewed = halves.filter(~is_skewed).repartition(
        get_shuffle_partitions(accounts.sparkSession), "half"
    )
    skewed = halves.filter(is_skewed).distinct()
    candidate_hashes = _find_matching_name_hashes(
        _hash_deletion_variants(non_skewed)
    ).union(_find_matching_name_hashes(_hash_deletion_variants(skewed)))
    candidate_hashes = materialize(candidate_hashes.distinct())
    hashed_accounts = accounts.selectExpr("*", _NAME_HASH_EXPR)
    return lookup_join(hashed_accounts, candidate_hashes, "name_hash", how="semi").drop(
        "name_hash"
    )


def _explode_name_halves(accounts: DataFrame) -> DataFrame:
    """Explode each name into its prefix and suffix of length ``width``, hashed as ``half``.

    ``width`` is half the length of a deletion variant, which is either as long as the name or one
    character shorter.
    """
    widths_expr = "sequence(int((length(name) - 1) / 2), int(length(name) / 2))"
    half_expr = "if(is_first, left(name, width), right(name, width))"
    return (
        accounts.selectExpr("*", f"explode({widths_expr}) AS width")
        .selectExpr("*", "explode(array(true, false)) AS is_first")
        .selectExpr("*", f"xxhash64(country, is_first, {half_expr}) AS half")
    )


def _find_skewed_halves(halves: DataFrame) -> list[int]:
    """Return halves with too many variants for one task. Estimation error cannot affect matches."""
    top_halves = halves.selectExpr(f"inline(approx_top_k(half, {_TOP_K_HALVES}))")
    skew_threshold = heavy_key_rows(halves.sparkSession) // _VARIANTS_PER_HALF
    return [
        half for half, _ in top_halves.filter(f"count > {skew_threshold}").collect()
    ]


def _hash_deletion_variants(halves: DataFrame) -> DataFrame:
    """For each name half, hash the deletion variants that leave that half intact.

    A variant is the name without the character at ``slot``; the last slot deletes nothing.
    """
    belongs_to_half = """if(slot = size, width = size div 2,
        width = (size - 1) div 2 AND is_first = (slot >= width))"""
    return (
        halves.selectExpr("*", "length(name) AS size", _NAME_HASH_EXPR)
        .selectExpr("*", "explode(sequence(0, size)) AS slot")
        .filter(belongs_to_half)
        .selectExpr(
            "name_hash",
            "is_deleted",
            "half",
            f"xxhash64({_NAME_WITHOUT_SLOT_EXPR}) AS variant",
        )
    )


def _find_matching_name_hashes(variants: DataFrame) -> DataFrame:
    """Return the ``name_hash`` of each variant shared by a live and a deleted account."""
    window = "OVER (PARTITION BY variant, half)"
    has_match_expr = f"min(is_deleted) {window} != max(is_deleted) {window} AS on_both"
    return (
        variants.selectExpr("name_hash", has_match_expr)
        .filter("on_both")
        .select("name_hash")
    )


def _explode_name_patterns(accounts: DataFrame) -> DataFrame:
    """Explode ``name`` into patterns: the text ``rest`` with a one-character wildcard at ``slot``.

    The wildcard either replaces a character, so the name matches the pattern, or is inserted, so
    the name is one insertion away from it. Slot -1 represents the exact name.
    """
    pattern_key_expr = (
        f"if(length(rest) > {_MAX_PLAIN_PATTERN_LENGTH}, sha2(rest, 256), rest)"
    )
    return (
        accounts.selectExpr("*", "explode(sequence(-1, length(name))) AS slot")
        .selectExpr("*", "explode(array(false, true)) AS blanked")
        .filter("NOT blanked OR slot BETWEEN 0 AND length(name) - 1")
        .withColumn("rest", expr(f"if(blanked, {_NAME_WITHOUT_SLOT_EXPR}, name)"))
        .withColumn("rest", expr(pattern_key_expr))
    )
