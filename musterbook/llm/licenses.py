"""Detect the licence of each file in a tree from its own notice or the nearest licence file.

Passages that mention licensing are compared with templates by TF-IDF cosine similarity. Vectors are
stored as sparse rows, so dot products are computed by joining on the term. The most similar
template determines the licence, provided that the version matches. A file without a notice inherits
from the nearest ancestor directory that has a licence file.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    inline,
    lit,
    log,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from musterbook.llm.corpus import join_results, unique_column_name, store, text_or_empty
from musterbook.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from musterbook.operators.joins import lookup_join
from musterbook.workspace import release

# Reported when a text mentions its licence but the licence cannot be identified.
UNKNOWN = "NOASSERTION"

_LICENSE_KEYWORDS = "(?i)licen[cs]|rights res|redistribution|permission (is|to)|public domain|cc[ -]by|cc0"
_TERM = "[a-z][a-z0-9]*+"
_WORD_SEPARATOR = r"[\s#*/;%-]++"
_NEGATED_GRANT = (
    rf"(?i)(?:\bnot|n't|\bnever|\bno{_WORD_SEPARATOR}longer){_WORD_SEPARATOR}(?:be(?:en)?{_WORD_SEPARATOR})?"
    rf"(?:licen[cs]ed|released|distributed|available|covered){_WORD_SEPARATOR}(?:under|by)\b[^.]*+"
)
_SPDX_NAME = r"\(*+[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?\)*+"
_SPDX_TAG = rf"SPDX-License-Identifier:\h*+({_SPDX_NAME}(?:\h++(?i:OR|AND|WITH)\h++{_SPDX_NAME})*+)"
_TITLE = r"(?is)\A\s*+(.{0,100}?(?:version\s++|cc0\s++)[0-9]++(?:\.[0-9]++)*+)"
# A licence file with more mentions of "license" than this is treated as a full licence text.
_MAX_NOTICE_MENTIONS = 20
_COPYRIGHT = r"(?i)(copyright\W+(c\W+)?|\(c\) *|© *)[0-9]{4}.*?(?=all rights|\. |\n|$)"
_COMMENT_MARK = r"[ \t]*+(?:[#*;%]|/[/*]|--)"

# A licence filename may include the licence and version. Only plain-text extensions are allowed,
# which excludes source files.
_FAMILY = "(apache|bsd|cc0|isc|lesser|lib|mit|mpl|[al]?gpl)"
_LICENSE_FILE = (
    rf"(?i)(^|/)({_FAMILY}[-_])?((un)?licen[cs]e|copying|copyright)(\.{_FAMILY})?"
    r"([-_][^/.]*+|\.?v?[0-9][^/.]*+)*+(\.(txt|md|markdown|rst))?\z"
)

# Search for headers in every comment block, paragraph, line and sentence.
_PASSAGE_BREAKS = (rf"\n(?!{_COMMENT_MARK})", r"\n[^\w\n]*+\n", r"\n", r"(?<=[.!?])\s")


def detect_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Add the detected licence to each row of ``files``, which must have ``path`` and ``text``.

    The added columns are ``license`` (a name from ``templates``), its cosine ``similarity``, the
    ``origin`` (``header``, ``license_file`` or ``inherited``) and the ``license_path`` of the
    declaring file; all are null if no licence is found. A header may appear anywhere in the text.
    An SPDX tag's expression is used verbatim. Otherwise a grant takes precedence over "all rights
    reserved", and grants are ranked by how much text they match. A full licence text is matched
    only as a whole and by its title, since its individual sentences also mention other licences.

    The licence is ``UNKNOWN`` for a template match with a different version, for a negated grant
    alone ("not licensed under"), and for an unmatched licence file. ``UNKNOWN`` is also inherited.

    The path separator is ``/``. A file with a null path is classified by its header only, a null
    text has no header, and duplicate rows and paths are each classified by their own text. Ties go
    to the name that sorts last. Other columns pass through unless an added column replaces them.
    """
    is_license_file = text_or_empty("path").rlike(_LICENSE_FILE)
    content_key = struct(
        xxhash64(text_or_empty()).alias("text"), is_license_file.alias("whole")
    )
    candidate_files = files.filter(
        is_license_file | text_or_empty().rlike(_LICENSE_KEYWORDS)
    )
    passages = _extract_passages(is_license_file).alias("passages")
    explicit_match = _explicit_match().alias("match")
    candidate_files = store(
        candidate_files.select(
            "path", content_key.alias("key"), passages, explicit_match
        )
    )
    declared = store(
        _detect_declared_licenses(candidate_files, templates, min_similarity)
    )
    license_files = lookup_join(
        candidate_files.filter("key.whole").select("path", "key"), declared, "key"
    )
    inherited = store(_resolve_inherited_licenses(files, license_files))
    release(candidate_files)

    declared_col, inherited_col = (
        unique_column_name(files, name) for name in ("own", "above")
    )
    joined = join_results(
        files, declared.withColumnRenamed("match", declared_col), content_key
    )
    joined = join_results(
        joined, inherited.withColumnRenamed("match", inherited_col), _parent_directory()
    )
    origin = when(
        col(declared_col).isNotNull(),
        when(is_license_file, "license_file").otherwise("header"),
    ).when(col(inherited_col).isNotNull(), "inherited")
    resolved = coalesce(col(declared_col).withField("path", col("path")), inherited_col)
    columns = {
        "license": resolved["license"],
        "similarity": resolved["similarity"],
        "origin": origin,
    }
    return joined.withColumns({**columns, "license_path": resolved["path"]}).drop(
        declared_col, inherited_col
    )


def compute_similarities(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return ``(passage_id, template, license, norm, similarity)`` for pairs that share a term.

    ``passages`` has a unique ``passage_id`` and ``passage``. A term's TF-IDF weight is
    ``1 + ln(count)`` times ``1 + ln((1 + licences) / (1 + licences whose templates contain it))``.
    Numbers are ignored. Copyright statements are stripped, since templates cannot anticipate the
    copyright holders' names.
    """
    postings, default_idf = _build_template_postings(passages.sparkSession, templates)
    normalized_text = lower(regexp_replace("passage", _COPYRIGHT, ""))
    terms = explode(regexp_extract_all(normalized_text, lit(_TERM), 0)).alias("term")
    term_counts = passages.select("passage_id", terms).repartition("passage_id")
    term_counts = term_counts.groupBy("passage_id", "term").count()
    # Safe to broadcast: the postings scale with the templates, which already fit in driver memory.
    weighted_terms = term_counts.join(broadcast(postings), "term", "left").withColumn(
        "weight", (1 + log("count")) * coalesce("rarity", lit(default_idf))
    )
    passage_norm = sqrt(
        F.sum(F.pow("weight", 2)).over(Window.partitionBy("passage_id"))
    )
    return (
        weighted_terms.withColumn("weight", col("weight") / passage_norm)
        .select("passage_id", "weight", inline("holders"))
        .groupBy("passage_id", "template", "license", "norm")
        .agg(F.round(F.sum(col("weight") * col("share")), 9).alias("similarity"))
    )


def _build_template_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, float]:
    """Return an inverted index of IDFs and normalised template weights, and the IDF for unseen terms."""
    template_counts = [
        (name, Counter(re.findall(_TERM, text.lower()))) for name, text in templates
    ]
    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, counts in template_counts for term in counts
        }
    )
    default_idf = 1 + math.log(1 + len(dict(templates)))
    idf = {
        term: default_idf - math.log(1 + num_licenses)
        for term, num_licenses in doc_freq.items()
    }
    postings = {term: [] for term in idf}
    for template_id, (name, counts) in enumerate(template_counts):
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in counts.items()
        }
        norm = math.hypot(*weights.values())
        for term, weight in weights.items():
            postings[term].append((template_id, name, norm, weight / norm))
    schema = """term string, rarity double,
        holders array<struct<template: int, license: string, norm: double, share: double>>"""
    rows = [(term, idf[term], postings[term]) for term in sorted(idf)]
    return spark.createDataFrame(rows, schema), default_idf


def _extract_passages(is_license_file: Column) -> Column:
    text = regexp_replace(text_or_empty(), _NEGATED_GRANT, "")
    parts = concat(*(split(text, pattern) for pattern in _PASSAGE_BREAKS))
    notices = F.filter(parts, lambda part: part.rlike(_LICENSE_KEYWORDS))
    text_and_title = array(text, regexp_extract(text, _TITLE, 1))
    is_full_text = regexp_count(text, lit("(?i)licen[cs]e")) > _MAX_NOTICE_MENTIONS
    return array_distinct(
        when(~is_license_file, notices)
        .when(is_full_text, text_and_title)
        .otherwise(concat(notices, text_and_title))
    )


def _match_struct(
    rank: Column, match_score: Column, license: Column, similarity: Column
) -> Column:
    """Build a match struct, where greater is better. Ranks: 3 SPDX tag, 2 grant, 1 unknown, 0 rights reserved."""
    fields = {
        "rank": rank,
        "wording": match_score,
        "license": license,
        "similarity": similarity,
    }
    return struct(*(column.alias(name) for name, column in fields.items()))


def _unknown_match(rank: int) -> Column:
    return _match_struct(lit(rank), lit(0.0), lit(UNKNOWN), lit(None).cast("double"))


def _explicit_match() -> Column:
    """Return a match from the text's SPDX tags, else ``UNKNOWN`` for a negated grant, else null."""
    tags = array_distinct(regexp_extract_all(text_or_empty(), lit(_SPDX_TAG), 1))
    parenthesized_tags = transform(tags, lambda tag: format_string("(%s)", tag))
    expression = array_join(
        when(size(tags) > 1, parenthesized_tags).otherwise(tags), " AND "
    )
    spdx_match = _match_struct(lit(3), lit(0.0), expression, lit(1.0))
    return when(size(tags) > 0, spdx_match).when(
        text_or_empty().rlike(_NEGATED_GRANT), _unknown_match(1)
    )


def _version_pattern(name: str, text: str) -> str:
    """Return a regex for the version in both a template's name and text, or a match-all if there is none."""
    version_match = re.search(r"-([0-9]+(?:\.[1-9][0-9]*)?)", name)
    pattern = (
        version_match
        and rf"(?<![0-9])(?<![0-9]\.){re.escape(version_match[1])}(?:\.0)?(?!\.?[0-9])"
    )
    return pattern if pattern and re.search(pattern, text) else ""


def _detect_declared_licenses(
    candidate_files: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_similarity: float,
) -> DataFrame:
    """Return ``(key, match)`` with the best match for each text that declares a licence."""
    passages = candidate_files.select("key", explode("passages").alias("passage"))
    passages = passages.withColumn("passage_id", xxhash64("passage"))
    distinct_passages = passages.select("passage_id", "passage").distinct()
    hits = compute_similarities(distinct_passages, templates).filter(
        col("similarity") >= min_similarity
    )
    hits = hits.groupBy("passage_id").agg(
        collect_list(struct("similarity", "template", "license", "norm")).alias("near")
    )
    version_patterns = split(
        lit(" ".join(_version_pattern(*template) for template in templates)), " "
    )

    def score_hit(hit: Column) -> Column:
        rank = when(hit["license"] == ALL_RIGHTS_RESERVED, 0).otherwise(2)
        known_match = _match_struct(
            rank, hit["similarity"] * hit["norm"], hit["license"], hit["similarity"]
        )
        match = when(
            rlike("passage", version_patterns[hit["template"]]), known_match
        ).otherwise(_unknown_match(1))
        return struct(hit["similarity"].alias("similarity"), match.alias("match"))

    best_matches = distinct_passages.join(hits, "passage_id").select(
        "passage_id", array_max(transform("near", score_hit))["match"].alias("match")
    )
    return (
        lookup_join(passages.drop("passage"), best_matches, "passage_id", how="inner")
        .select("key", "match")
        .union(candidate_files.select("key", "match"))
        .groupBy("key")
        .agg(F.max("match").alias("match"))
        .filter("match IS NOT NULL OR key.whole")
        .withColumn("match", coalesce("match", _unknown_match(-1)))
    )


def _parent_directory() -> Column:
    """Return the normalised parent directory, with a slash after each component; null for a null path."""
    directory = regexp_extract("path", "(?s)^(.*/)?", 0)
    return regexp_replace(directory, r"(?<![^/])\.?/", "")


def _resolve_inherited_licenses(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return ``(key, match)`` per directory, from the nearest licence file in or above it, if any."""
    declared = license_files.groupBy(_parent_directory().alias("ancestor")).agg(
        F.max(col("match").withField("path", col("path"))).alias("match")
    )
    ancestors = (
        files.select(_parent_directory().alias("key"))
        .distinct()
        .selectExpr("key", "explode(sequence(0, regexp_count(key, '/'))) AS depth")
        .selectExpr(
            "*",
            "if(depth = 0, '', substring_index(key, '/', depth) || '/') AS ancestor",
        )
    )
    ancestor_matches = lookup_join(ancestors, declared, "ancestor", how="inner")
    return ancestor_matches.groupBy("key").agg(max_by("match", "depth").alias("match"))
