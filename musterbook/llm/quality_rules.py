"""Remove per-host boilerplate lines and flag documents with too little remaining content.

Menus, cookie notices and signatures are detected as lines shared by many documents from one host.
This module uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    flatten,
    greatest,
    length,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from musterbook.llm.corpus import (
    WORD,
    shuffle_join_results,
    with_column_evaluated_once,
    unique_column_name,
    store,
    text_or_empty,
)
from musterbook.operators.joins import lookup_join
from musterbook.workspace import release

_SYMBOL = "[#*$%&|<>]"
_IGNORED_IN_LINES = r"[^\p{L}\p{N}\n]+"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document rejection."""

    # A line is boilerplate if its per-host document frequency exceeds both this count and share.
    max_line_documents: int = 5
    max_line_share: float = 0.01
    # A document with removed lines is marked depleted if its remaining text is below either limit.
    min_kept_share: float = 0.5
    min_kept_chars: int = 100
    # A document fails the base checks below this word count or above this repetition percentage.
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return every input row with boilerplate removed from ``text`` and quality columns added.

    Lines are split on ``\\n`` and compared by their lower-cased letters and digits; lines with
    neither are never removed. Identical texts are counted once per host, so exact duplicates and
    repeated rows do not inflate line frequencies. Near-duplicates do, so if every document
    containing a line would be ``depleted``, the one with the lowest MD5 retains that line.
    Documents with a null host are grouped as one host. Null text stays null and fails the minimum
    word count. See ``corpus`` for other edge cases. The added columns are:

    - metrics on the original text: ``n_words``, ``word_chars`` (code points in words),
      ``n_symbols``, ``n_dup_lines`` (lines with a word that duplicate an earlier line) and
      ``n_repeat_words`` (words in trigrams that occur more than once);
    - ``base_failed``: too short or too repetitive, independent of other documents;
    - ``removed_lines`` (zero-based line indices) and ``depleted`` (too little text after removal);
    - ``kept``: neither ``base_failed`` nor ``depleted``.
    """
    text_hash = conv(substring(md5(text_or_empty()), 1, 15), 16, 10).cast("bigint")
    join_key = struct(xxhash64(col(host)).alias("host"), text_hash.alias("text"))
    boilerplate_df = _find_boilerplate(documents, join_key, limits)
    joined_df = shuffle_join_results(
        _with_text_metrics(documents, limits), boilerplate_df, join_key
    )
    is_depleted = coalesce("depleted", lit(False))
    return joined_df.withColumns(
        {
            "text": when(col("removed_lines").isNull(), col("text")).otherwise(
                _remove_lines(col("removed_lines"))
            ),
            "removed_lines": coalesce("removed_lines", array()),
            "depleted": is_depleted,
            "kept": ~col("base_failed") & ~is_depleted,
        }
    )


def _find_boilerplate(
    documents: DataFrame, join_key: Column, limits: QualityThresholds
) -> DataFrame:
    """Return ``(key, removed_lines, depleted)`` for each distinct (host, text) with boilerplate."""
    normalised_lines = split(
        regexp_replace(lower(text_or_empty()), _IGNORED_IN_LINES, ""), "\n"
    )
    line_hashes = transform(
        normalised_lines, lambda line: when(line != "", xxhash64(line))
    )
    line_lengths = transform(split(text_or_empty(), "\n"), length)
    hashed_df = documents.select(
        join_key.alias("key"), line_hashes.alias("line"), line_lengths.alias("chars")
    )
    deduplicated_df = store(hashed_df.dropDuplicates(["key"]))

    line_counts_df = (
        deduplicated_df.selectExpr(
            "key.host", "explode(array_distinct(array_compact(line))) AS line"
        )
        .groupBy("host", "line")
        .agg(count("*").alias("documents"))
        .filter(col("documents") > limits.max_line_documents)
    )
    host_counts_df = deduplicated_df.groupBy(col("key.host").alias("host")).agg(
        count("*").alias("of_host")
    )
    frequent_lines_df = store(
        lookup_join(line_counts_df, host_counts_df, "host")
        .filter(col("documents") > limits.max_line_share * col("of_host"))
        .select("host", "line")
    )

    lines_df = with_column_evaluated_once(
        deduplicated_df, "all_chars", F.expr("aggregate(chars, 0L, (a, b) -> a + b)")
    )
    lines_df = lines_df.selectExpr(
        "key", "all_chars", "posexplode(arrays_zip(line, chars))"
    )
    lines_df = lines_df.select("key", "key.host", "all_chars", "pos", "col.*")
    removed_chars = F.sum("chars").over(Window.partitionBy("key"))
    matches_df = lookup_join(
        lines_df, frequent_lines_df, "host", "line", how="left_semi"
    )
    matches_df = store(
        matches_df.withColumn(
            "depleted", _has_too_little_content(removed_chars, limits)
        )
    )
    retained_lines_df = (
        matches_df.groupBy("host", "line")
        .agg(bool_and("depleted").alias("is_lost"), F.min("key.text").alias("holder"))
        .filter("is_lost")
    )
    keyed_matches_df = matches_df.withColumn("holder", col("key.text"))
    boilerplate_df = store(
        lookup_join(
            keyed_matches_df,
            retained_lines_df,
            "host",
            "line",
            "holder",
            how="left_anti",
        )
        .groupBy("key", "all_chars")
        .agg(
            sort_array(collect_list("pos")).alias("removed_lines"),
            _has_too_little_content(F.sum("chars"), limits).alias("depleted"),
        )
        .drop("all_chars")
    )
    release(deduplicated_df, frequent_lines_df, matches_df)
    return boilerplate_df


def _has_too_little_content(removed_chars: Column, limits: QualityThresholds) -> Column:
    remaining = col("all_chars") - removed_chars
    return (remaining < limits.min_kept_chars) | (
        remaining < limits.min_kept_share * col("all_chars")
    )


def _remove_lines(line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Wrap the lines in a one-element array so the text is split once, not once per line.
    return transform(array(split(text_or_empty(), "\n")), join_remaining_lines)[0]


def _with_text_metrics(documents: DataFrame, limits: QualityThresholds) -> DataFrame:
    temp_names = [
        unique_column_name(documents, name) for name in ("words", "lines", "windows")
    ]
    words, lines, ngrams = map(col, temp_names)
    expressions = (
        regexp_extract_all(text_or_empty(), lit(WORD), 0),
        F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(WORD)),
        _sorted_windows(words),
    )
    for name, expr in zip(temp_names, expressions, strict=True):
        documents = with_column_evaluated_once(documents, name, expr)
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text_or_empty(), lit(_SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(ngrams),
    }
    metrics_df = documents.withColumns(
        {name: expr.cast("bigint") for name, expr in metrics.items()}
    )
    is_too_short = col("n_words") < limits.min_words
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    return metrics_df.drop(*temp_names).withColumn(
        "base_failed", is_too_short | is_repetitive
    )


def _sorted_windows(words: Column) -> Column:
    """Return each n-gram's words and start position, sorted so that duplicates are adjacent."""
    num_ngrams = greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))
    shifted_words = (
        F.slice(words, offset + 1, num_ngrams) for offset in range(_REPEAT_WINDOW)
    )
    return sort_array(
        arrays_zip(*shifted_words, F.slice(sequence(lit(0), num_ngrams), 1, num_ngrams))
    )


def _count_repeated_words(ngrams: Column) -> Column:
    def matches_previous(index: Column) -> Column:
        is_duplicate = index > 0
        for field in map(str, reversed(range(_REPEAT_WINDOW))):
            is_duplicate &= ngrams[index][field] == ngrams[index - 1][field]
        return is_duplicate

    def get_word_positions(index: Column) -> Column:
        starts = (ngrams[index - lag][str(_REPEAT_WINDOW)] for lag in (0, 1))
        return array(
            *(start + offset for start in starts for offset in range(_REPEAT_WINDOW))
        )

    indices = sequence(lit(0), size(ngrams) - 1)
    positions = flatten(
        transform(F.filter(indices, matches_previous), get_word_positions)
    )
    return size(array_distinct(positions))
