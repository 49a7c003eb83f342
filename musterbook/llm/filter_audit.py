"""Measure what each filter in a cleaning pipeline removes under every possible filter order.

The filters a document fails are encoded as a bitmask. Documents are counted by group and mask, and
all metrics are sums over that small aggregate, so no filter order is actually executed.

One filter is exact deduplication. A counting Bloom filter first prunes the texts that are
definitely unique, so only the remaining candidates are shuffled for a full comparison.
"""

import json
from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    when,
    xxhash64,
)

from musterbook.llm.corpus import (
    shuffle_join_results,
    with_column_evaluated_once,
    document_id,
    document_key,
    store,
    text_or_empty,
)
from musterbook.llm.counting_bloom import (
    SketchSize,
    bloom_filter_in_passes,
    build_duplicate_sketch,
)
from musterbook.workspace import release

# Six filters have 720 permutations, which produce 4,320 rows per group.
MAX_FILTERS = 6


def audit_filters(
    documents: DataFrame,
    fail_conditions: Mapping[str, Column],
    dedup_name: str,
    labels: DataFrame | None = None,
    group_col: str = "source",
    sketch: SketchSize = SketchSize(),
    origin: Column | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``part`` is the value of ``group_col``. Filters have single-letter names. ``fail_conditions``
    maps each name to the condition under which a document fails; null counts as a pass. The filter
    named by ``dedup_name`` fails a document if one with a smaller id has the same text, regardless
    of its group or whether it was removed. The metric columns count documents:

    - ``kept``, ``removed``: remaining after this step, and removed by it;
    - ``redundant``: failing this filter, but removed by an earlier step;
    - ``unique_fails``: failing only this filter;
    - ``good_lost``, ``toxic_lost``: removed by this step, with ``quality`` or ``toxic`` equal to 1
      in ``labels``;
    - ``shapley``: removed by this filter, summed over all orders. Divide by the number of orders
      to get the filter's Shapley value.

    ``origin`` is a column that scans can prune on, such as the file path. It does not affect the
    result, but without it the Bloom filter's false positive rate grows once the sketch is too
    large to broadcast.

    Null groups and texts are treated as empty strings. Every row is counted, including repeated
    ones, but rows with the same id are not duplicates of each other. Null ids are excluded from
    deduplication and have no label. If an id has multiple labels, any 1 counts as positive. Empty
    input produces no rows. See ``corpus`` for other edge cases.
    """
    names = [*fail_conditions, dedup_name]
    valid_names = {name for name in names if len(name) == 1 and name.isalpha()}
    if not len(valid_names) == len(names) <= MAX_FILTERS:
        raise ValueError(
            f"name at most {MAX_FILTERS} filters, each by a letter of its own"
        )
    masks = compute_failure_masks(
        documents, list(fail_conditions.values()), group_col, sketch, origin
    )
    return evaluate_filter_orders(count_by_mask(masks, labels), "".join(names))


def compute_failure_masks(
    documents: DataFrame,
    fail_conditions: list[Column],
    group_col: str = "source",
    sketch: SketchSize = SketchSize(),
    origin: Column | None = None,
) -> DataFrame:
    """Return ``(doc_id, part, mask)`` per row, with one bit per condition, then a duplicate bit."""
    bits = (
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions)
    )
    origin_cols = [] if origin is None else [xxhash64(origin).alias("origin")]
    base_masks = store(
        documents.select(
            document_key().alias("key"),
            text_or_empty(group_col).alias("part"),
            sum(bits, lit(0)).alias("mask"),
            *origin_cols,
        )
    )
    texts = documents.select(document_id(), text_or_empty().alias("text"), *origin_cols)
    flagged = shuffle_join_results(
        base_masks, _find_duplicates(texts, base_masks, sketch), col("key")
    )
    mask = col("mask") + when(col("is_duplicate"), 1 << len(fail_conditions)).otherwise(
        0
    )
    return flagged.select("key.doc_id", "part", mask.alias("mask"))


def count_by_mask(masks: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Aggregate to ``(part, mask, documents, good, toxic)``. Counts are additive across splits."""
    if labels is None:
        labeled = masks.selectExpr("*", "false AS good", "false AS toxic")
    else:
        doc_labels = labels.groupBy(document_id().alias("key")).agg(
            expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
        )
        labeled = shuffle_join_results(masks, store(doc_labels), col("doc_id"))
    return labeled.groupBy("part", "mask").agg(
        count("*").alias("documents"),
        *(count_if(name).alias(name) for name in ("good", "toxic")),
    )


def evaluate_filter_orders(counts: DataFrame, filter_names: str) -> DataFrame:
    """Compute the ``audit_filters`` metrics from the output of ``count_by_mask``.

    ``filter_names`` has one letter per mask bit.
    """
    bit_by_name = {name: 1 << i for i, name in enumerate(filter_names)}
    steps = [
        dict(
            filter_order=order,
            step=i + 1,
            own=bit_by_name[name],
            earlier=sum(map(bit_by_name.get, order[:i])),
        )
        for order in map("".join, permutations(filter_names))
        for i, name in enumerate(order)
    ]
    steps_schema = (
        "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    )

    def sum_if(condition: str, value_expr: str = "m.documents") -> str:
        return f"aggregate(masks, 0L, (total, m) -> total + if({condition}, {value_expr}, 0L))"

    fails = "m.mask & own != 0"
    passes_earlier = "m.mask & earlier = 0"
    # Each filter that a document fails comes first in the same number of permutations.
    shapley_expr = (
        f"m.documents * ({factorial(len(filter_names))} div bit_count(m.mask))"
    )
    return (
        counts.groupBy("part")
        .agg(expr("collect_list(struct(mask, documents, good, toxic)) AS masks"))
        .select("*", inline(from_json(lit(json.dumps(steps)), steps_schema)))
        .selectExpr(
            "part",
            "filter_order",
            "step",
            f"{sum_if(f'{passes_earlier} AND NOT {fails}')} AS kept",
            f"{sum_if(f'{passes_earlier} AND {fails}')} AS removed",
            f"{sum_if(f'NOT {passes_earlier} AND {fails}')} AS redundant",
            f"{sum_if('m.mask = own')} AS unique_fails",
            f"{sum_if(f'{passes_earlier} AND {fails}', 'm.good')} AS good_lost",
            f"{sum_if(f'{passes_earlier} AND {fails}', 'm.toxic')} AS toxic_lost",
            f"{sum_if(fails, shapley_expr)} AS shapley",
        )
    )


def _find_duplicates(
    texts: DataFrame, base_masks: DataFrame, size: SketchSize
) -> DataFrame:
    """Return ``(key, is_duplicate)`` for documents whose text also appears under a smaller id."""
    text_hash = col("text_hash")
    texts = with_column_evaluated_once(
        texts.dropna(subset="doc_id"), "text_hash", xxhash64("text")
    )
    keys = base_masks.filter("key.doc_id IS NOT NULL").withColumn(
        "text_hash", col("key.text_hash")
    )
    sketch = build_duplicate_sketch(
        keys, text_hash, size, fold="origin" not in texts.columns
    )
    candidate_keys = sketch.possible_repeats(keys.drop("part", "mask"), text_hash)
    if sketch.is_broadcast:
        candidate_texts = sketch.possible_repeats(texts, text_hash)
    else:
        candidate_keys = store(candidate_keys)
        passes = map(
            _min_id_per_text,
            bloom_filter_in_passes(
                texts, candidate_keys, text_hash, col("origin"), size
            ),
        )
        candidate_texts = store(next(passes), then=passes)
    canonical_keys = _min_id_per_text(candidate_texts).select(
        document_key().alias("key")
    )
    duplicate_keys = (
        candidate_keys.select("key")
        .distinct()
        .join(canonical_keys.hint("shuffle_hash"), "key", "anti")
    )
    duplicates = store(duplicate_keys.withColumn("is_duplicate", lit(True)))
    release(sketch.bits, candidate_keys, candidate_texts)
    return duplicates


def _min_id_per_text(texts: DataFrame) -> DataFrame:
    """Return each text's smallest id. Partial aggregation shuffles one row per text per task."""
    return texts.groupBy("text_hash", "text").agg(F.min("doc_id").alias("doc_id"))
