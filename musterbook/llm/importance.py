"""Select documents similar to a target corpus using importance resampling.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The target
and the raw corpus are each modeled as a generative bag of hashed n-grams. A document's weight is
its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top
k samples k documents without replacement in proportion to their weights.

The target is far too small to estimate a million probabilities, and estimation noise would dominate
on long texts. It is therefore modeled as a sparse deviation from the raw model, as in Eisenstein et
al., "Sparse Additive Generative Models of Text" (2011): a bucket keeps its background rate unless
its count in the target differs significantly.
"""

import math
import warnings
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from musterbook.llm.arrays import (
    compress,
    decompress,
    split_batches,
    split_words,
    segment_starts,
    segment_sums,
    hash_words,
)
from musterbook.llm.corpus import (
    bounded_sample,
    document_id,
    document_key,
    store,
    text_or_empty,
)

MAX_BUCKETS = 1 << 22

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HISTOGRAM_BINS = 4096
_BUCKETS_PER_CHUNK = 1 << 12
# Significance threshold, in standard deviations, for a bucket's observed vs. expected target count.
_EVIDENCE = 4


def resample(
    documents: DataFrame,
    target: DataFrame,
    fraction: float,
    order: int = 2,
    buckets: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Sample a ``fraction`` of the documents, rounded up, weighted by similarity to ``target``.

    Features are lowercased word n-grams up to length ``order``. A text's weight is the likelihood
    ratio of all its features under the two models, without length normalization.

    Returns ``doc_id``, ``n_words``, ``log_weight`` (natural log), ``sample_key`` (log weight plus
    noise) and ``kept`` for each input row. The noise is derived from a hash of the id, the text and
    ``seed``, so the sample is deterministic across reruns and task retries.

    Tied rows, such as duplicates, are kept or dropped together, so the sample may exceed
    ``fraction``. Null or empty text has log weight 0. If the target has no words, a warning is
    issued, nothing is sampled and the last three columns are null. See ``corpus`` for other edge
    cases.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share must lie between 0 and 1")
    if order < 1 or not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(
            f"the sizes must be positive, with at most {MAX_BUCKETS} buckets"
        )
    raw_counts, target_counts = (
        _count_buckets(df, order, buckets) for df in (documents, target)
    )
    background = (raw_counts + 1 / buckets) / (raw_counts.sum() + 1)
    log_ratios = np.log(fit_target_model(target_counts, background) / background)
    # The broadcast holds one value per bucket, regardless of corpus size.
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features, lengths = hash_ngrams(batch["text"], order, buckets)
            log_weights = segment_sums(
                broadcast_ratios.value[features].sum(axis=0), lengths
            )
            columns = [
                batch["doc_id"],
                lengths,
                log_weights,
                log_weights + batch["noise"].to_numpy(),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "log_weight", "sample_key"]
            )

    hash_bits = shiftrightunsigned(xxhash64(document_key(), lit(seed)), 12)
    noise = -log(-log((hash_bits + 0.5) / 2.0**52))
    inputs = documents.select(
        document_id(), text_or_empty().alias("text"), noise.alias("noise")
    )
    schema = "doc_id bigint, n_words bigint, log_weight double, sample_key double"
    weighted = store(inputs.mapInArrow(compute_weights, schema))
    if not target_counts.any():
        warnings.warn("the target has no words, so no sample is drawn", stacklevel=2)
        null_cols = (
            "double(NULL) AS log_weight",
            "double(NULL) sample_key",
            "boolean(NULL) kept",
        )
        return weighted.selectExpr("doc_id", "n_words", *null_cols)
    sample_size = math.ceil(round(fraction * weighted.count(), 6))
    threshold = (
        kth_largest(weighted, "sample_key", sample_size) if sample_size else math.inf
    )
    return weighted.withColumn("kept", col("sample_key") >= threshold)


def fit_target_model(counts: np.ndarray, background: np.ndarray) -> np.ndarray:
    """Estimate bucket probabilities from the target counts and the background distribution."""
    expected = background * max(counts.sum(), 1)
    smoothed_counts = counts + 0.5
    smoothed_expected = expected + 0.5
    deviance = 2 * (
        smoothed_counts * np.log(smoothed_counts / smoothed_expected)
        - smoothed_counts
        + smoothed_expected
    )
    rates = np.where(deviance > _EVIDENCE**2, smoothed_counts, expected)
    return rates / rates.sum()


def select_target_documents(
    documents: DataFrame, ids: DataFrame, most: int = 100_000
) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, for use as a ``resample`` target.

    At most ``most`` distinct ids are sampled by hash. This limit allows a broadcast join, which
    avoids shuffling the texts. Null ids match nothing.
    """
    distinct_ids = ids.select(document_id()).dropna().distinct()
    sampled_ids = ids.sparkSession.createDataFrame(
        bounded_sample(distinct_ids, xxhash64("doc_id"), most)
    )
    return documents.join(broadcast(sampled_ids), "doc_id", "left_semi")


def hash_ngrams(
    texts: pa.Array, order: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the n-gram ending at each word, by order, and each text's word count."""
    words = split_words(texts)
    hashes = hash_words(pc.utf8_lower(words.vocabulary))[0][words.numbers]
    text_starts = segment_starts(words.lengths)[words.lengths > 0]
    ngram_hashes = [hashes]
    for _ in range(order - 1):
        prefix_hashes = np.roll(ngram_hashes[-1], 1)
        prefix_hashes[text_starts] = 1
        ngram_hashes.append(prefix_hashes * _HASH_BASE + hashes)
    return ((np.stack(ngram_hashes) >> 32) * np.uint64(buckets) >> 32).view(
        np.int64
    ), words.lengths


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact k-th largest value in a column of finite numbers.

    Uses iterative histogram refinement to avoid a global sort.
    """
    value = col(column)
    low, high = df.select(F.min(value), F.max(value)).first()
    while low < high:
        histogram = (
            df.filter(value.between(low, high))
            .groupBy(floor((value - low) / (high - low) * _HISTOGRAM_BINS))
            .agg(F.count("*"), F.min(value), F.max(value))
        )
        for _, count, *bounds in sorted(histogram.collect(), reverse=True):
            if k <= count:
                low, high = bounds
                break
            k -= count
        else:
            raise ValueError("there are fewer than k rows")
    return low


def _count_buckets(documents: DataFrame, order: int, buckets: int) -> np.ndarray:
    """Count n-grams per bucket. Tasks emit compressed chunks of counts, summed as they arrive."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1, buckets), np.int64)
        for batch in split_batches(batches):
            np.add.at(
                counts[0], hash_ngrams(batch["text"], order, buckets)[0].ravel(), 1
            )
        yield _compress_counts(
            {
                start: counts[:, start : start + _BUCKETS_PER_CHUNK]
                for start in range(0, buckets, _BUCKETS_PER_CHUNK)
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _compress_counts(_sum_counts(batches))

    schema = "first bigint, counts binary"
    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, schema
    )
    chunks = _sum_counts(
        partial_counts.repartition("first")
        .mapInArrow(merge_counts, schema)
        .toArrow()
        .to_batches()
    )
    totals = np.zeros(buckets)
    for start, counts in chunks.items():
        totals[start : start + _BUCKETS_PER_CHUNK] = counts[0]
    return totals


def _compress_counts(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array([compress(chunk) for chunk in chunks.values()], pa.binary())
    return pa.record_batch(
        {"first": pa.array(list(chunks), pa.int64()), "counts": counts}
    )


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    chunks = {}
    for batch in batches:
        for start, counts in zip(
            batch["first"].to_pylist(), batch["counts"], strict=True
        ):
            chunks[start] = chunks.get(start, 0) + decompress(counts.as_py())
    return chunks
