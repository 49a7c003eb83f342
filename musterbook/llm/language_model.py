"""Score documents with an n-gram model smoothed by deleted interpolation.

Jelinek and Mercer, "Interpolated estimation of Markov source parameters from sparse data" (1980).
Each order interpolates its maximum-likelihood estimate with the next lower-order model, and
unigrams are interpolated with the uniform distribution:

    P[n](word | context) = w * count(context, word) / count(context) + (1 - w) * P[n - 1]

The weight ``w`` depends on the order and on the context's frequency bucket, with one bucket per
power of two. An unseen context has weight 0.

The weights are fitted by expectation-maximisation (EM) on leave-one-out counts. Each training
document is predicted from all the others, so the same text is used for both counting and fitting.
The counts stay distributed; only a bounded-size histogram is collected to the driver.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from musterbook.llm.arrays import (
    compress,
    decompress,
    to_list_array,
    segment_ids,
    segment_starts,
    segment_sums,
)
from musterbook.llm.blocks import (
    Block,
    KeyedValues,
    compute_block_responses,
    build_document_blocks,
    read_block,
    build_aggregator,
    cogroup_with_responses,
)
from musterbook.llm.corpus import document_id, store, text_or_empty
from musterbook.workspace import release

# Arbitrary constants: the start and end token hashes, and the base of the polynomial n-gram hash.
_START = 0x243F6A8885A308D3
_END = 0x13198A2E03707344
_BASE = 0x9E3779B97F4A7C15

_BUCKETS = 64
_RATIO_BINS, _BINS_PER_DOUBLING = 2048, 16
_TOLERANCE = 1e-7

_COUNTED_BLOCKS_SCHEMA = """doc_ids array<bigint>, held_out array<boolean>, trains array<boolean>,
    lengths array<bigint>, counts array<binary>, train_documents bigint, train_tokens bigint,
    train_types double"""
_SCORES_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double"""


class _TrainingStats(NamedTuple):
    """Document, token and distinct-token counts for the training set."""

    documents: int
    tokens: int
    types: int


def score_documents(
    documents: DataFrame, held_out: Column, order: int = 3
) -> DataFrame:
    """Train a model on the documents where ``held_out`` is false, then score every document.

    Each text is tokenized into words, with A to Z lower-cased, plus an end token. Returns one row
    per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed unigram model),
    ``score`` (log10 probability under the trained model) and ``perplexity``. All out-of-vocabulary
    words share one extra vocabulary entry.

    A null or empty text contains only the end token. Duplicate rows are counted separately.
    Documents with a null ``held_out`` are scored but excluded from training. If the training set is
    empty, every token is unknown and every score is 0. See ``corpus`` for other edge cases.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    block_counts = _count_block_ngrams(documents, held_out, order)
    totals = block_counts.select(
        F.sum("train_documents"), F.sum("train_tokens"), F.sum("train_types")
    )
    training = _TrainingStats(*(round(total or 0) for total in totals.first()))
    weights = []
    for _ in range(order):
        weights.append(_fit_next_order_weights(block_counts, training, weights))
    block_counts = block_counts.select("lengths", "counts", "doc_ids", "held_out")
    scores = block_counts.mapInArrow(
        partial(_score_batches, training, weights), _SCORES_SCHEMA
    )
    return scores.withColumn("perplexity", expr("power(10, -score / n_tokens)"))


def fit_mixture_weights(
    buckets: np.ndarray, ratios: np.ndarray, event_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's mixture weight by running EM to convergence.

    The parallel arrays give the number of held-out events for each bucket and likelihood ratio
    (higher order over lower order). One pseudocount per component keeps the fitted weights away
    from 0 and 1. Weights for empty buckets are interpolated from their neighbours.
    """
    totals = np.bincount(buckets, event_counts, _BUCKETS)
    weights = np.full(_BUCKETS, 0.5)
    prev_weights = np.zeros(_BUCKETS)
    while np.abs(weights - prev_weights).max() > _TOLERANCE:
        prev_weights = weights
        weighted_ratios = weights[buckets] * ratios
        expected_counts = (
            event_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        )
        weights = (np.bincount(buckets, expected_counts, _BUCKETS) + 1) / (totals + 2)
    if len(nonempty_buckets := np.flatnonzero(totals)):
        weights = np.interp(
            np.arange(_BUCKETS), nonempty_buckets, weights[nonempty_buckets]
        )
    weights[0] = 0
    return weights


def _count_block_ngrams(
    documents: DataFrame, held_out: Column, order: int
) -> DataFrame:
    """Return one row per block with counts of the n-gram ending at each token, for each order.
    N-grams are counted both across the training set and within the token's own document.
    """
    is_train = coalesce(~held_out, lit(False))
    split_flags = (held_out.alias("held_out"), is_train.alias("trains"))
    blocks = build_document_blocks(
        documents.select(document_id(), *split_flags, text_or_empty().alias("text"))
    )
    aggregator = build_aggregator(blocks, np.add)

    def count_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = read_block(row["documents"][0], lower_case=True)
        lengths = block.lengths + 1
        train_mask = _to_numpy_mask(block.documents["trains"])
        counts = []
        for n in range(1, order + 1):
            order_responses = responses.filter(pc.equal(responses["n"], n))
            (train_counts,), ngram_ids = aggregator.read(
                _ngrams(n, block), order_responses
            )
            counts.append(
                compress([train_counts, _count_within_documents(lengths, ngram_ids)])
            )
            if n == 1:
                # Each occurrence adds 1 / count, so every distinct token sums to one over the corpus.
                partial_vocab_size = float(
                    (1 / train_counts[np.repeat(train_mask, lengths)]).sum()
                )
        columns = {
            "doc_ids": to_list_array(block.documents["doc_id"], [len(lengths)]),
            "held_out": to_list_array(block.documents["held_out"], [len(lengths)]),
            "trains": [train_mask],
            "lengths": [lengths],
            "counts": [counts],
            "train_documents": [int(train_mask.sum())],
            "train_tokens": [int(lengths[train_mask].sum())],
            "train_types": [partial_vocab_size],
        }
        return pa.table(columns)

    orders = range(1, order + 1)
    by_order = {
        n: compute_block_responses(
            blocks, aggregator, partial(_ngrams, n), lower_case=True
        )
        for n in orders
    }
    responses = reduce(
        DataFrame.unionByName, (by_order[n].withColumn("n", lit(n)) for n in by_order)
    )
    result = store(
        cogroup_with_responses(blocks, responses, aggregator).applyInArrow(
            count_block, _COUNTED_BLOCKS_SCHEMA
        )
    )
    release(blocks, *by_order.values())
    return result


def _to_numpy_mask(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _ngrams(n: int, block: Block) -> KeyedValues:
    """Hash the n-gram ending at each token, with a count of 1 in training documents and 0 elsewhere."""
    lengths = block.lengths + 1
    ngram_hashes = token_hashes = np.insert(
        block.hashes, np.cumsum(block.lengths), _END, axis=1
    )
    for _ in range(n - 1):
        ngram_hashes = (
            _lag_within_documents(ngram_hashes, lengths, _START) * np.uint64(_BASE)
            + token_hashes
        )
    return KeyedValues(
        *ngram_hashes,
        np.repeat(_to_numpy_mask(block.documents["trains"]), lengths)[np.newaxis],
    )


def _lag_within_documents(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, 1, axis=-1)
    shifted[..., segment_starts(lengths)] = fill_value
    return shifted


def _count_within_documents(lengths: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
    doc_ngram_keys = segment_ids(lengths) << 32 | ngram_ids
    _, inverse, counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    return counts[inverse]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each block's ``lengths`` and ``counts``, followed by its other columns as arrays."""
    for batch in batches:
        for lengths, counts, *other_columns in zip(*batch.columns, strict=True):
            yield lengths.values.to_numpy(), counts.as_py(), *(
                column.values for column in other_columns
            )


def _mle_estimates(
    lengths: np.ndarray,
    counts: Sequence[bytes],
    training: _TrainingStats,
    deleted: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-token maximum-likelihood estimates and context buckets for each order.

    If given, the ``deleted`` mask selects training documents for leave-one-out estimation: each is
    estimated with its own counts subtracted.
    """
    context_counts = np.full(lengths.sum(), training.tokens)
    num_documents = training.documents
    if deleted is not None:
        token_mask = np.repeat(deleted, lengths)
        lengths = lengths[deleted]
        context_counts = context_counts[token_mask] - np.repeat(lengths, lengths)
        num_documents = num_documents - 1
    for compressed in counts:
        train_counts, within_doc_counts = decompress(compressed)
        if deleted is not None:
            train_counts = (train_counts - within_doc_counts)[token_mask]
        yield train_counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1]
        # Every word is followed by a token, so n-gram counts are the next order's context counts.
        context_counts = _lag_within_documents(train_counts, lengths, num_documents)


def _interpolate(
    estimates: Iterator[tuple[np.ndarray, np.ndarray]],
    weights: Sequence[np.ndarray],
    training: _TrainingStats,
) -> np.ndarray | float:
    """Interpolate the orders that have weights, leaving higher-order estimates unconsumed."""
    probs = 1 / (training.types + 1)
    for bucket_weights, (estimate, buckets) in zip(weights, estimates, strict=False):
        weight = bucket_weights[buckets]
        probs = weight * estimate + (1 - weight) * probs
    return probs


def _fit_next_order_weights(
    block_counts: DataFrame, training: _TrainingStats, lower_weights: list[np.ndarray]
) -> np.ndarray:
    """Fit the weights for the order after ``lower_weights``, binning events by likelihood ratio."""

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        event_counts, ratio_sums = np.zeros((2, _BUCKETS * _RATIO_BINS))
        for lengths, counts, is_train in _rows(batches):
            estimates = _mle_estimates(
                lengths, counts, training, deleted=_to_numpy_mask(is_train)
            )
            lower_probs = _interpolate(estimates, lower_weights, training)
            estimate, buckets = next(estimates)
            ratios = estimate / lower_probs
            bins = (
                np.log2(np.maximum(ratios, 1e-300)) * _BINS_PER_DOUBLING
                + _RATIO_BINS / 2
            )
            cells = buckets * _RATIO_BINS + bins.clip(0, _RATIO_BINS - 1).astype(
                np.int64
            )
            event_counts += np.bincount(cells, minlength=len(event_counts))
            ratio_sums += np.bincount(cells, ratios, len(event_counts))
        cells = np.flatnonzero(event_counts)
        yield pa.record_batch(
            {"cell": cells, "events": event_counts[cells], "mass": ratio_sums[cells]}
        )

    histogram = (
        block_counts.select(
            "lengths",
            F.slice("counts", 1, len(lower_weights) + 1).alias("counts"),
            "trains",
        )
        .mapInArrow(build_histogram, "cell bigint, events double, mass double")
        .filter(f"cell >= {_RATIO_BINS}")
        .groupBy("cell")
        .sum("events", "mass")
        .toArrow()
        .sort_by("cell")
    )
    cells, event_counts, ratio_sums = (
        column.to_numpy() for column in histogram.columns
    )
    return fit_mixture_weights(
        cells // _RATIO_BINS, ratio_sums / event_counts, event_counts
    )


def _score_batches(
    training: _TrainingStats,
    weights: Sequence[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for lengths, counts, doc_ids, held_out in _rows(batches):
        unigram_counts, _ = decompress(counts[0])
        add_one_probs = (unigram_counts + 1) / (training.tokens + training.types + 1)
        model_probs = _interpolate(
            _mle_estimates(lengths, counts, training, None), weights, training
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "held_out": held_out,
                "n_tokens": lengths,
                "n_known": segment_sums(unigram_counts > 0, lengths),
                "train_tokens": np.full(len(lengths), training.tokens),
                "base_score": segment_sums(np.log10(add_one_probs), lengths),
                "score": segment_sums(np.log10(model_probs), lengths),
            }
        )
