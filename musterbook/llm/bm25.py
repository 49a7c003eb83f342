"""A BM25 inverted index that uses block-max WAND to find every entry above a score threshold.

Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). The maximum weight
of each term's posting list is used to select a pivot: the first entry that could reach the
threshold. The block maxima at the pivot then decide whether to score it or skip those blocks.

Spark computes the posting weights. Scores are normalized by an entry's score against its own terms,
so one threshold suits entries of any length. Search is vectorized: a batch of queries advances its
cursors in lockstep.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p

from musterbook.llm.arrays import segment_ids, concat_ranges, segment_starts
from musterbook.operators.joins import lookup_join

# Rounding error in the summed weights must not cause a missed match.
_SCORE_TOLERANCE = 1e-6
_END_OF_POSTINGS = 0xFFFFFFFF


class InvertedIndex(NamedTuple):
    """Sorted ``terms``, their score upper ``bounds``, and their concatenated posting lists.

    A posting's key is ``term_id << 32 | entry_id``. A block's key is the key of its last posting.
    """

    terms: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    block_keys: np.ndarray
    block_bounds: np.ndarray


def build_weighted_postings(
    entries: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Build ``(entry, term, weight)`` postings from rows with a unique ``entry`` and its ``terms``."""
    num_entries, avg_length = entries.selectExpr(
        "count(*)", "coalesce(avg(size(terms)), 1)"
    ).first()
    term_freqs = (
        entries.selectExpr("entry", "size(terms) AS length", "explode(terms) AS term")
        .groupBy("entry", "length", "term")
        .agg(count("*").alias("frequency"))
    )
    doc_freqs = (
        entries.selectExpr("explode(array_distinct(terms)) AS term")
        .groupBy("term")
        .count()
    )
    idf = log1p((num_entries - col("count") + 0.5) / (col("count") + 0.5))
    length_norm = k1 * (1 - b + b * col("length") / avg_length)
    weight = idf * col("frequency") * (k1 + 1) / (col("frequency") + length_norm)
    normalized_weight = weight / F.sum(weight).over(Window.partitionBy("entry"))
    return lookup_join(term_freqs, doc_freqs, "term").select(
        "entry", "term", normalized_weight.alias("weight")
    )


def build_index(
    entry_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, block_size: int = 16
) -> InvertedIndex:
    """Build a block-max index from at least one posting. Entry IDs must be below 2**32 - 1."""
    order = np.lexsort((entry_ids, terms))
    unique_terms, lengths = np.unique(terms, return_counts=True)
    keys, weights = segment_ids(lengths) << 32 | entry_ids[order], weights[
        order
    ].astype(np.float32)
    block_starts = np.flatnonzero(concat_ranges(0, lengths) % block_size == 0)
    bounds, block_bounds = (
        np.maximum.reduceat(weights, starts)
        for starts in (segment_starts(lengths), block_starts)
    )
    return InvertedIndex(
        unique_terms,
        bounds,
        keys,
        weights,
        keys[np.roll(block_starts, -1) - 1],
        block_bounds,
    )


def lookup_term_ids(index: InvertedIndex, terms: np.ndarray) -> np.ndarray:
    """Return each term's ID in the index, or -1 if it is missing."""
    term_ids = np.searchsorted(index.terms, terms)
    return np.where(index.terms.take(term_ids, mode="clip") == terms, term_ids, -1)


def search(
    index: InvertedIndex, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
) -> list[tuple[int, int, float]]:
    """Return every ``(query, entry, score)`` scoring at least ``threshold``, which must be positive.

    ``query_ids`` and ``term_ids`` pair each query with its terms; duplicate terms count once.
    """
    pairs = np.sort(query_ids << 32 | term_ids)
    pairs = pairs[_run_starts(pairs)]
    query, term, matches, min_score = (
        pairs >> 32,
        _low_32_bits(pairs),
        [],
        threshold - _SCORE_TOLERANCE,
    )
    entry = _seek(index.keys, term, 0)[1]
    while len(query):
        order = np.argsort(query << 32 | entry, kind="stable")
        query, term, entry = query[order], term[order], entry[order]
        query_starts = _run_starts(query)
        query_idx = segment_ids(np.diff(query_starts, append=len(query)))

        upper_bounds = np.cumsum(index.bounds[term], dtype=float)
        upper_bounds -= np.append(0, upper_bounds)[query_starts][query_idx]
        pivots = np.minimum.reduceat(
            np.where(upper_bounds >= min_score, entry, _END_OF_POSTINGS), query_starts
        )
        in_prefix = entry <= pivots[query_idx]
        prefix_cursors = np.flatnonzero(
            in_prefix & (pivots < _END_OF_POSTINGS)[query_idx]
        )

        blocks, block_ends = _seek(
            index.block_keys, term[prefix_cursors], pivots[query_idx[prefix_cursors]]
        )
        block_bounds = index.block_bounds[blocks] * (block_ends < _END_OF_POSTINGS)
        is_candidate = (
            np.bincount(query_idx[prefix_cursors], block_bounds, len(query_starts))
            >= min_score
        )

        scored_cursors = prefix_cursors[is_candidate[query_idx[prefix_cursors]]]
        postings, posting_entries = _seek(
            index.keys, term[scored_cursors], pivots[query_idx[scored_cursors]]
        )
        weights = index.weights[postings] * (
            posting_entries == pivots[query_idx[scored_cursors]]
        )
        scores = np.bincount(query_idx[scored_cursors], weights, len(query_starts))
        hits = (
            column[scores >= min_score].tolist()
            for column in (query[query_starts], pivots, scores)
        )
        matches += zip(*hits, strict=True)

        # If the pivot was pruned, nothing can match until a current block ends or another list begins.
        boundaries = np.where(in_prefix, _END_OF_POSTINGS, entry)
        boundaries[prefix_cursors] = np.minimum(block_ends + 1, _END_OF_POSTINGS)
        targets = np.where(
            is_candidate, pivots + 1, np.minimum.reduceat(boundaries, query_starts)
        )
        entry[in_prefix] = _END_OF_POSTINGS
        entry[prefix_cursors] = _seek(
            index.keys, term[prefix_cursors], targets[query_idx[prefix_cursors]]
        )[1]
        query, term, entry = (
            column[entry < _END_OF_POSTINGS] for column in (query, term, entry)
        )
    return matches


def _seek(
    keys: np.ndarray, term_ids: np.ndarray, target: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and entry ID of each term's first key at or after ``target``.

    The entry ID is ``_END_OF_POSTINGS`` if there is no such key.
    """
    target_keys = term_ids << 32 | target
    positions = np.minimum(np.searchsorted(keys, target_keys), len(keys) - 1)
    found = keys[positions]
    return positions, np.where(
        (found >= target_keys) & (found >> 32 == term_ids),
        _low_32_bits(found),
        _END_OF_POSTINGS,
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _low_32_bits(keys: np.ndarray) -> np.ndarray:
    return keys & 0xFFFFFFFF
