"""A distributed counting Bloom filter that identifies rows that are definitely unique.

Each value increments three counters in one shard. If any of them ends at 1, the value is unique.
Each task builds a partial sketch and these are merged by shard, so even a hot value covering a
third of the table costs only three counters per task. The shard count scales with the table.

Lookups need only one bit per merged counter, meaning "2 or more". These bitmaps are broadcast when
small enough. Otherwise the hashes are shuffled to their shards, and the wide rows of the candidate
duplicates are fetched in multiple passes, each with its own small filter. This keeps the false
positive rate independent of table size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from musterbook.llm.arrays import compress, decompress
from musterbook.llm.corpus import store
from musterbook.workspace import release

_CELL_BITS = 20
_CELLS = 1 << _CELL_BITS
_SHIFTS = (0, _CELL_BITS, 2 * _CELL_BITS)
SHARD_BYTES = _CELLS // 8
_ROWS_PER_SKETCH = 1 << 20


@dataclass(frozen=True)
class SketchSize:
    """Sketch sizing options. 16 counters per row give a false positive rate of about 0.5%."""

    counters_per_row: float = 16
    max_broadcast_bytes: int = 64 << 20

    def shards(self, num_rows: int) -> int:
        return int(num_rows * self.counters_per_row // _CELLS) + 1

    @property
    def broadcast_shards(self) -> int:
        return max(self.max_broadcast_bytes // SHARD_BYTES, 1)


@dataclass(frozen=True)
class DuplicateSketch:
    """Materialized bitmaps of the counters that reached the threshold, one row per layer.

    With fewer layers than shards, several shards are ORed into each layer. This increases the
    false positive rate but never causes false negatives.
    """

    bits: DataFrame
    shards: int
    layers: int
    is_broadcast: bool

    def possible_repeats(self, df: DataFrame, value_hash: Column) -> DataFrame:
        """Return the candidate duplicates. No rows are shuffled if ``is_broadcast`` is true."""

        def is_bit_set(shift: int) -> Column:
            cell = (
                shiftrightunsigned(value_hash, shift).bitwiseAND(_CELLS - 1).cast("int")
            )
            return getbit(self.bits["words"][shiftright(cell, 6)], cell % 64) == 1

        same_layer = _shard(value_hash, self.shards) % self.layers == self.bits["layer"]
        # The broadcast size is bounded by SketchSize.max_broadcast_bytes.
        bits = self.bits.hint("broadcast" if self.is_broadcast else "shuffle_hash")
        return df.join(
            bits, reduce(and_, map(is_bit_set, _SHIFTS), same_layer), "left_semi"
        )


def build_duplicate_sketch(
    df: DataFrame,
    value_hash: Column,
    size: SketchSize,
    fold: bool = True,
    least: int = 2,
) -> DuplicateSketch:
    """Build a sketch of a 64-bit hash column. ``df`` is read twice, so it should be materialized.

    A counter's bit is set once it reaches ``least``, which must be 1 or 2. If ``fold`` is true,
    shards are ORed together until the sketch is small enough to broadcast.
    """
    num_shards = size.shards(df.count())
    num_layers = min(num_shards, size.broadcast_shards) if fold else num_shards
    hashes = df.select(
        _shard(value_hash, num_shards).alias("shard"), value_hash.alias("hash")
    )
    sketches = hashes.mapInArrow(
        _build_partial_sketches, "shard bigint, counters binary"
    )
    merged = (
        sketches.withColumn("layer", col("shard") % num_layers)
        .repartition("layer")
        .sortWithinPartitions("layer", "shard")
        .mapInArrow(
            partial(_merge_sketches, least), "layer bigint, words array<bigint>"
        )
    )
    return DuplicateSketch(
        store(merged), num_shards, num_layers, num_layers <= size.broadcast_shards
    )


def bloom_filter_in_passes(
    df: DataFrame,
    lookup_keys: DataFrame,
    value_hash: Column,
    origin: Column,
    size: SketchSize,
) -> Iterator[DataFrame]:
    """Yield the rows matching ``lookup_keys`` on hash and ``origin``, plus a few false positives.

    Origins, which are also hashes, are bucketed into enough passes that each pass's Bloom filter
    can be broadcast. A pass reads only the rows of its own origins and does not shuffle them.
    Each yielded DataFrame must be computed before the iterator is advanced.
    """
    pairs = store(
        lookup_keys.select(value_hash.alias("hash"), origin.alias("origin")).distinct()
    )
    num_passes = -(-size.shards(pairs.count()) // size.broadcast_shards)
    bucketed = pairs.select("hash", pmod("origin", lit(num_passes)).alias("wave"))
    hashes = store(bucketed.hint("rebalance", "wave"), "wave")
    for pass_id in range(num_passes):
        bloom_filter = build_duplicate_sketch(
            hashes.filter(col("wave") == pass_id), col("hash"), size, least=1
        )
        yield bloom_filter.possible_repeats(
            df.filter(pmod(origin, lit(num_passes)) == pass_id), value_hash
        )
        release(bloom_filter.bits)
    release(pairs, hashes)


def _shard(value_hash: Column, num_shards: int) -> Column:
    return pmod(xxhash64(value_hash), lit(num_shards))


def _build_partial_sketches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cell_ids, num_rows = [], 0
    for batch in batches:
        shards, hashes = batch["shard"].to_numpy(), batch["hash"].to_numpy()
        cell_ids += [
            shards << _CELL_BITS | hashes >> shift & _CELLS - 1 for shift in _SHIFTS
        ]
        num_rows += len(batch)
        if num_rows >= _ROWS_PER_SKETCH:
            yield _sparse_counters(np.concatenate(cell_ids))
            cell_ids, num_rows = [], 0
    if num_rows:
        yield _sparse_counters(np.concatenate(cell_ids))


def _sparse_counters(cell_ids: np.ndarray) -> pa.RecordBatch:
    """Pack each shard's nonzero counters as delta-encoded indices and counts capped at 2."""
    cells, counts = np.unique(cell_ids, return_counts=True)
    shards, offsets = np.unique(cells >> _CELL_BITS, return_index=True)
    shard_counters = np.split(
        np.stack([cells % _CELLS, np.minimum(counts, 2)]), offsets[1:], axis=1
    )
    packed = [
        compress([np.diff(indices, prepend=0), values])
        for indices, values in shard_counters
    ]
    return pa.record_batch({"shard": shards, "counters": pa.array(packed, pa.binary())})


def _merge_sketches(
    least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge sketches sorted by layer and shard, keeping only one shard's counters in memory."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for layer, layer_rows in groupby(rows, itemgetter("layer")):
        bits = np.zeros(SHARD_BYTES, np.uint8)
        for _, sketches in groupby(layer_rows, itemgetter("shard")):
            counters = np.zeros(_CELLS, np.int64)
            for sketch in sketches:
                deltas, values = decompress(sketch["counters"])
                counters[np.cumsum(deltas)] += values
            bits |= np.packbits(counters >= least, bitorder="little")
        yield pa.record_batch({"layer": [layer], "words": [bits.view("<i8")]})
