"""Compute corpus-wide aggregates for every word position without shuffling a row per position.

N-gram scoring and duplicate window detection both group all positions by a key, aggregate, and
join the result back to the positions. With plain rows, that shuffles many times the corpus size.
Here documents are stored in *blocks* of about a million words, and the same plan runs on arrays:

1. Each block pre-aggregates its positions and partitions its keys into one request row per group.
2. Each group aggregates its requests and responds to each in request order, omitting the keys.
3. Each block is cogrouped with its responses. It holds whole documents, so no join is needed.

No block writes to more than ``FAN_OUT`` groups, and no group's fan-in is much higher. A larger
corpus adds levels of groups, as in a tree aggregation: two up to 6 TB of text, three up to 6 PB.
A group is therefore about the size of a block, regardless of key skew.

A key is two independent 64-bit hashes. One selects the group and the other identifies the key
within it, so a key's collision probability is about 1e-13 at any corpus size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from musterbook.llm.arrays import (
    SLICE_BYTES,
    compress,
    decompress,
    split_batches,
    split_words,
    hash_words,
)
from musterbook.llm.corpus import store
from musterbook.settings import get_shuffle_partitions
from musterbook.workspace import release

BLOCK_BYTES = "spark.musterbook.llm.blockBytes"
FAN_OUT = "spark.musterbook.llm.fanOut"

_MESSAGE_SCHEMA = "sender bigint, branch int, payload binary"
# Each level shuffles the requests again. Processing them in rounds bounds shuffle disk usage.
_TURNS = 8
_GROUPS_PER_TASK = 3


class Block(NamedTuple):
    """A batch of documents, their word counts, and two hashes per word."""

    documents: pa.RecordBatch
    lengths: np.ndarray
    hashes: np.ndarray


class KeyedValues(NamedTuple):
    """Key occurrences, with one row of ``values`` per aggregate."""

    keys: np.ndarray
    routes: np.ndarray
    values: np.ndarray


def build_document_blocks(documents: DataFrame) -> DataFrame:
    """Pack a table with a ``text`` column into blocks, stored as ``(documents, block)`` rows."""
    block_bytes = int(documents.sparkSession.conf.get(BLOCK_BYTES, str(SLICE_BYTES)))

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        unwrapped = (
            pa.RecordBatch.from_struct_array(batch["row"]) for batch in batches
        )
        for batch in split_batches(unwrapped, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write(batch)
            yield pa.record_batch({"documents": [sink.getvalue().to_pybytes()]})

    # Wrap the columns in a struct to support names that mapInArrow cannot resolve.
    blocks = documents.selectExpr("struct(*) AS row").mapInArrow(
        serialize_blocks, "documents binary"
    )
    return store(blocks.withColumn("block", monotonically_increasing_id()))


def read_block(documents: pa.BinaryScalar, lower_case: bool = False) -> Block:
    """Decode a block from ``build_document_blocks``. ``lower_case`` lowercases A-Z for hashing."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(documents.as_py(), options=options).read_next_batch()
    words = split_words(batch["text"].fill_null(""))
    hashes = hash_words(
        pc.ascii_lower(words.vocabulary) if lower_case else words.vocabulary
    )
    return Block(batch, words.lengths, hashes.take(words.numbers, axis=1))


@dataclass(frozen=True)
class KeyAggregator:
    """Executor-side logic for aggregating by key. ``aggregates`` are ufuncs such as ``np.add``."""

    aggregates: Sequence[np.ufunc]
    branches: int
    levels: int

    @property
    def groups(self) -> int:
        """The number of groups per level, which is at least the number of blocks."""
        return self.branches**self.levels

    @property
    def turns(self) -> int:
        return min(_TURNS, self.branches) if self.levels > 1 else 1

    def ask(self, block_id: int, occurrences: KeyedValues) -> pa.Table:
        """Pre-aggregate a block's occurrences and build its requests."""
        return self._requests(block_id, self._reduce(self._routed(occurrences))[0])

    def pass_on(self, requests: pa.Table) -> pa.Table:
        """Merge a group's incoming requests into requests for the next level."""
        return self._requests(
            requests["group"][0].as_py(), self._reduce(_decode_requests(requests)[0])[0]
        )

    def reply(self, requests: pa.Table, responses: pa.Table | None) -> pa.Table:
        """Build a group's responses, using the next level's ``responses`` (None at the last level).

        Each response is the XOR of the totals and the request's values, so it is mostly zeros.
        """
        occurrences, sizes = _decode_requests(requests)
        reduced, key_indices = self._reduce(occurrences)
        totals = (
            reduced.values if responses is None else self._received(reduced, responses)
        )
        deltas = totals.take(key_indices, axis=1) ^ occurrences.values
        payloads = [
            compress(part) for part in np.split(deltas, np.cumsum(sizes)[:-1], axis=1)
        ]
        return _build_messages(
            requests["sender"].to_pylist(), requests["branch"].to_pylist(), payloads
        )

    def read(
        self, occurrences: KeyedValues, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key's totals and block-local index for each occurrence in a block."""
        reduced, key_indices = self._reduce(self._routed(occurrences))
        return self._received(reduced, responses).take(key_indices, axis=1), key_indices

    def _routed(self, occurrences: KeyedValues) -> KeyedValues:
        routes = (occurrences.routes >> 24).astype(np.int64) % self.groups
        return occurrences._replace(routes=routes)

    def _reduce(self, occurrences: KeyedValues) -> tuple[KeyedValues, np.ndarray]:
        """Reduce by key, returning the entries in key order and each occurrence's entry index."""
        order = np.argsort(occurrences.keys)
        keys = occurrences.keys[order]
        is_first = np.ones(len(keys), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        run_starts = np.flatnonzero(is_first)
        key_indices = np.empty(len(keys), np.int32)
        key_indices[order] = np.cumsum(is_first, dtype=np.int32) - 1
        rows = zip(
            [np.minimum, *self.aggregates],
            [occurrences.routes, *occurrences.values],
            strict=True,
        )
        routes, *values = (
            ufunc.reduceat(row[order], run_starts, dtype=np.int64)
            for ufunc, row in rows
        )
        return KeyedValues(keys[run_starts], routes, np.stack(values)), key_indices

    def _divide(self, reduced: KeyedValues) -> dict[int, np.ndarray]:
        branches = (reduced.routes % self.branches).astype(np.uint16)
        partitions = np.split(
            np.argsort(branches, kind="stable"), np.cumsum(np.bincount(branches))
        )
        return {
            branch: indices for branch, indices in enumerate(partitions) if len(indices)
        }

    def _requests(self, sender: int, reduced: KeyedValues) -> pa.Table:
        partitions = self._divide(reduced)
        payloads = [
            compress(
                [
                    np.diff(reduced.keys[indices], prepend=np.uint64(0)),
                    reduced.routes[indices] // self.branches,
                    *reduced.values.take(indices, axis=1),
                ]
            )
            for indices in partitions.values()
        ]
        return _build_messages([sender] * len(partitions), list(partitions), payloads)

    def _received(self, reduced: KeyedValues, responses: pa.Table) -> np.ndarray:
        payloads = dict(
            zip(responses["branch"].to_pylist(), responses["payload"], strict=True)
        )
        totals = reduced.values.copy()
        for branch, indices in self._divide(reduced).items():
            for row, delta in zip(
                totals, decompress(payloads[branch].as_py()), strict=True
            ):
                row[indices] ^= delta
        return totals


def build_aggregator(blocks: DataFrame, *aggregates: np.ufunc) -> KeyAggregator:
    """Build an aggregator with at least one group per block and the fewest levels the fan-out allows."""
    spark = blocks.sparkSession
    fan_out = int(spark.conf.get(FAN_OUT, "1024"))
    if not 2 <= fan_out <= 1 << 16:
        raise ValueError(f"{FAN_OUT} must lie between 2 and 65,536")
    min_groups = max(blocks.count(), min(get_shuffle_partitions(spark), fan_out))
    levels = next(levels for levels in range(1, 64) if fan_out**levels >= min_groups)
    branches = next(
        width for width in range(1, fan_out + 1) if width**levels >= min_groups
    )
    return KeyAggregator(aggregates, branches, levels)


def compute_block_responses(
    blocks: DataFrame,
    aggregator: KeyAggregator,
    extract_occurrences: Callable[[Block], KeyedValues],
    lower_case: bool = False,
) -> DataFrame:
    """Compute and store responses for ``KeyAggregator.read``. ``sender`` is the requesting ``block``."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, documents in zip(
                batch["block"], batch["documents"], strict=True
            ):
                occurrences = extract_occurrences(read_block(documents, lower_case))
                yield from aggregator.ask(block_id.as_py(), occurrences).to_batches()

    return _compute_responses(
        blocks.mapInArrow(build_requests, _MESSAGE_SCHEMA), aggregator, level=1
    )


def cogroup_with_responses(
    blocks: DataFrame, responses: DataFrame, aggregator: KeyAggregator
) -> PandasCogroupedOps:
    """Cogroup each block with its rows from ``compute_block_responses``."""
    by_block = _repartition_and_group(blocks, "block", aggregator.groups)
    return by_block.cogroup(
        _repartition_and_group(responses, "sender", aggregator.groups)
    )


def _compute_responses(
    requests: DataFrame, aggregator: KeyAggregator, level: int
) -> DataFrame:
    # A group ID has one digit per level. Each level replaces a sender-derived digit with a
    # key-derived one, so at the last level all values for a key are in the same group.
    stride = aggregator.branches ** (aggregator.levels - 1)
    low_digits = (
        f"pmod(xxhash64(sender), {stride})"
        if level == 1
        else f"sender div {aggregator.branches}"
    )
    requests = requests.withColumn("group", expr(f"branch * {stride}L + {low_digits}"))
    if level == aggregator.levels:
        grouped = _repartition_and_group(
            requests, "group", aggregator.groups // aggregator.turns
        )
        return store(
            grouped.applyInArrow(
                lambda reqs: aggregator.reply(reqs, None), _MESSAGE_SCHEMA
            )
        )
    num_rounds = aggregator.turns if level == 1 else 1
    requests = store(requests.withColumn("turn", col("branch") % num_rounds), "turn")
    round_responses = [
        _relay_requests(requests.where(f"turn = {i}"), aggregator, level)
        for i in range(num_rounds)
    ]
    release(requests)
    if num_rounds == 1:
        return round_responses[0]
    responses = store(reduce(DataFrame.union, round_responses))
    release(*round_responses)
    return responses


def _relay_requests(
    requests: DataFrame, aggregator: KeyAggregator, level: int
) -> DataFrame:
    """Forward requests to the next level and build this level's responses from the results."""
    num_groups = aggregator.groups // aggregator.turns
    grouped = _repartition_and_group(requests, "group", num_groups)
    next_requests = grouped.applyInArrow(
        lambda reqs: aggregator.pass_on(reqs), _MESSAGE_SCHEMA
    )
    next_responses = _compute_responses(next_requests, aggregator, level + 1)
    cogrouped = grouped.cogroup(
        _repartition_and_group(next_responses, "sender", num_groups)
    )
    responses = store(
        cogrouped.applyInArrow(
            lambda reqs, resps: aggregator.reply(reqs, resps), _MESSAGE_SCHEMA
        )
    )
    release(next_responses)
    return responses


def _repartition_and_group(df: DataFrame, column: str, num_groups: int) -> GroupedData:
    """Repartition and group by ``column``, scaling the partition count with ``num_groups``."""
    num_partitions = max(
        num_groups // _GROUPS_PER_TASK, get_shuffle_partitions(df.sparkSession)
    )
    return df.repartition(num_partitions, column).groupBy(column)


def _decode_requests(requests: pa.Table) -> tuple[KeyedValues, list[int]]:
    parts = [decompress(payload.as_py()) for payload in requests["payload"]]
    for part in parts:
        np.cumsum(part[0], out=part[0])
    rows = np.concatenate(parts, axis=1)
    return KeyedValues(rows[0].view(np.uint64), rows[1], rows[2:]), [
        part.shape[1] for part in parts
    ]


def _build_messages(
    senders: list[int], branches: list[int], payloads: list[bytes]
) -> pa.Table:
    return pa.table(
        {
            "sender": pa.array(senders, pa.int64()),
            "branch": pa.array(branches, pa.int32()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )
