"""Train a character-level span tagger and apply it to texts of any length.

The ``bilstm_crf`` network scores every character using overlapping windows. Each character takes
its scores from the window in which it has context on both sides. Viterbi decoding over the whole
text then combines the windows, so a span may cross any number of window boundaries.

Tags use BIO encoding: for kind ``k``, tag ``2k + 1`` begins a span and ``2k + 2`` continues it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    count_if,
    expr,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from musterbook.llm.arrays import (
    segment_ids,
    concat_ranges,
    slice_by_bytes,
    segment_starts,
)
from musterbook.llm.bilstm_crf import (
    NOT_ASCII,
    OUTSIDE,
    PADDING,
    Network,
    TrainingConfig,
    tag_scores,
    train,
    viterbi,
)
from musterbook.llm.corpus import bounded_sample, text_or_empty

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

# Tagging uses about 40 bytes of memory per character, so limit the text size of each batch.
TAGGING_BATCH_BYTES = 3 << 20

# Sized so that the state of one LSTM direction fits in the CPU cache.
_WINDOW_BATCH_SIZE = 640
_DECODE_BATCH_SIZE = 1 << 18
# Tolerance so that accumulated rounding error in the scores does not drop a span.
_SLACK = 1e-2
_MODEL_SCHEMA = """kinds array<string>, weights array<struct<shape: array<int>, values: array<float>>>,
    core int, margin int"""


class _WindowScores(NamedTuple):
    """Window indices and the scores of their cores, with shape (time, tag, window)."""

    numbers: np.ndarray
    scores: np.ndarray


class _Windows(NamedTuple):
    """Each window core's symbol offset and length, and its left and right context sizes."""

    firsts: np.ndarray
    lengths: np.ndarray
    before: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """A trained span tagger. Each window has a ``core`` and a context ``margin`` on either side."""

    kinds: tuple[str, ...]
    network: Network
    core: int = 448
    margin: int = 32

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Yield ``(row, kind, start, end)`` in order for non-null texts, in code point offsets."""
        symbols, lengths = encode_symbols(texts)
        tags = self.tags(symbols, lengths)
        text_starts = segment_starts(lengths)
        positions = np.flatnonzero(tags)
        kinds, is_continuation = np.divmod(tags[positions] - 1, 2)
        rows = np.searchsorted(text_starts, positions, "right") - 1
        is_start = is_continuation == 0
        is_start[:1] = True
        is_start[1:] |= (
            (np.diff(positions) > 1) | (np.diff(rows) > 0) | (kinds[1:] != kinds[:-1])
        )
        offsets = positions - text_starts[rows]
        columns = (
            rows[is_start],
            kinds[is_start],
            offsets[is_start],
            offsets[np.roll(is_start, -1)] + 1,
        )
        for row, kind, start, end in zip(
            *(column.tolist() for column in columns), strict=True
        ):
            yield row, self.kinds[kind], start, end

    def tags(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each of the concatenated texts.

        A run of tags can be on the best path only if it outscores tagging its characters
        ``OUTSIDE``. Positions where no run can do so are pruned, and Viterbi decodes only the rest.
        """
        windows = self._windows(lengths)
        tags = np.zeros(len(symbols), np.uint8)
        gains, cached_scores = self._gains(symbols, windows)
        prefix_sums = np.append(0, np.cumsum(gains, dtype=float))
        max_run_gains = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        max_run_gains -= np.minimum.accumulate(prefix_sums[:-1])
        positions = np.flatnonzero(max_run_gains > -_SLACK)
        scores = self._scores_at(positions, symbols, windows, cached_scores)

        is_start = (np.diff(positions, prepend=-2) > 1) | np.isin(
            positions, segment_starts(lengths)
        )
        run_starts = np.flatnonzero(is_start)
        run_lengths = np.diff(run_starts, append=len(positions))
        pending = np.argsort(-run_lengths, kind="stable")
        while len(pending):
            runs, pending = np.split(
                pending, [max(_DECODE_BATCH_SIZE // run_lengths[pending[0]], 1)]
            )
            steps = np.arange(run_lengths[runs[0]])[:, None]
            indices = run_starts[runs] + steps
            mask = steps < run_lengths[runs]
            padded = scores.take(indices, axis=0, mode="clip").mT
            path = viterbi(padded, run_lengths[runs], self.network.transitions)
            tags[positions[indices[mask]]] = path[mask]
        return tags

    def _scores_at(
        self,
        positions: np.ndarray,
        symbols: np.ndarray,
        windows: _Windows,
        cached_scores: list[_WindowScores],
    ) -> np.ndarray:
        """Return the tag scores at sorted ``positions``, recomputing any uncached windows."""
        starts = np.searchsorted(positions, windows.firsts)
        counts = np.diff(starts, append=len(positions))
        needs_scoring = counts > 0
        for window_ids, _ in cached_scores:
            needs_scoring[window_ids] = False
        result = np.empty((len(positions), len(self.network.transitions)), np.float32)
        for window_ids, scores in chain(
            cached_scores, self._scored(symbols, windows, np.flatnonzero(needs_scoring))
        ):
            indices = concat_ranges(starts[window_ids], counts[window_ids])
            column = segment_ids(counts[window_ids])
            result[indices] = scores[
                positions[indices] - windows.firsts[window_ids][column], :, column
            ]
        return result

    def _windows(self, lengths: np.ndarray) -> _Windows:
        counts = -(-lengths // self.core)
        text_ids = segment_ids(counts)
        starts = concat_ranges(0, counts) * self.core
        ends = np.minimum(starts + self.core, lengths[text_ids])
        before, after = np.minimum([starts, lengths[text_ids] - ends], self.margin)
        return _Windows(
            segment_starts(lengths)[text_ids] + starts, ends - starts, before, after
        )

    def _scored(
        self, symbols: np.ndarray, windows: _Windows, window_ids: np.ndarray
    ) -> Iterator[_WindowScores]:
        """Score the given windows in batches of similar length, aligned on the core start."""
        max_width = self.core + 2 * self.margin
        ends = windows.lengths + windows.after
        rows = sliding_window_view(np.pad(symbols, (self.margin, max_width)), max_width)
        window_ids = window_ids[np.argsort(-ends[window_ids], kind="stable")]
        for batch_start in range(0, len(window_ids), _WINDOW_BATCH_SIZE):
            batch_ids = window_ids[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            left_context = windows.before[batch_ids].max()
            end = ends[batch_ids[0]]
            batch = rows[
                windows.firsts[batch_ids],
                self.margin - left_context : self.margin + end,
            ].T.copy()
            batch[:left_context][
                np.arange(left_context, 0, -1)[:, None] > windows.before[batch_ids]
            ] = PADDING
            batch[left_context:][np.arange(end)[:, None] >= ends[batch_ids]] = PADDING
            cores = slice(left_context, left_context + windows.lengths[batch_ids[0]])
            yield _WindowScores(batch_ids, tag_scores(self.network, batch, cores))

    def _gains(
        self, symbols: np.ndarray, windows: _Windows
    ) -> tuple[np.ndarray, list[_WindowScores]]:
        """Return a per-character upper bound on the score gain of any tag over ``OUTSIDE``.

        Also returns the tag scores, but only for the few windows that contain a possible gain.
        """
        transitions = (
            self.network.transitions - self.network.transitions[OUTSIDE, OUTSIDE]
        )
        transition_bonus = transitions.max(axis=0) + np.maximum(
            transitions[:, OUTSIDE], 0
        )
        gains = np.empty(len(symbols), np.float32)
        cached_scores = []
        for window_ids, scores in self._scored(
            symbols, windows, np.arange(len(windows.firsts))
        ):
            tag_bounds = (
                scores[:, tag] + transition_bonus[tag]
                for tag in range(1, len(transition_bonus))
            )
            max_gains = (reduce(np.maximum, tag_bounds) - scores[:, OUTSIDE]).T
            in_core = np.arange(len(scores)) < windows.lengths[window_ids, None]
            gains[
                concat_ranges(windows.firsts[window_ids], windows.lengths[window_ids])
            ] = max_gains[in_core]
            has_gain = (in_core & (max_gains > -_SLACK)).any(axis=1)
            cached_scores.append(
                _WindowScores(window_ids[has_gain], scores.compress(has_gain, axis=2))
            )
        return gains, cached_scores


def train_tagger(
    labelled_df: DataFrame,
    kinds: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
    max_examples: int = 20_000,
    example_chars: int = 64,
) -> Tagger:
    """Train a tagger on rows with ``text`` and ``spans``, a list of ``(kind, start, end)``.

    Spark extracts one example around each span and one at a pseudorandom offset in each text. At
    most ``max_examples`` are sampled by hash and collected to the driver. Null texts, null spans
    and span kinds not in ``kinds`` are ignored. The result does not depend on row order. Raises
    ``ValueError`` if there is no text to train on.
    """
    width = example_chars
    span_offset_sql = f"s.start - pmod(xxhash64(text, s.start), greatest({width} - s.end + s.start, 1))"
    random_offset_sql = f"pmod(xxhash64(text), greatest(length(text) - {width} + 1, 1))"
    spans_sql = (
        f"CAST(coalesce(array_compact(spans), array()) AS {SPANS_SCHEMA}) AS spans"
    )
    examples = (
        labelled_df.select(text_or_empty().alias("text"), expr(spans_sql))
        .where("text != ''")
        .withColumn(
            "firsts", expr(f"transform(spans, s -> greatest({span_offset_sql}, 0))")
        )
        .selectExpr("*", f"explode(array_append(firsts, {random_offset_sql})) AS first")
        .selectExpr(
            f"substr(text, first + 1, {width}) AS text",
            f"filter(spans, s -> s.end > first AND s.start < first + {width}) AS spans",
            "first",
        )
    )
    examples = bounded_sample(
        examples, xxhash64("text", "spans", "first"), max_examples
    )
    if not len(examples):
        raise ValueError("there is no labelled text to learn from")
    flat_symbols, lengths = encode_symbols(examples["text"].combine_chunks())
    symbols = np.full((len(examples), width), PADDING, np.uint8)
    symbols[np.arange(width) < lengths[:, None]] = flat_symbols
    tags = np.zeros_like(symbols)
    for row, example in zip(
        tags, examples.select(["spans", "first"]).to_pylist(), strict=True
    ):
        for kind, start, end in map(dict.values, example["spans"]):
            if kind in kinds:
                start = start - example["first"]
                begin_tag = 2 * kinds.index(kind) + 1
                row[max(start, 0) : end - example["first"]] = begin_tag + 1
                row[max(start, 0) : max(start + 1, 0)] = begin_tag
    tags[symbols == PADDING] = OUTSIDE
    return Tagger(tuple(kinds), train(symbols.T, tags.T, 2 * len(kinds) + 1, config))


def save_tagger(spark: SparkSession, tagger: Tagger, path: str) -> None:
    """Write a tagger to a new Parquet directory so that later corpora are tagged consistently."""
    weights = [(list(array.shape), array.ravel().tolist()) for array in tagger.network]
    row = (list(tagger.kinds), weights, tagger.core, tagger.margin)
    spark.createDataFrame([row], _MODEL_SCHEMA).repartition(1).write.parquet(path)


def load_tagger(spark: SparkSession, path: str) -> Tagger:
    """Load a tagger written by ``save_tagger``."""
    ((kinds, weights, core, margin),) = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).take(2)
    )
    arrays = (np.array(values, np.float32).reshape(shape) for shape, values in weights)
    return Tagger(tuple(kinds), Network(*arrays), core, margin)


def evaluate_tagger(labelled_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Evaluate a tagger on held-out rows with ``text`` and ``spans``.

    Returns one row for each of the tagger's kinds that occurs, with the span counts ``labelled``
    (ground truth), ``found`` (predicted) and ``right`` (exact match on kind, start and end), plus
    ``precision`` and ``recall``, which are null when the denominator is zero.

    Null text is treated as empty, null spans and other kinds are ignored, and spans are
    deduplicated within each row. Duplicate rows are all counted. Empty input returns no rows.
    """
    spans_type = DataType.fromDDL(SPANS_SCHEMA)

    @arrow_udf(spans_type)
    def predict_spans(texts: pa.Array) -> pa.Array:
        predictions = [[] for _ in texts]
        for batch_slice in slice_by_bytes(texts, TAGGING_BATCH_BYTES):
            for row, *span in tagger.spans(texts[batch_slice]):
                predictions[batch_slice.start + row].append(tuple(span))
        return pa.array(predictions, to_arrow_type(spans_type))

    expected_spans = expr(
        f"array_distinct(CAST(coalesce(spans, array()) AS {SPANS_SCHEMA})) AS labelled"
    )
    count_cols = ("labelled", "found", "right")
    span_exprs = (
        f"transform({name}, s -> struct(s.kind, '{name}' AS counted))"
        for name in count_cols
    )
    return (
        labelled_df.select(
            expected_spans, predict_spans(text_or_empty()).alias("found")
        )
        .withColumn("right", array_intersect("labelled", "found"))
        .selectExpr(f"inline(concat({', '.join(span_exprs)}))")
        .where(col("kind").isin(*tagger.kinds))
        .groupBy("kind")
        .agg(*(count_if(col("counted") == name).alias(name) for name in count_cols))
        .withColumn("precision", try_divide("right", "found"))
        .withColumn("recall", try_divide("right", "labelled"))
    )


def encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with one symbol per code point of non-null texts, and their lengths."""
    _, offsets, data = (large_strings := texts.cast(pa.large_string())).buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [large_strings.offset, large_strings.offset + len(large_strings)]
    ]
    utf8_bytes = np.frombuffer(data or b"", np.uint8)[start:end]
    leading_bytes = utf8_bytes[utf8_bytes & 0xC0 != 0x80]
    return (
        np.minimum(leading_bytes, NOT_ASCII),
        pc.utf8_length(large_strings).to_numpy(),
    )
