"""Find the documents that hold items of a benchmark.

The items are cut into overlapping entries of a BM25 index. Every passage of every document queries
it, and each item that is retrieved is verified by how much of its question and of its answer the
document repeats there. Passages overlap by the length of an entry, so a quoted entry lies whole in
one. The index goes to the documents, which are not shuffled.

The terms are runs of three words, the same that verification counts. Their posting lists stay short
as a benchmark grows, where those of single words would have every passage meet every item.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    md5,
    monotonically_increasing_id,
    size,
    unhex,
)

from musterbook.llm.arrays import (
    to_list_array,
    segment_ids,
    concat_ranges,
    slice_by_bytes,
    split_words,
    segment_starts,
    drop_empty_words,
    hash_words,
)
from musterbook.llm.bm25 import (
    InvertedIndex,
    build_index,
    search,
    lookup_term_ids,
    build_weighted_postings,
)
from musterbook.llm.corpus import document_id, unique_column_name, store, text_or_empty
from musterbook.workspace import release

_HASH_BASE = np.int64(0x2545F4914F6CDD1D)
_METRIC_COLUMNS = ("score", "question_overlap", "answer_overlap")
_MATCHES_SCHEMA = f"array<struct<item_id: bigint, {', '.join(f'{name}: double' for name in _METRIC_COLUMNS)}>>"
_TOKENIZED_ITEMS_SCHEMA = (
    "item_id long, words array<long>, question_words long, entries array<array<long>>"
)


@dataclass(frozen=True)
class MatchRules:
    """What is retrieved, and what counts as a leak."""

    # The most words of an index entry. A passage has twice as many.
    entry_words: int = 32
    # The share of its own BM25 score that an entry must get from a passage to be retrieved.
    min_score: float = 0.3
    # A question or answer is repeated if this share of its words lie in shared runs this long.
    min_overlap: float = 0.6
    run_words: int = 3
    # An item has leaked if both parts are repeated, or so many words of one, or this share of all.
    # So many words in a row are a leak too, and entries overlap so that one has them all.
    telling_words: int = 13
    telling_share: float = 0.7
    # A shorter item has leaked only where it stands word for word.
    min_edited_words: int = 5
    # A larger benchmark is broadcast and searched in several shards, which changes no result.
    shard_words: int = 2_500_000

    def __post_init__(self) -> None:
        if not 1 <= self.run_words <= self.telling_words <= self.entry_words:
            raise ValueError(
                "a run, a telling run and an entry must be of rising length"
            )


class _BenchmarkItems(NamedTuple):
    """The hashed words of some items, the item of each index entry, and the terms' lengths."""

    ids: pa.Array
    words: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    question_lengths: np.ndarray
    of_entry: np.ndarray
    term_words: list[int]


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """One row for each input row and each benchmark item that has leaked into it.

    The columns are ``doc_id``, ``item_id``, ``score`` (the best BM25 share), ``question_overlap``
    and ``answer_overlap`` (null for a part without words). Words are divided by white space and
    compare by their lower-cased letters and digits. Wording that many items share scores little,
    so an instruction that they all begin with retrieves none of them.

    ``benchmark`` has an integer ``item_id``, and either ``text``, whose last sentence is the answer
    if it has several, or else ``question`` and ``answer``. Every item with a word is sought.
    Repeated items count once, a null id is reported as such, and null texts on either side match
    nothing. See ``corpus`` for other odd input.
    """
    earlier, matches = _search_shards(documents, document_id(), benchmark, rules)
    return reduce(
        DataFrame.union, earlier, documents.select(document_id(), inline(matches))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """The rows without any of the ``benchmark_matches``, with all their columns."""
    mark = unique_column_name(documents, "leaked")
    digest = unhex(md5(text_or_empty()))
    earlier, matches = _search_shards(documents, digest.alias(mark), benchmark, rules)
    if earlier:
        leaked = reduce(DataFrame.union, earlier).select(mark).distinct()
        documents = (
            documents.withColumn(mark, digest)
            .join(store(leaked), mark, "anti")
            .drop(mark)
        )
    return documents.withColumn(mark, matches).filter(size(mark) == 0).drop(mark)


def _search_shards(
    documents: DataFrame, name: Column, benchmark: DataFrame, rules: MatchRules
) -> tuple[list[DataFrame], Column]:
    """The stored matches of each shard but the last, by a document's ``name``; and its search.

    All shards share one set of weights, and only one of them is in memory at a time.
    """
    items = store(_tokenize_items(benchmark, rules))
    entries = items.selectExpr("item", "posexplode(entries) AS (number, terms)")
    postings = build_weighted_postings(
        entries.selectExpr("struct(item, number) AS entry", "terms")
    )
    shards = -(
        -(items.selectExpr("sum(size(words))").first()[0] or 0) // rules.shard_words
    )
    postings = store(postings) if shards > 1 else postings

    earlier = []
    shared = None
    matches = array().cast(_MATCHES_SCHEMA)
    for shard in range(shards):
        own = items.filter(f"pmod(xxhash64(item), {shards}) = {shard}")
        own = own.withColumn("entries", size("entries")).toArrow()
        if not len(own):
            continue
        if shared:
            earlier.append(store(documents.select(name, inline(matches))))
            shared.destroy()
        weights = postings.filter(f"pmod(xxhash64(entry.item), {shards}) = {shard}")
        indexed = _index_items(
            own, weights.select("entry.*", "term", "weight").toArrow(), rules
        )
        shared = benchmark.sparkSession.sparkContext.broadcast(
            list(map(tuple, indexed))
        )
        matches = _search_shard(shared, rules)
    release(items, postings)
    return earlier, matches


def _tokenize_items(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Each different ``item`` that has words, with those and with the terms of its entries."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                part
                for item in batch.to_pylist()
                for part in _split_question_answer(item)
            ]
            words, sizes = _hash_normalized_words(pa.array(parts, pa.string()))
            lengths = sizes[0::2] + sizes[1::2]
            columns = (
                to_list_array(words, lengths),
                sizes[0::2],
                _split_into_entries(words, lengths, rules),
            )
            names = ["item_id", "words", "question_words", "entries"]
            yield pa.record_batch([batch["item_id"], *columns], names).filter(
                lengths > 0
            )

    parts = ["text"] if "text" in benchmark.columns else ["question", "answer"]
    items = benchmark.select(
        col("item_id").cast("bigint"),
        *(text_or_empty(part).alias(part) for part in parts),
    ).distinct()
    return items.mapInArrow(cut, _TOKENIZED_ITEMS_SCHEMA).withColumn(
        "item", monotonically_increasing_id()
    )


def _split_into_entries(
    words: np.ndarray, lengths: np.ndarray, rules: MatchRules
) -> pa.ListArray:
    """For each item, the terms of its entries, which are as few and as even as can be."""
    overlap = rules.telling_words - 1
    counts = np.maximum(-(-(lengths - overlap) // (rules.entry_words - overlap)), 1)
    item = segment_ids(counts)
    number = concat_ranges(0, counts)
    first, end = (
        (number + step) * (lengths - overlap)[item] // counts[item] for step in (0, 1)
    )
    term_words = np.clip(lengths, 1, rules.run_words)[item]
    sizes = end + overlap - first - term_words + 1
    places = concat_ranges(segment_starts(lengths)[item] + first, sizes)
    terms = np.stack(_hash_ngrams(words, rules.run_words))[
        np.repeat(term_words - 1, sizes), places
    ]
    return to_list_array(to_list_array(terms, sizes), counts)


def _index_items(
    items: pa.Table, postings: pa.Table, rules: MatchRules
) -> tuple[_BenchmarkItems, InvertedIndex]:
    items = items.sort_by("item")
    words = items["words"].combine_chunks()
    counts = items["entries"].to_numpy()
    item, number, terms, weights = (column.to_numpy() for column in postings.columns)
    entries = (
        segment_starts(counts)[np.searchsorted(items["item"].to_numpy(), item)] + number
    )
    lengths = words.value_lengths().to_numpy()
    described = _BenchmarkItems(
        items["item_id"].combine_chunks(),
        words.flatten().to_numpy(),
        segment_starts(lengths),
        lengths,
        items["question_words"].to_numpy(),
        segment_ids(counts),
        np.unique(np.minimum(lengths, rules.run_words)).tolist(),
    )
    return described, build_index(entries, terms, weights)


def _search_shard(shared: Broadcast, rules: MatchRules) -> Column:
    """The list of a shard's items that have leaked into ``text``."""

    @arrow_udf(_MATCHES_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        items = _BenchmarkItems(*shared.value[0])
        index = InvertedIndex(*shared.value[1])
        counts = np.zeros(len(texts), np.int64)
        numbers = []
        figures = []
        for rows in slice_by_bytes(texts):
            for document, item, *measured in _find_leaks(
                texts[rows], items, index, rules
            ):
                counts[rows.start + document] += 1
                numbers.append(item)
                figures.append(measured)
        columns = [items.ids.take(pa.array(numbers, pa.int64()))]
        for place in range(len(_METRIC_COLUMNS)):
            columns.append(pa.array([row[place] for row in figures], pa.float64()))
        return to_list_array(
            pa.StructArray.from_arrays(columns, ["item_id", *_METRIC_COLUMNS]), counts
        )

    # Marked so, the scan is not repeated for a filter on its result.
    return scan.asNondeterministic()(text_or_empty())


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word without its case and punctuation, and each text's number of words."""
    words = split_words(texts)
    plain = pc.utf8_lower(words.vocabulary)
    marked = pc.invert(pc.utf8_is_alnum(plain))
    stripped = pc.replace_substring_regex(plain.filter(marked), r"[^\pL\pN]+", "")
    plain = pc.replace_with_mask(plain, marked, stripped)
    words = drop_empty_words(words._replace(vocabulary=plain))
    return hash_words(plain)[0].view(np.int64)[words.numbers], words.lengths


def _hash_ngrams(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each length from 1, a hash of the run that starts at each word."""
    runs = [words]
    for _ in range(longest - 1):
        runs.append(np.roll(runs[-1], -1) * _HASH_BASE + words)
    return runs


def _split_question_answer(item: dict) -> tuple[str, str]:
    if "text" not in item:
        return item["question"], item["answer"]
    text = item["text"].strip()
    cut = max(
        (end.end() for end in re.finditer(r"[.?!]\s|\n", text, re.ASCII)),
        default=len(text),
    )
    return text[:cut], text[cut:]


def _find_leaks(
    texts: pa.Array, items: _BenchmarkItems, index: InvertedIndex, rules: MatchRules
) -> Iterator[tuple]:
    """``(document, item, score, question overlap, answer overlap)``, by numbers in the batch."""
    words, lengths = _hash_normalized_words(texts)
    counts = np.maximum(-(-lengths // rules.entry_words) - 1, 1)
    document = segment_ids(counts)
    text_starts = segment_starts(lengths)[document]
    text_ends = np.cumsum(lengths)[document]
    firsts = text_starts + concat_ranges(0, counts) * rules.entry_words
    ends = np.minimum(firsts + 2 * rules.entry_words, text_ends)

    runs = _hash_ngrams(words, rules.run_words)
    queries = []
    asked = []
    for length in items.term_words:
        numbers = lookup_term_ids(index, runs[length - 1])
        known = np.flatnonzero(numbers >= 0)
        low, high = np.searchsorted(
            known, [firsts, np.maximum(ends - length + 1, firsts)]
        )
        queries.append(segment_ids(high - low))
        asked.append(numbers[known[concat_ranges(low, high - low)]])
    found = search(
        index, np.concatenate(queries), np.concatenate(asked), rules.min_score
    )

    retrieved = defaultdict(dict)
    for query, entry, score in found:
        passages = retrieved[int(document[query]), int(items.of_entry[entry])]
        passages[query] = max(score, passages.get(query, 0))
    for (number, item), passages in sorted(retrieved.items()):
        length, stretches = items.lengths[item], []
        for p in sorted(passages):
            first = max(firsts[p] - length, text_starts[p])
            if stretches and first <= stretches[-1].stop:
                first = stretches.pop().start
            stretches.append(slice(first, min(ends[p] + length, text_ends[p])))
        surroundings = [words[stretch].tolist() for stretch in stretches]
        sought = items.words[items.firsts[item] :][:length].tolist()
        if overlaps := _verify_match(
            sought, int(items.question_lengths[item]), surroundings, rules
        ):
            yield number, item, round(max(passages.values()), 6), *overlaps


def _ngrams(words: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[first:] for first in range(length)), strict=False)


def _count_covered_words(
    words: list[int], surroundings: list[list[int]], run_words: int
) -> int:
    """How many of the words lie in a run that long, or of them all, that the surroundings have."""
    length = min(run_words, len(words))
    present = {run for stretch in surroundings for run in _ngrams(stretch, length)}
    places = (
        first for first, run in enumerate(_ngrams(words, length)) if run in present
    )
    return len({first + step for first in places for step in range(length)})


def _verify_match(
    item: list[int],
    question_length: int,
    surroundings: list[list[int]],
    rules: MatchRules,
) -> list[float | None] | None:
    """The overlaps of the question and the answer with the surroundings, if they show a leak."""
    overlaps, repeated_words = [], 0
    for part in (item[:question_length], item[question_length:]):
        covered = _count_covered_words(part, surroundings, rules.run_words)
        overlaps.append(covered / len(part) if part else None)
        if covered >= rules.min_overlap * len(part):
            repeated_words += covered
    both = all(overlap is None or overlap >= rules.min_overlap for overlap in overlaps)
    telling = repeated_words >= min(
        rules.telling_words, rules.telling_share * len(item)
    )
    edited = len(item) >= rules.min_edited_words and (both or telling)
    return (
        overlaps
        if edited or _count_covered_words(item, surroundings, rules.telling_words)
        else None
    )
