"""Extract the main text of web pages by inferring each host's template.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A token is a
tag or text block together with its DOM path. Its occurrence vector holds its count on each of the
host's pages. Tokens that a template emits together share a vector and form an equivalence class.
The template consists of the classes that are frequent, consistently ordered and properly nested.
The gaps between their tokens are slots, one of which contains the article.

Vectors are never materialized. Each is represented by an order-independent hash, so even a single
host can be aggregated in parallel.
"""

import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    lower,
    mode,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from musterbook.llm.arrays import to_list_array
from musterbook.llm.corpus import join_results, unique_column_name, store, text_or_empty
from musterbook.llm.markup import Page
from musterbook.llm.slots import (
    END_TAG,
    TEXT,
    TemplateToken,
    extract_content_blocks,
    get_element_kind,
    extract_article_text,
)
from musterbook.operators.joins import lookup_join
from musterbook.workspace import release

_FIELDS = ("token", "parent", "kind", "depth", "chars", "times", "place")
_OCCURRENCES_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _FIELDS)}>>"
)
_CHECKS_SCHEMA = "struct<faulty: array<bigint>, nesting: array<struct<token: bigint, after: bigint>>>"
_MAX_FAULTY_SHARE = 0.05


class _ClassMember(NamedTuple):
    """A token's class, its sort key in that class (``place``) and the class support (``pages``)."""

    token: int
    class_id: int
    place: int
    pages: int
    kind: int


def extract_main_text(
    pages_df: DataFrame, min_pages: int = 4, min_share: float = 0.1
) -> DataFrame:
    """Add each page's article as a ``text`` column. Requires ``url`` and ``html`` columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a newline; ``<br>`` ends a block. Other slots and template text are dropped, except for
    subheadings above article text. Within the slot, an element is dropped if it is a form, has a
    full boilerplate name such as ``ad-slot``, or is a repeating record, such as a comment, after
    the article. If slots tie, the first is selected.

    If a host has too few pages to infer a template, each page's own elements are used as slots.
    Pages whose URL has no host are grouped as one host. Null or empty HTML yields empty text, and
    truncated markup is closed. Duplicate pages count once for template inference, but each row gets
    its text. Other columns, null or not, pass through; an existing ``text`` column is replaced.
    """
    template_col = unique_column_name(pages_df, "template")
    tokens_df = infer_templates(pages_df, min_pages, min_share)
    templates_df = _serialize_per_host(
        tokens_df.filter(col("kind") != END_TAG), TemplateToken, template_col
    )
    release(tokens_df)

    @arrow_udf("string")
    def extract_articles(sources: pa.Array, templates: pa.Array) -> pa.Array:
        pairs = zip(sources, _deserialize_tokens(templates, TemplateToken), strict=True)
        texts = [
            extract_article_text(Page(source.as_py()), template)
            for source, template in pairs
        ]
        return pa.array(texts, pa.string())

    joined_df = join_results(pages_df, templates_df, _extract_host())
    return joined_df.withColumn(
        "text", extract_articles(text_or_empty("html"), template_col)
    ).drop(template_col)


def infer_templates(
    pages_df: DataFrame, min_pages: int = 4, min_share: float = 0.1
) -> DataFrame:
    """Return one row per template token, with ``host`` and the ``TemplateToken`` fields.

    A class must have at least two tokens and occur on at least ``min_pages`` pages and
    ``min_share`` of its host's pages. This caps a template at the size of ``1 / min_share`` average
    pages, regardless of how many pages the host has.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share of pages must be above 0 and at most 1")
    tokenize_udf = arrow_udf(
        _tokenize_pages,
        f"struct<sequence: array<bigint>, tokens: {_OCCURRENCES_SCHEMA}>",
    )
    parsed_df = pages_df.select(
        _extract_host().alias("host"), tokenize_udf(text_or_empty("html")).alias("page")
    )
    parsed_df = parsed_df.select(
        "host", "page.*", xxhash64("page.sequence").alias("page")
    )
    parsed_df = store(parsed_df.dropDuplicates(["host", "page"]))
    classes_df = store(_build_equivalence_classes(parsed_df, min_pages, min_share))

    members_df = _serialize_per_host(classes_df, _ClassMember, "members")
    sequences_df = join_results(
        parsed_df.select("host", "sequence"), members_df, col("host")
    )
    page_checks = arrow_udf(_check_pages, _CHECKS_SCHEMA)("sequence", "members").alias(
        "checked"
    )
    violations = transform(
        "checked.faulty",
        lambda token: struct(token.alias("token"), lit(None).alias("after")),
    )
    validation_df = (
        sequences_df.select("host", page_checks)
        .select("host", inline(concat(violations, "checked.nesting")))
        .groupBy("host", "token")
        .agg(
            expr("count_if(after IS NULL) AS faults"),
            mode("after", True).alias("after"),
        )
    )
    is_valid = coalesce("faults", lit(0)) <= _MAX_FAULTY_SHARE * col("pages")
    tokens_df = lookup_join(classes_df, validation_df, "host", "token").filter(is_valid)
    tokens_df = store(tokens_df.select("host", *TemplateToken._fields))
    release(parsed_df, classes_df, members_df)
    return tokens_df


def _extract_host() -> Column:
    return lower(
        regexp_extract(text_or_empty("url"), r"^(?:[^/]*//)?(?:[^/@]*@)?([^/?#:]*)", 1)
    )


def _build_equivalence_classes(
    parsed_df: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    page_counts_df = parsed_df.groupBy("host").agg(F.count("*").alias("of_host"))
    tokens_df = (
        parsed_df.select("host", "page", inline("tokens"))
        .groupBy("host", "token")
        .agg(
            bit_xor(xxhash64("page", "times")).alias("class_id"),
            F.count("*").alias("pages"),
            F.min("times").alias("fewest"),
            F.max("times").alias("most"),
            *(F.sum(name).alias(name) for name in ("place", "chars")),
            *(F.min(name).alias(name) for name in ("parent", "kind", "depth")),
        )
        .filter(col("pages") >= min_pages)
    )
    return (
        lookup_join(tokens_df, page_counts_df, "host")
        .filter(col("pages") >= min_share * col("of_host"))
        .withColumn("chars", col("chars") / col("of_host"))
        .withColumn("size", F.count("*").over(Window.partitionBy("host", "class_id")))
        .filter("size > 1")
    )


def _serialize_per_host(
    tokens_df: DataFrame, record_type: type, output_col: str
) -> DataFrame:
    """Serialize each host's tokens to one compressed value, so tasks decode it once per batch."""

    @arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        return pa.array(
            [zstandard.compress(text.as_buffer()) for text in texts], pa.binary()
        )

    tokens_json = to_json(sort_array(collect_list(struct(*record_type._fields))))
    hosts_df = tokens_df.groupBy(col("host").alias("key")).agg(
        tokens_json.alias(output_col)
    )
    return store(hosts_df.withColumn(output_col, compress(output_col)))


def _deserialize_tokens(values: pa.Array, record_type: Callable) -> Iterator[dict]:
    encoded = values.fill_null(zstandard.compress(b"[]")).dictionary_encode()
    token_lists = (
        json.loads(zstandard.decompress(value.as_py())) for value in encoded.dictionary
    )
    token_maps = [
        {fields["token"]: record_type(**fields) for fields in tokens}
        for tokens in token_lists
    ]
    return map(token_maps.__getitem__, encoded.indices.to_pylist())


def _tokenize_pages(sources: pa.Array) -> pa.Array:
    """Return each page's token sequence and the ``_FIELDS`` of its distinct tokens."""
    sequences, tokens = [], []
    for source in sources:
        page = Page(source.as_py())
        chars, metadata = Counter(), {}
        for block in extract_content_blocks(page)[0]:
            chars[block.owner.role] += block.unlinked_chars
            chars[block.token] += block.unlinked_chars
        for element in page.elements:
            parent = element.parent.role if element.parent else 0
            metadata[element.role] = (parent, get_element_kind(element), element.depth)
            metadata[~element.role] = (parent, END_TAG, element.depth)
        for block in page.blocks:
            metadata[block.token] = (block.owner.role, TEXT, block.owner.depth + 1)
        rows = [
            (token, *metadata[token], chars.get(token, 0), count, position)
            for position, (token, count) in enumerate(Counter(page.tokens).items())
        ]
        sequences.append(np.array(page.tokens))
        tokens.append(np.array(rows))
    fields = pa.StructArray.from_arrays(list(np.concatenate(tokens).T), _FIELDS)
    columns = [pa.array(sequences), to_list_array(fields, list(map(len, tokens)))]
    return pa.StructArray.from_arrays(columns, ["sequence", "tokens"])


def _check_pages(sequences: pa.Array, members: pa.Array) -> pa.Array:
    pairs = zip(sequences, _deserialize_tokens(members, _ClassMember), strict=True)
    edge_type = pa.struct([("token", pa.int64()), ("after", pa.int64())])
    return pa.array(
        [
            _check_page(sequence.values.to_numpy().tolist(), host_members)
            for sequence, host_members in pairs
        ],
        pa.struct([("faulty", pa.list_(pa.int64())), ("nesting", pa.list_(edge_type))]),
    )


def _check_page(
    sequence: list[int], members: dict[int, _ClassMember]
) -> tuple[list, list]:
    """Return the page's tokens that violate class order or nesting, and the class nesting edges."""
    tokens_by_class = defaultdict(list)
    for token in sequence:
        if token in members:
            tokens_by_class[members[token].class_id].append(token)
    class_orders = {}
    for class_id, tokens in tokens_by_class.items():
        order = _longest_ordered_subsequence(list(dict.fromkeys(tokens)), members)
        occurrences = list(filter(set(order).__contains__, tokens))
        if occurrences == order * (len(occurrences) // len(order)):
            class_orders[class_id] = order
    valid_tokens = {token for order in class_orders.values() for token in order}
    nesting = _resolve_nesting(sequence, members, class_orders, valid_tokens)
    invalid_tokens = {
        token for tokens in tokens_by_class.values() for token in tokens
    } - valid_tokens
    return list(invalid_tokens), [
        edge for edge in nesting.items() if valid_tokens.issuperset(edge)
    ]


def _resolve_nesting(
    sequence: list[int],
    members: dict[int, _ClassMember],
    class_orders: dict[int, list[int]],
    valid_tokens: set[int],
) -> dict[int, int]:
    """Map each nested class's first token to the preceding token of its enclosing class.

    When two classes interleave, the one with lower support is removed from ``valid_tokens`` in
    place. A class may, however, have an element open around a token of an outer class. That token
    only distinguishes one occurrence of the element, like a fixed notice among article paragraphs.
    """
    nesting = {}
    last_tokens = {}
    open_elements = Counter()
    for token in filter(valid_tokens.__contains__, sequence):
        current = members[token]
        if current.class_id in last_tokens:
            inner_classes = takewhile(current.class_id.__ne__, reversed(last_tokens))
            for conflicting in [
                members[last_tokens[class_id]]
                for class_id in inner_classes
                if not open_elements[class_id]
            ]:
                rejected_class = min(
                    conflicting, current, key=lambda member: member.pages
                ).class_id
                valid_tokens.difference_update(class_orders[rejected_class])
                last_tokens.pop(rejected_class, None)
        elif last_tokens:
            nesting[token] = next(reversed(last_tokens.values()))
        if current.kind != TEXT:
            open_elements[current.class_id] += -1 if current.kind == END_TAG else 1
        last_tokens[current.class_id] = token
        if token == class_orders[current.class_id][-1] or token not in valid_tokens:
            del last_tokens[current.class_id]
    return nesting


def _longest_ordered_subsequence(
    tokens: list[int], members: dict[int, _ClassMember]
) -> list[int]:
    """Return the longest increasing subsequence of ``tokens`` by their class's typical order."""
    tails, predecessors = [], {}
    for token in tokens:
        length = bisect_left(
            tails, members[token].place, key=lambda tail: members[tail].place
        )
        predecessors[token] = tails[length - 1] if length else None
        tails[length : length + 1] = [token]
    subsequence = [tails[-1]]
    while predecessors[subsequence[-1]] is not None:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
