"""Queries that run the corpus operators with production parameters on a data folder's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    exists,
    format_string,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from musterbook.llm.conversations import repair_conversations
from musterbook.llm.corpus import (
    WORD,
    repartition_if_small,
    read_table,
    store,
    text_or_empty,
)
from musterbook.llm.decontamination import find_benchmark_matches
from musterbook.llm.filter_audit import audit_filters
from musterbook.llm.importance import select_target_documents, resample
from musterbook.llm.language_model import score_documents
from musterbook.llm.licenses import detect_licenses
from musterbook.llm.packing import pack_pieces
from musterbook.llm.personal_data import PII_TYPES, redact_personal_data
from musterbook.llm.personal_examples import generate_labelled_examples
from musterbook.llm.quality_rules import apply_quality_rules
from musterbook.llm.secrets import PATTERN_KINDS, redact_secrets
from musterbook.llm.simhash import near_duplicate_groups
from musterbook.llm.span_tagger import train_tagger
from musterbook.llm.substring_dedup import remove_repeated_passages
from musterbook.llm.templates import extract_main_text
from musterbook.llm.tokenization import tokenize_into_chunks
from musterbook.workspace import detach_from_scope, scratch_scope

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
TOKENIZER_NAME = "byte_bpe_50k.json"


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules."""
    return apply_quality_rules(_read_documents(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "depleted"),
        size("removed_lines").cast("bigint").alias("n_removed_lines"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model, holding out one in seven from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(_read_documents(spark, folder), is_held_out)


def packed_documents(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return document chunks with their sequence positions, token ``ids`` and token checksum.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return pack_pieces(
        _tokenize_documents(documents, tokenizer_folder), SEQUENCE_TOKENS
    )


def packing_plan(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each chunk's sequence position: ``packed_documents`` without the token ids."""
    chunks_df = _tokenize_documents(_read_documents(spark, folder), tokenizer_folder)
    return pack_pieces(chunks_df.drop("ids"), SEQUENCE_TOKENS)


def quality_sample(spark: SparkSession, folder: str, share: float = 0.85) -> DataFrame:
    """Resample ``share`` of the documents, targeting those labelled high-quality and not toxic."""
    documents = _read_documents(spark, folder)
    labels_df = read_table(spark, folder, "labels")
    target = select_target_documents(
        documents, labels_df.filter("quality = 1 AND NOT toxic <=> 1")
    )
    return resample(documents, target, share)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each row of ``pages``."""
    texts_df = extract_main_text(
        repartition_if_small(read_table(spark, folder, "pages"))
    )
    return texts_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contaminated document paired with the benchmark items that leaked into it."""
    return find_benchmark_matches(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


@scratch_scope()
def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and a hash of the rest."""
    deduplicated_df = remove_repeated_passages(
        _read_documents(spark, folder).select("doc_id", "text")
    )
    remaining_text = concat_ws(" ", regexp_extract_all(text_or_empty(), lit(WORD), 0))
    summary_df = deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_text, 256).alias("kept_sha256"),
        size("removed").cast("bigint").alias("n_intervals"),
    )
    return detach_from_scope(store(summary_df))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, folder))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise secrets per document: counts and a hash of the regex matches, plus all spans.

    A regex span covers the full match, so an assignment's span starts at the variable name.
    """
    documents = _read_documents(spark, folder).select("doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return redact_secrets(documents, whole_assignments=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def file_licenses(spark: SparkSession, folder: str, table: str = "files") -> DataFrame:
    """Detect the licence for each row of a table with ``path`` and ``text`` columns."""
    return detect_licenses(repartition_if_small(read_table(spark, folder, table))).drop(
        "text"
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise PII per document: counts and a hash of the regex matches, plus all spans."""
    documents = _read_documents(spark, folder).select("doc_id", "text")
    tagger = train_tagger(generate_labelled_examples(documents), PII_TYPES)
    regex_spans = F.filter("personal_data", lambda span: ~span["learned"])

    def count_matches(pii_type: str) -> Column:
        return size(F.filter(regex_spans, lambda span: span["kind"] == pii_type)).cast(
            "bigint"
        )

    return redact_personal_data(documents, tagger).select(
        "doc_id",
        *(count_matches(pii_type).alias(f"n_{pii_type}") for pii_type in PII_TYPES),
        sha2(_format_spans(regex_spans), 256).alias("base_sha256"),
        _format_spans(col("personal_data")).alias("spans"),
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each turn of ``conversations`` with its edit, plus any turns to insert."""
    return repair_conversations(read_table(spark, folder, "conversations"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what five common filters remove from each source, for all 120 filter orderings.

    The filters reject short (A), repetitive (B), uppercase-heavy (C), markup-containing (D) and
    duplicate (E) texts.
    """

    def is_repetitive(words: Column) -> Column:
        return size(array_distinct(words)) * 100.0 < size(words) * 65.0

    documents = _read_documents(spark, folder)
    text = text_or_empty()
    reject_conditions = {
        "A": ~text.rlike(rf"\A(?:[\x20\x09-\x0D]*+{WORD}+){{50}}"),
        "B": exists(array(regexp_extract_all(text, lit(WORD), 0)), is_repetitive),
        "C": regexp_count(text, lit("[A-Z]")) * 100.0 > length(text) * 5.0,
        "D": text.rlike("[#$%&*|]"),
    }
    labels_df = read_table(spark, folder, "labels")
    metadata = documents.metadataColumn("_metadata")
    return audit_filters(
        documents, reject_conditions, "E", labels_df, origin=metadata["file_path"]
    )


QUERIES = {
    query.__name__: query
    for query in (
        quality_verdicts,
        language_model_scores,
        packing_plan,
        quality_sample,
        page_texts,
        contaminated_documents,
        deduplicated_passages,
        near_duplicates,
        secret_findings,
        file_licenses,
        personal_data_findings,
        repaired_conversations,
        filter_interactions,
    )
}


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"))


def _format_spans(spans: Column) -> Column:
    fields = ("kind", "start", "end")
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")


def _tokenize_documents(
    documents: DataFrame, tokenizer_folder: str | None
) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    chunks_df = tokenize_into_chunks(
        documents, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))
