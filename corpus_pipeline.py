"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves all input columns, regardless of name, and updates ``n_chars`` when the
text changes. Texts are never truncated, nulls in other columns pass through, and empty input
produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from musterbook.llm.corpus import repartition_if_small, read_table, store
from musterbook.llm.decontamination import drop_contaminated
from musterbook.llm.packing import assemble_sequences
from musterbook.llm.quality_rules import apply_quality_rules
from musterbook.llm.queries import packed_documents
from musterbook.llm.secrets import redact_secrets
from musterbook.llm.simhash import drop_near_duplicates
from musterbook.session import build_session
from musterbook.workspace import detach_from_scope, release, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that fail the quality rules.

    Null and empty texts are rejected. A null source is treated as a separate host. Duplicate rows
    are either all kept or all dropped.
    """

    def clean_documents(df: DataFrame) -> DataFrame:
        valid_df = apply_quality_rules(df, host="original.source").filter("kept")
        return valid_df.withColumn("changed", size("removed_lines") > 0)

    return _apply_text_rewrite(docs, clean_documents)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest id (nulls last) in each group.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Rows are evaluated independently. Null and empty texts are kept, and an empty benchmark
    removes nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, preserving all rows and null texts."""

    def redact_documents(df: DataFrame) -> DataFrame:
        return redact_secrets(df).withColumn("changed", size("secrets") > 0)

    return _apply_text_rewrite(docs, redact_documents)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its sequence position and token ids.

    A null or empty text yields only the end token. Each duplicate row gets its own chunks.
    """
    packed_df = packed_documents(docs)
    return packed_df.select(
        *(name for name in packed_df.columns if name != "ids"), "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            previous_df, docs = docs, detach_from_scope(
                store(stage(spark, repartition_if_small(docs), sf_dir))
            )
        release(previous_df)
    return docs


def _apply_text_rewrite(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rewrite ``text`` using ``transform``, which must also return a ``changed`` flag column.

    The other columns are wrapped in a struct so an operator's output columns cannot overwrite them.
    """
    passthrough_struct = struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    result_df = transform(docs.select("text", passthrough_struct.alias("original")))
    columns = {name: col("original")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("changed"), text_length).otherwise(
            columns["n_chars"]
        )
    return result_df.select(*(column.alias(name) for name, column in columns.items()))


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the sequences, in Parquet"
    )
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.data)).write.parquet(options.out)


if __name__ == "__main__":
    main()
