"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns. Rows with a null or
duplicate id are processed like any other document, and empty input produces empty output.

Run as a script to write the assembled sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from micspark.llm import (
    decontamination,
    fuzzy_lines,
    packing,
    queries,
    simhash,
    toxicity,
)
from micspark.scratch import delete_materialized, materialize, release_shuffles
from micspark.session import get_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data. Null text is scored as empty."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars`` for modified documents.

    Modified documents left with only whitespace are dropped. Unmodified documents are kept, even if null or empty.
    """
    is_modified = col("n_removed") > 0
    updated = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars",
            when(is_modified, length("text")).otherwise(col("original.n_chars")),
        )
    deduplicated = fuzzy_lines.deduplicate_lines(docs).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    return deduplicated.select(updated.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. All texts without words form a single group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ``ids`` and packed positions, for ``packing.assemble_sequences``."""
    return packing.pack_pieces(
        queries.tokenize_documents(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_overlap),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = source = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, previous = materialize(stage(spark, docs, sf_dir), name), docs
        if previous is not source:
            delete_materialized(previous)
        release_shuffles(spark)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out_dir", help="a new folder for the sequences")
    options = parser.parse_args()
    packing.assemble_sequences(run(get_session(), options.data_dir)).write.parquet(
        options.out_dir
    )
