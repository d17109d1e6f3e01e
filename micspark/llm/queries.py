"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    sha2,
    size,
    sort_array,
    url_decode,
    when,
)

from micspark.llm import (
    decontamination,
    fuzzy_lines,
    nearest,
    passage_dedup,
    simhash,
    suffix_dedup,
    toxicity,
    warc,
)
from micspark.llm.packing import pack_pieces
from micspark.llm.tokenization import tokenize_into_chunks
from micspark.operators.skew import join_skewed
from micspark.scratch import materialize, make_unique_path

SEQUENCE_TOKENS = 4096
EOD_TOKEN_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks for training sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_chunks(
        docs, tokenizer_file, SEQUENCE_TOKENS, EOD_TOKEN_ID, by_word=True
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near duplicates of an earlier passage."""
    return passage_dedup.remove_duplicate_passages(
        read_table(spark, data_dir, "documents")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = train_toxicity_model(spark, data_dir).score("text").alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest.find_nearest_neighbours(
        embeddings, lambda vec_id: vec_id % QUERY_ID_STRIDE == 0, NUM_NEIGHBOURS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and compute a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document counts and a digest of the remaining bytes."""
    return suffix_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    cleaned = fuzzy_lines.deduplicate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("original.doc_id", "n_lines", "n_removed", "text")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC to ``out_dir`` (default: a new shared directory) and read back each page's metadata."""
    pages = read_table(spark, data_dir, "pages")
    warc_dir = out_dir or make_unique_path(spark, "warc")
    warc.write_warc(pages, warc_dir)
    records = warc.read_warc(spark, warc_dir).select(
        url_decode("page_id").cast(pages.schema["page_id"].dataType).alias("page_id"),
        "record_type",
        coalesce("refers_to", "record_id").alias("response"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    records = materialize(records, "records")
    is_revisit = col("record_type") == "revisit"
    responses = (
        records.filter(~is_revisit)
        .drop("record_type")
        .withColumnRenamed("page_id", "response_page")
    )
    return join_skewed(
        records.select("page_id", "record_type", "response"), responses, ["response"]
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(is_revisit, col("response_page")).alias("refers_to"),
    )


def _is_held_out() -> Column:
    """Flag a deterministic third of the documents as holdout. Null ids have no label and are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
