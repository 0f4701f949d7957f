"""Predefined queries that apply the corpus operators to a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    shiftright,
)

from claimloom.llm import pieces
from claimloom.llm.columns import text_or_empty
from claimloom.llm.extraction import extract_main_text
from claimloom.llm.line_dedup import dedup_lines
from claimloom.llm.mixing import MixConfig, plan_mix
from claimloom.llm.near_duplicates import near_duplicate_groups
from claimloom.llm.quality import assess_quality
from claimloom.llm.sharding import assign_shards
from claimloom.llm.toxicity import (
    fit_toxicity,
    sample_labelled_examples,
    score_toxicity,
)

# Sample 1.5 times the corpus size for training, with at most two epochs per source.
TRAINING_MIX = MixConfig(weights=(3, 1, 2), total=1.5, max_epochs=2)

SHARDS = 16

# One in this many documents is held out from toxicity model training for evaluation.
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, removed line counts and ``kept`` flag."""
    assessed = assess_quality(_read_texts(spark, data_dir)).drop("text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return assessed.select(
        *leading_cols, *assessed.drop(*leading_cols, "clean_text").columns
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    planned_docs = plan_mix(docs, TRAINING_MIX).documents
    return planned_docs.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the canonical document."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    docs = _read_texts(spark, data_dir).withColumn("held_out", is_held_out)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_toxicity(
        sample_labelled_examples(docs, train_labels.withColumn("label", col("toxic")))
    )
    return score_toxicity(docs, model).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with lines that occur earlier in the corpus removed."""
    return dedup_lines(_read_texts(spark, data_dir))


def encode_and_verify(docs: DataFrame, model: bytes) -> DataFrame:
    """Return each document's binary ``ids``, token count, and hashes of the ids and decoded text."""
    encoded = pieces.encode_documents(docs, model, as_bytes=True, with_decoded=True)
    return encoded.select(
        "doc_id",
        shiftright(octet_length("ids"), 2).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's SentencePiece token ids and decoded text."""
    return encode_and_verify(_read_texts(spark, data_dir), pieces.read_model()).drop(
        "ids"
    )


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by byte size."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty("text"))
    )
    return assign_shards(docs, SHARDS, keep_text=False).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )
