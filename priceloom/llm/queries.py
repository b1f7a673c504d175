"""Queries that run the corpus operators on the full tables in a folder, with production settings.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The ``sql`` folder contains DuckDB
reference queries for the results that SQL can express, and the tests compare the two.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from priceloom.llm.corpus import read_table
from priceloom.llm.decontamination import find_leaks
from priceloom.llm.digests import token_digests, words_sha256
from priceloom.llm.filter_audit import audit_filters
from priceloom.llm.html_text import extract_text
from priceloom.llm.jaccard_join import similarity_groups
from priceloom.llm.mixing import resample_documents
from priceloom.llm.near_duplicates import near_duplicate_groups
from priceloom.llm.quality_classifier import fit_quality_model, score_quality
from priceloom.llm.quality_rules import evaluate_quality
from priceloom.llm.substrings import remove_repeated_passages
from priceloom.llm.token_shards import (
    sort_by_doc_id,
    read_token_shards,
    write_token_shards,
)
from priceloom.llm.tokenizer import Encoder
from priceloom.operators.joins import join_skewed
from priceloom.workspace import resolve_output_dir

EOS_TOKEN_ID = 2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving block, list and table layout."""
    return extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents from training.

    Training documents labelled as good form the trusted set; all of them form the unlabelled set.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out, "text")
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )
    train_docs = docs.filter("NOT held_out")
    model = fit_quality_model(
        join_skewed(train_docs, trusted_ids, ["doc_id"], "left_semi"), train_docs
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", "held_out", "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least half the item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and text digest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = words_sha256(col("text")).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    resampled = resample_documents(
        docs.select("doc_id", "text", "lang", "source", "n_chars")
    )
    return resampled.select("row.*", "copy", "n_copies", "shuffle_key")


def token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token shards in id order, then read them back and return digests."""
    shard_dir = resolve_output_dir(spark, output_dir)
    docs = sort_by_doc_id(read_table(spark, data_dir, "documents"))
    write_token_shards(docs, shard_dir, Encoder(), EOS_TOKEN_ID)
    return token_digests(read_token_shards(spark, shard_dir)).drop("file")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each of the five filters removes under all 120 orderings."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(docs, labels)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with an exact similarity join on three-word shingles, at a 0.9 threshold."""
    return similarity_groups(read_table(spark, data_dir, "documents"))


def load_sql(name: str) -> str:
    """Load a statement from the ``sql`` folder."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
