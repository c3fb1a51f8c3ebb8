"""The operators applied to a folder of tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import (decontaminate, line_dedup, main_text, personal_data, piece_codec, quality, simhash, top_k, toxicity,
                          vector_codes, warc)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    scored = quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that aren't held out."""
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 50 words or more that stood earlier in the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines_cut")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return piece_codec.tokenize(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    return decontaminate.contamination_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product, on 1/64 steps."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", top_k.whole_numbers(F.col("embedding")).alias("v"))
    return top_k.exact_top_k(vectors.where("vec_id % 20 = 0"), vectors, "vec_id", "v", 20).withColumnRenamed("query_vec_id", "query_id")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of 16 bytes for every vector, with its error and that of all vectors of its label."""
    return vector_codes.compression_report(_table(spark, tables_dir, "embeddings"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it comes back from a WARC archive without repeated payloads."""
    return warc.archive_pages(_table(spark, tables_dir, "pages"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: e-mail and IP addresses, cards, phones and other identifiers."""
    return personal_data.personal_data_report(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts, notices and the like."""
    pages = _table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", main_text.extract_main_text(pages).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
