"""Prepare a corpus for training: five stages, each written and read again before the next.

Run it with ``run(spark, tables_dir)``, where the folder holds ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import decontaminate, line_dedup, piece_codec, quality, simhash
from pickwise.llm.columns import packed
from pickwise.llm.stored import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.score_quality(packed(docs, "doc_id", "text"), labels).where("predicted = 1").select("packed.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without passages of 50 words or more that an earlier one has."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    later = groups.where("doc_id > component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return piece_codec.tokenize(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token ids", encode_texts),
]


def stage_results(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """Each stage's name and what it has written, over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    *_, (_, docs) = stage_results(spark, sf_dir)
    return docs


def stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many documents and characters there were at first and after each stage, to watch for drift.

    ``position`` orders the stages, from 0 for the documents as they came.  ``n_chars`` is null after the last stage,
    which keeps token ids instead of texts.
    """
    tables = [("documents", spark.read.parquet(f"{sf_dir}/documents.parquet")), *stage_results(spark, sf_dir)]
    counts = []
    for position, (name, docs) in enumerate(tables):
        chars = F.coalesce(F.sum(F.length("text")), F.lit(0)) if "text" in docs.columns else F.lit(None)
        counts.append(docs.agg(F.count("*").alias("n_documents"), chars.cast("long").alias("n_chars"))
                      .select(F.lit(position).alias("position"), F.lit(name).alias("stage"), "n_documents", "n_chars"))
    return reduce(DataFrame.unionByName, counts)
