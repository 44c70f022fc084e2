"""From raw documents to shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of
the input tables, and works on all documents that the stage before it kept.
Its result is written to the shared folder and read again by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislekit.llm import contamination, mixing, quality, sharding, similar_sets
from aislekit.llm.queries import DOMAIN_WEIGHTS, SHARDS
from aislekit.llm.storage import without, written
from aislekit.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, written(quality.score_quality(docs, model).where("score < 0.5"), "rejected"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 % of their five-word shingles, keep the one
    with the smallest id."""
    groups = similar_sets.similar_documents(docs)
    return without(docs, written(groups.where("doc_id <> component_id"), "similar"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without(docs, contamination.contaminated(docs, read_table(spark, sf_dir, "benchmark")))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each document at the rate that brings the domains to their weights.
    Earlier stages leave few poor documents; good ones aren't dropped for that."""
    mixed = mixing.mix(docs, read_table(spark, sf_dir, "labels"), DOMAIN_WEIGHTS, main_whole=True)
    return without(docs, written(mixed.where("copies = 0"), "left-out"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("similar documents", keep_one_of_similar),
    ("benchmark text", drop_benchmark_text),
    ("mixing", mix_domains),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
