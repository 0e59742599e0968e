"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is written as Parquet and
read back as the next stage's documents. All stages but the last keep the columns of
``documents``; the last adds each document's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblogkit.llm.decontaminate import decontaminate
from weblogkit.llm.mixing import mixed_documents
from weblogkit.llm.near_duplicates import one_of_each_class
from weblogkit.llm.quality import keep_good
from weblogkit.llm.sharding import shard_documents
from weblogkit.workspace import run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return one_of_each_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources meet their target weights; each shard of the mix is shuffled."""
    return mixed_documents(docs).orderBy("shard", "shuffle_key").select(*docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds ``size``, ``shard`` and ``slot``: eight shards of nearly equal bytes."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's result for all ``documents``; stages are written below the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
