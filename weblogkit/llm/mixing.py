"""Mixing sources to target weights by drawing exact block quotas.

Every source gets a target number of words (``source_targets``). Its documents are dealt by
hash into blocks, which puts them in a random but repeatable order; the source is taken as
many whole times as its target holds, and the rest is filled block by block, the last block
document by document, so that each source meets its target to the word. The drawn blocks of
all sources then go down a splitting tree: at each node a random half is drawn without
replacement and goes left, so the sources' shares of a half follow a multivariate
hypergeometric law and add up exactly. The leaves are the output shards, which are shuffled
locally by ``shuffle_key``.

Only sums per source and per block are ever gathered. A source of any size is spread over
its blocks, and their number follows the sources' sizes, so that no task sorts more than a block of bounded size.

Null texts have no words and are never taken. Rows without a source form the last source.
Repeated rows are separate documents; the same rows give the same mix in every run. An empty
table gives an empty mix. Columns of the input are kept inside a struct, so none can clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import materialized

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: No source or document is taken more often than this.
MOST_TIMES = 2
#: Blocks that all documents are dealt into at least, about, and the words of a block at most; each source has one at least.
BLOCKS, BLOCK_WORDS = 4096, 1 << 26
#: Levels of the splitting tree; the mix has 2 to this power shards.
LEVELS = 3


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), n.cast("int")), "")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, all_size, target`` from per-source sums ``source, source_size``.

    Sources share ``SHARE`` of all words by weight. One that would exceed ``MOST_TIMES`` its size
    stops there and the rest is shared anew: with sources sorted by room per weight, the stopped
    ones come first, and the first that fits sets the words per weight for all after it.
    """
    every = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*(F.lit(float(w)) for w in WEIGHTS))
    return (
        sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
        .withColumn("most", F.col("source_size") * float(MOST_TIMES))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("all_size", F.sum("source_size").over(every))
        .withColumn("level", (F.col("all_size") * SHARE - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("fits", F.when(F.col("level") <= F.col("room"), F.struct("room", "source", "level")))
        .withColumn("level", F.min_by("level", F.when(F.col("fits").isNotNull(), F.col("room"))).over(every))
        .select("source", "source_size", "all_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def _blocks(docs: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Per block that is taken: ``times`` that all of it is, ``more`` words taken once again, and the
    output shard of each taking (``shards``)."""
    in_source = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    words = docs.groupBy("source", "block").agg(F.sum("size").alias("words"))
    quota = words.join(sources, words["source"].eqNullSafe(sources["source"])).select(
        words["source"], "block", "words", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("times"),
        F.round("target").cast("bigint").alias("goal"), "source_size",
    )
    rest = F.col("goal") - F.col("times") * F.col("source_size") - F.coalesce(F.sum("words").over(in_source), F.lit(0))
    takings = F.col("times") + F.when(F.col("more") > 0, 1).otherwise(0)
    drawn = quota.withColumn("more", F.greatest(F.lit(0), F.least(rest, F.col("words")))).withColumn(
        "taking", F.explode(F.when(takings > 0, F.sequence(F.lit(0), takings - 1)))
    )
    node = drawn.withColumn("shard", F.lit(0))
    for level in range(LEVELS):
        order = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed + level), "source", "block", "taking"), "source", "block", "taking")
        half = F.count(F.lit(1)).over(Window.partitionBy("shard")) / 2
        node = node.withColumn("right", (F.row_number().over(order) > half).cast("int")).withColumn("shard", F.col("shard") * 2 + F.col("right"))
    return node.groupBy("source", "block", "times", "more").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("taking", "shard"))), lambda x: x["shard"]).alias("shards")
    )


def with_sizes(docs: DataFrame, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """``row`` (the document's columns), ``source``, ``size`` in words, and ``draw``, its place in the draw."""
    return docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "source", word_count().alias("size"),
        F.xxhash64(F.lit(seed), F.col(key), "text").alias("draw"),
    )


def mix(sized: DataFrame, seed: int = 17) -> DataFrame:
    """Each row of ``sized`` (``source, size, draw`` and others) with ``source_size``, ``target``,
    ``taken`` words, and ``shards``, the output shard of each time it is taken.

    ``sized`` is read three times; its sums per source and per block are written once each.
    """
    sources = materialized(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    share = F.col("source_size") / F.greatest("all_size", F.lit(1))
    dealt = sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "block", F.pmod("draw", F.ceil(share * F.greatest(F.lit(BLOCKS), F.col("all_size") / BLOCK_WORDS)) + 1)
    )
    blocks = materialized(_blocks(dealt.select("source", "block", "size"), sources, seed))
    blocks = blocks.withColumnsRenamed({"source": "_of", "block": "_block"})
    before = Window.partitionBy("source", "block").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).join(
        blocks, F.col("source").eqNullSafe(F.col("_of")) & (F.col("block") == F.col("_block")), "left"
    ).fillna(0, ["times", "more"])
    again = F.greatest(F.lit(0), F.least(F.col("more") - F.col("before"), F.col("size")))
    takings = F.col("times") + F.when(again > 0, 1).otherwise(0)
    return placed.select(
        *sized.columns, "source_size", "target", (F.col("times") * F.col("size") + again).alias("taken"),
        F.coalesce(F.slice("shards", F.lit(1), takings.cast("int")), F.array().cast("array<int>")).alias("shards"),
    )


def mixed_documents(docs: DataFrame, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """The mix as documents: one row for each time a document is taken, with its columns, its
    output ``shard`` and the ``shuffle_key`` to sort the shard by.

    The one document per source that is taken in part has its text cut after the words taken, so
    that the mix holds exactly the words that ``mix`` counts. Clashing input columns are replaced.
    """
    rows = mix(with_sizes(docs, key, seed), seed).select("row", "draw", "size", "taken", F.posexplode("shards").alias("taking", "_shard"))
    words = F.col("taken") - F.col("taking") * F.col("size")
    text = F.when(words < F.col("size"), first_words(F.col("row.text"), words)).otherwise(F.col("row.text"))
    names = [c for c in docs.columns if c not in ("shard", "shuffle_key")]
    return rows.select(
        *((text if c == "text" else F.col("row")[c]).alias(c) for c in names), F.col("_shard").alias("shard"), F.xxhash64("draw", "taking").alias("shuffle_key")
    )


def mixture_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = materialized(with_sizes(docs).select("row.doc_id", "source", "size", "draw"))
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken", "source", "shards")
