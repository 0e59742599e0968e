"""Sharding by sampled splitters: shards of nearly equal bytes that keep equal texts together.

Documents are ordered by a hash of their text, so equal texts are neighbours. A bounded sample
of these keys, drawn in proportion to document sizes, gives quantile boundaries that cut the
order into ranges of about equal bytes. Exact range sums are then taken, ranges that turned out overfull
are cut again by a sample of their own, and ranges are laid end to end: a document's place in
that line decides its shard and its slot.

Groups of equal texts larger than a range are placed first, each whole in the emptiest shard; the
other documents then fill the shards up to the same level. Only a group that no shard has room
for is cut. No task holds such a group: it has as many ranges as it fills.

The size of a document is its UTF-8 bytes plus one; a null text has size one and counts as
equal to other nulls. Repeated rows get slots of their own. An empty table gives no rows.
Input columns that clash with ``size``, ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import materialized

#: Ranges for each shard at least, the bytes of a range at most, about, and sampled keys for each range.
RANGES, RANGE_BYTES, SAMPLES = 64, 1 << 30, 32
#: How much fuller than the mean a shard may get before a large group is cut instead.
SLACK = 0.01


def _place_in(edges: np.ndarray, value: Column | str) -> Column:
    """How many of the sorted ``edges`` are at most ``value``."""

    @F.pandas_udf("int")
    def find(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, values.to_numpy(), "right").astype(np.int32))

    return find(value)


def _chance() -> Column:
    return F.pmod(F.xxhash64(F.lit(5), "row_key"), F.lit(1 << 40)) / float(1 << 40)


def _cut(rows: DataFrame, fair: float) -> tuple[np.ndarray, pd.DataFrame]:
    """Splitters between texts for ranges of ``fair`` bytes, and ``range, bytes, rows`` of every range that has rows."""
    sample = rows.where(_chance() < F.col("size") * (SAMPLES / fair)).select("text_key").toPandas()["text_key"]
    edges = np.unique(np.sort(sample.to_numpy(np.int64))[SAMPLES::SAMPLES])  # SAMPLES keys for each range, about
    while True:
        ranged = rows.withColumn("range", _place_in(edges, "text_key"))
        sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).orderBy("range").toPandas()
        overfull = sums["range"][sums["bytes"] > 3 * fair].tolist()
        again = ranged.where(F.col("range").isin(overfull) & (_chance() < F.col("size") * (4 * SAMPLES / fair))) if overfull else None
        extra = np.sort(again.select("text_key").toPandas()["text_key"].to_numpy(np.int64))[4 * SAMPLES :: 4 * SAMPLES] if overfull else edges
        finer = np.union1d(edges, extra)
        if len(finer) == len(edges):
            return edges, sums
        edges = finer


def _place_groups(groups: Iterable[tuple[int, int]], shards: int, total: int, fair: float) -> list[tuple[int, int, list[int]]]:
    """For each large group (text key, bytes): its first range and the shard of each of its ranges."""
    room = [(0.0, s) for s in range(shards)]
    out, first = [], 0
    for key, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        parts = int(-(-size // fair))
        if room[0][0] + size <= total / shards * (1 + SLACK):
            filled, shard = room[0]
            heapq.heapreplace(room, (filled + size, shard))
            homes = [shard] * parts
        else:
            homes = []
            for _ in range(parts):
                filled, shard = room[0]
                heapq.heapreplace(room, (filled + size / parts, shard))
                homes.append(shard)
        out.append((key, first, homes))
        first += parts
    return out


def _level(filled: np.ndarray, more: float) -> float:
    """The level to which ``more`` bytes fill up shards that hold ``filled`` already."""
    order = np.sort(filled)
    levels = (more + np.cumsum(order)) / np.arange(1, len(order) + 1)
    return float(levels[np.flatnonzero(levels >= order)[-1]])


def shard_rows(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``; needs ``size``, ``text_key`` and ``row_key``.

    Read several times, so pass a table or something cheap to compute.
    """
    spark = rows.sparkSession
    total = rows.agg(F.sum("size")).first()[0] or 0
    fair = max(1.0, total / max(shards * RANGES, total / RANGE_BYTES))
    sizes = rows.groupBy("text_key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > fair)
    large = _place_groups([tuple(r) for r in sizes.collect()], shards, total, fair)  # fewer than there are ranges
    groups = F.broadcast(spark.createDataFrame(large, "_text bigint, _first int, _homes array<int>"))
    # Large groups have ranges below zero.
    part = F.pmod("row_key", F.size("_homes")).cast("int")
    marked = rows.join(groups, F.col("text_key") == F.col("_text"), "left").withColumns(
        {"home": F.get("_homes", part), "own": -1 - F.col("_first") - part}
    )
    held = marked.where("home IS NOT NULL").groupBy("home", "own").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).toPandas() if large else pd.DataFrame({"home": [], "own": [], "bytes": [], "rows": []})
    held = held.sort_values(["home", "own"])
    filled = np.bincount(held["home"].astype(int), held["bytes"], shards)
    taken = np.bincount(held["home"].astype(int), held["rows"], shards).astype(np.int64)
    edges, sums = _cut(marked.where("home IS NULL").select("size", "text_key", "row_key"), fair)
    rest = float(sums["bytes"].sum())
    limits = np.cumsum(np.maximum(0, _level(filled, rest) - filled))[:-1]

    before = held.groupby("home")["rows"].cumsum() - held["rows"] if len(held) else held["rows"]
    starts = [*zip(held["own"].astype(int).tolist(), [0] * len(held), before.astype(int).tolist())]
    starts += zip(sums["range"].tolist(), (sums["bytes"].cumsum() - sums["bytes"]).tolist(), (sums["rows"].cumsum() - sums["rows"]).tolist())
    offsets = spark.createDataFrame([(int(r), int(b), int(n)) for r, b, n in starts], "_range int, _bytes bigint, _rows bigint")
    in_order = Window.partitionBy("range").orderBy("text_key", "row_key", "size")
    copies = Window.partitionBy("range", "text_key")
    placed = (
        marked.withColumn("range", F.coalesce("own", _place_in(edges, "text_key")))
        .withColumn("upto", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("index", F.row_number().over(in_order) - 1)
        .withColumn("middle", F.max("upto").over(copies) - F.sum("size").over(copies) / 2)
        .join(F.broadcast(offsets), F.col("range") == F.col("_range"))
        .withColumn("place", F.col("_rows") + F.col("index"))
        .withColumn("shard", F.coalesce("home", _place_in(limits, F.col("_bytes") + F.col("middle"))))
    )
    # Places in the line rise with the shard, so a shard's slots go on from its first place, after its large groups.
    firsts = placed.where("home IS NULL").groupBy(F.col("shard").alias("_shard")).agg(F.min("place").alias("_least"))
    counts = spark.createDataFrame([(s, int(n)) for s, n in enumerate(taken)], "_shard int, _taken bigint")
    firsts = firsts.join(F.broadcast(counts), "_shard")
    slot = F.when(F.col("home").isNotNull(), F.col("place")).otherwise(F.col("place") - F.col("_least") + F.col("_taken"))
    return placed.join(F.broadcast(firsts), F.col("shard") == F.col("_shard"), "left").select(
        *(F.col(f"`{c}`") for c in rows.columns), "shard", slot.alias("slot")
    )


def with_keys(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with the ``size``, ``text_key`` and ``row_key`` that sharding goes by."""
    return docs.withColumns(
        {
            "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1,
            "text_key": F.xxhash64("text"),
            "row_key": F.xxhash64(F.lit(3), F.col(key)),
        }
    )


def shard_documents(docs: DataFrame, shards: int = 8, key: str = "doc_id") -> DataFrame:
    """The documents with their columns, ``size``, ``shard`` and ``slot``."""
    kept = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    body = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(key).alias("key"), "text")
    rows = with_keys(body, "key").drop("key", "text")
    return shard_rows(rows, shards).select("row.*", "size", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place among eight shards of nearly equal bytes."""
    docs = with_keys(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    text_crc32 = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")
    narrow = materialized(docs.select("doc_id", "size", text_crc32, "text_key", "row_key"))
    return shard_rows(narrow, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
