"""A Merkle manifest of a dataset: proves document by document that a copy is unchanged.

Every document is a leaf, the SHA-256 of its columns. The leaves of a source, in key order, form a
tree in which each node stands for up to ``RUN`` neighbours; the roots of all sources form one more
tree, whose root stands for the dataset. Digests are lower-case hex text and are joined as such.

``write_manifest`` writes the leaves with their places and all tree levels. ``proofs`` checks any
leaves of a manifest against its root by an octopus multiproof: leaves that lie close together in a
tree are handled as one part, which works out the smallest set of digests it lacks, fetches them all in
one join, computes the nodes its leaves share once, and spells out each leaf's own proof from them.

A null value has a digest of its own, unlike the empty text. A null source comes before all others.
Repeated rows are leaves of their own, next to each other. A tree of one leaf is that leaf. An empty table gives a
manifest without a root and no proofs. Columns named like a result (``tree``, ``place``, ``width``) are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..workspace import materialized

#: Neighbours that one node stands for.
RUN = 16
#: Leaves of a tree that are proven together; a power of ``RUN``, so that a part is a whole subtree.
PART = RUN**3
#: Number of the tree whose leaves are the other trees' roots.
TOP = -1

_HEX = 64
_PLACED = ("tree", "place", "width")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over all values: ``-`` for a null, else the number of UTF-8 bytes, a colon and the value."""
    told = []
    for value in values:
        text = value.cast("string")
        told.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*told), 256)


def _in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` range-partitioned and sorted by ``keys``, with their partition as ``_piece`` and an ``_id`` that rises in that order."""
    laid = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return materialized(laid.withColumns({"_piece": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}))


def _pieces(laid: DataFrame, *group: str) -> DataFrame:
    """Per group and partition: what to add to ``_id`` to get a row's place in its group, and the group's ``width``."""
    sums = laid.groupBy(*group, "_piece").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(
        *group, "_piece", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("width")
    )


def _write_levels(bottom: DataFrame, folder: str) -> None:
    """Writes a forest level by level; ``bottom`` has ``tree, place, width, digest``."""
    spark, level = bottom.sparkSession, 0
    bottom.write.parquet(f"{folder}/level=0")
    while True:
        nodes = spark.read.parquet(f"{folder}/level={level}").where("width > 1")
        if nodes.isEmpty():
            return
        level += 1
        joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"]), "")
        (
            nodes.groupBy("tree", F.expr(f"place div {RUN}").alias("up"), F.expr(f"(width + {RUN - 1}) div {RUN}").alias("width"))
            .agg(F.sha2(joined, 256).alias("digest"))
            .select("tree", F.col("up").alias("place"), "width", "digest")
            .write.parquet(f"{folder}/level={level}")
        )


def write_manifest(leaves: DataFrame, folder: str, key: str = "doc_id", source: str = "source") -> None:
    """Writes the manifest of ``leaves`` (``leaf``, the key, the source and any more columns) below ``folder``."""
    spark = leaves.sparkSession
    laid = _in_order(leaves.drop(*_PLACED).withColumn("_source", F.col(source)), "_source", key, "leaf")
    pieces = materialized(_pieces(laid, "_source"))
    sources = _in_order(pieces.select("_source").distinct(), "_source")
    # Joined to the few pieces first, so that the leaves meet no key as large as a source.
    trees = sources.join(_pieces(sources), "_piece").select(
        F.col("_source").alias("_of"), (F.col("_id") + F.col("_shift")).alias("tree"), F.col("width").alias("trees")
    )
    pieces = pieces.join(trees, F.col("_source").eqNullSafe(F.col("_of"))).drop("_source").withColumnRenamed("_piece", "_part")
    (
        laid.join(pieces, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_piece") == F.col("_part")))
        .withColumn("place", F.col("_id") + F.col("_shift"))
        .drop("_id", "_source", "_of", "_piece", "_part", "_shift")
        .write.parquet(f"{folder}/leaves")
    )
    _write_levels(manifest_leaves(spark, folder).select("tree", "place", "width", F.col("leaf").alias("digest")), f"{folder}/sources")
    roots = spark.read.parquet(f"{folder}/sources").where("width = 1").select("tree", "digest")
    top = roots.join(trees.select("tree", "trees"), "tree")
    _write_levels(top.select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("width"), "digest"), f"{folder}/top")


def manifest_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """All leaves of a manifest, with ``tree`` (the source's number), ``place`` in it, its ``width`` and the number of ``trees``."""
    return spark.read.parquet(f"{folder}/leaves")


def manifest_root(spark: SparkSession, folder: str) -> str | None:
    """The digest of the whole dataset."""
    row = spark.read.parquet(f"{folder}/top").where("width = 1").first()
    return row and row["digest"]


def missing_nodes(places: Iterable[int], width: int) -> list[tuple[int, int]]:
    """The fewest (level, place) whose digests complete the way from these leaves to the root of their tree."""
    known, level, out = set(places), 0, []
    while width > 1:
        runs = {place // RUN for place in known}
        out += [(level, p) for run in sorted(runs) for p in range(run * RUN, min(run * RUN + RUN, width)) if p not in known]
        known, level, width = runs, level + 1, -(-width // RUN)
    return out


def _wanted(part: pa.Table) -> pa.Table:
    """The coordinates of all digests that one part of the leaves lacks."""
    tree, width, trees = (part.column(c)[0].as_py() for c in ("tree", "width", "trees"))
    rows = [(tree, *at) for at in missing_nodes(part.column("place").to_pylist(), width)]
    rows += [(TOP, *at) for at in missing_nodes([tree], trees)]
    of, level, place = zip(*rows) if rows else ((), (), ())
    columns = [part.column("part")[:1].to_pylist() * len(rows), [tree] * len(rows), of, level, place]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["part", "tree", "of", "level", "at"])


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _runs(known: dict[int, str], width: int, fetched: dict[tuple[int, int], str]) -> tuple[list[dict[int, str]], str]:
    """Per level, the joined digests of each run on the way up; and the root."""
    levels: list[dict[int, str]] = []
    while width > 1:
        level = len(levels)
        levels.append(
            {
                run: "".join(known.get(p) or fetched[level, p] for p in range(run * RUN, min(run * RUN + RUN, width)))
                for run in {place // RUN for place in known}
            }
        )
        known, width = {run: _digest(joined) for run, joined in levels[-1].items()}, -(-width // RUN)
    return levels, known.popitem()[1]


def _expanded(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
    """Each leaf of a part with its source's root, the digest of its own proof and the root it leads to."""
    tree, width, trees = (leaves.column(c)[0].as_py() for c in ("tree", "width", "trees"))
    fetched: dict[int, dict[tuple[int, int], str]] = {tree: {}, TOP: {}}
    for of, level, at, digest in zip(*(nodes.column(c).to_pylist() for c in ("of", "level", "at", "digest"))):
        fetched[of][level, at] = digest
    places = leaves.column("place").to_pylist()
    own, subroot = _runs(dict(zip(places, leaves.column("leaf").to_pylist())), width, fetched[tree])
    top, _ = _runs({tree: subroot}, trees, fetched[TOP])
    proofs, folded = [], []
    for place, digest in zip(places, leaves.column("received").to_pylist()):
        proof = hashlib.sha256()
        for levels, at in ((own, place), (top, tree)):
            for runs in levels:
                joined, i = runs[at // RUN], at % RUN * _HEX
                before, after = joined[:i], joined[i + _HEX :]
                proof.update((before + after).encode())
                digest, at = _digest(before + digest + after), at // RUN
        proofs.append(proof.hexdigest())
        folded.append(digest)
    found = {"subroot": [subroot] * len(places), "proof_sha256": proofs, "folded_root": folded}
    kept = leaves.drop_columns(["part"])
    for name, values in found.items():
        kept = kept.append_column(name, pa.array(values, pa.string()))
    return kept


def proofs(spark: SparkSession, folder: str, leaves: DataFrame) -> DataFrame:
    """Checks rows of ``manifest_leaves`` whose ``received`` is the digest of the copy at hand.

    Adds ``subroot``, ``root``, ``proof_sha256`` (over the digests of the proof, from the leaf up),
    ``folded_root`` (where ``received`` leads to with that proof) and ``verified``.
    """
    leaves = leaves.withColumn("part", F.expr(f"place div {PART}"))
    places = leaves.select("part", *_PLACED, "trees")
    wanted = places.groupBy("tree", "part").applyInArrow(_wanted, "part bigint, tree bigint, of bigint, level bigint, at bigint")
    nodes = spark.read.parquet(f"{folder}/sources").unionByName(spark.read.parquet(f"{folder}/top"))
    nodes = nodes.select(F.col("tree").alias("of"), F.col("level").cast("bigint").alias("level"), F.col("place").alias("at"), "digest")
    fetched = wanted.join(nodes, ["of", "level", "at"])
    schema = StructType([f for f in leaves.schema if f.name != "part"])
    for name in ("subroot", "proof_sha256", "folded_root"):
        schema = schema.add(name, StringType())
    root = F.lit(manifest_root(spark, folder)).cast("string")
    return (
        leaves.groupBy("tree", "part")
        .cogroup(fetched.groupBy("tree", "part"))
        .applyInArrow(_expanded, schema)
        .withColumns({"root": root, "verified": F.col("folded_root") == root})
    )
