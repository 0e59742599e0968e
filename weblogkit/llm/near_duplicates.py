"""N-gram Jaccard join with Bayesian pruning of candidates.

Two texts are linked when the sets of their ``SHINGLE``-word shingles have a Jaccard
similarity of at least ``SIMILARITY``. The join runs in four steps:

1. Each text becomes a 128-bit identity of its shingle set and a MinHash signature. Texts
   with equal sets collapse into one *set*, counted map-side, so copies cost nothing later.
2. Sets that agree on all values of a signature band are candidates. Bands have few rows, so
   a pair at the threshold is missed with a probability of about 3 in a million. Candidate
   groups are the connected components of these hits; only a star of links per band value
   is built, never its pairs. Texts from one template meet in large groups without being
   similar. Such a group is split exactly: two similar sets share one of their rarest
   shingles, a fifth of each set, so sets that share none of those part.
3. Inside a candidate group signatures are compared a few values at a time. After each round
   the posterior probability that the pair reaches the threshold (uniform prior) decides
   whether it stays. What is left is verified exactly on the shingle sets. A large group is
   cut into blocks, and each pair of blocks is a task's work of bounded size.
4. Links are counted where they are found, and each task passes on a spanning forest instead
   of its links. Classes are the connected components of the forests.

Words are compared without regard to case. A text of fewer words than a shingle is one
shingle. Texts without words (null, empty, blank) are alone in their class. Rows with equal
or null keys are separate documents. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..workspace import materialized
from .words import Words, mix, slices

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 4
#: Pairs less likely than this to reach the threshold are dropped before the exact check.
TOLERANCE = 1e-6
#: Signature values compared by the end of each pruning round.
ROUNDS = (16, 32, 64, BANDS * ROWS)
#: Sets in a block of a large candidate group.
BLOCK = 512
#: Entries of the table that ranks shingles by how common they are, as a power of two.
TALLY_BITS = 20
#: Texts are looked up without a shuffle if at most so many are asked for: three fixed-size columns a row, about 20 MB.
LOOKED_UP = 250_000

_U = np.uint64
_ODD = (mix(np.arange(1, BANDS * ROWS + 1, dtype=_U)) >> _U(32)).astype(np.uint32) | np.uint32(1)
_ADD = (mix(np.arange(1001, BANDS * ROWS + 1001, dtype=_U)) >> _U(32)).astype(np.uint32)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """All texts' shingle hashes, distinct and sorted within a text, and where each text's begin."""
    words = Words(pc.utf8_lower(texts))
    h, first = words.windows(size)
    hashes, of = [h], [words.text_of[first]]
    for n in range(1, size):
        h, first = words.windows(n)
        text = words.text_of[first]
        short = words.counts[text] == n
        hashes.append(h[short] ^ _U(n))
        of.append(text[short])
    h, text = np.concatenate(hashes), np.concatenate(of)
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return h[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _signatures(h: np.ndarray, starts: np.ndarray) -> np.ndarray:
    low = (h >> _U(32)).astype(np.uint32)
    out = np.empty((len(starts), BANDS * ROWS), np.uint32)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat(low * _ODD[k] + _ADD[k], starts)
    return out


def _set_ids(h: np.ndarray, starts: np.ndarray) -> pa.Array:
    pair = np.stack([np.add.reduceat(mix(h), starts), np.add.reduceat(mix(h ^ _U(0x5DEECE66D)), starts)], 1)
    return pa.array([row.tobytes() for row in pair.astype("<u8")], pa.binary())


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        h, at = shingle_sets(part.column("text"))
        full = np.flatnonzero(np.diff(at))
        ids, signs = pa.nulls(part.num_rows, pa.binary()), pa.nulls(part.num_rows, pa.binary())
        if len(full):
            mask = np.zeros(part.num_rows, bool)
            mask[full] = True
            ids = pc.replace_with_mask(ids, pa.array(mask), _set_ids(h, at[full]))
            rows = _signatures(h, at[full])
            signs = pc.replace_with_mask(signs, pa.array(mask), pa.array([r.tobytes() for r in rows], pa.binary()))
        yield pa.RecordBatch.from_arrays([part.column("key"), part.column("text_hash"), ids, signs], ["key", "text_hash", "set", "signature"])


def _banded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = mix(np.arange(1, ROWS + 1, dtype=_U)) | _U(1)
    for part in batches:
        if part.num_rows:
            rows = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint32).reshape(-1, BANDS, ROWS)
            keys = mix((rows.astype(_U) * turn).sum(2, dtype=_U) ^ mix(np.arange(BANDS, dtype=_U)))
            sets = part.column("set").take(pa.array(np.repeat(np.arange(part.num_rows), BANDS)))
            yield pa.RecordBatch.from_arrays([sets, pa.array(keys.reshape(-1).view(np.int64))], ["set", "mark"])


def _with_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        h, at = shingle_sets(part.column("text"))
        found = pa.array([h[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
        names = [n for n in part.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), found], [*names, "shingles"])


def _entries(h: np.ndarray) -> np.ndarray:
    return (h & _U((1 << TALLY_BITS) - 1)).astype(np.int64)


def _tallied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's shingles fall on each entry of the table of counts."""
    total = np.zeros(1 << TALLY_BITS, np.int64)
    for part in batches:
        h = np.frombuffer(b"".join(part.column("shingles").to_pylist()), _U)
        total += np.bincount(_entries(h), minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["entry", "n"])


def rarest(shingles: list[bytes], tally: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set and the sets they belong to, enough that similar sets share one.

    Similar sets have at least ``SIMILARITY`` of either set in common. In any order that is the same
    for all sets, the first of their common shingles has that many behind it, itself included.
    """
    size = np.array([len(s) // 8 for s in shingles], np.int64)
    h, owner = np.frombuffer(b"".join(shingles), _U), np.repeat(np.arange(len(size)), size)
    order = np.lexsort((h, tally[_entries(h)], owner))
    place = np.arange(len(h)) - np.repeat(np.cumsum(size) - size, size)
    needed = size - np.ceil(SIMILARITY * size - 1e-6).astype(np.int64) + 1
    first = order[place < np.repeat(needed, size)]
    return h[first], owner[first]


def least_matches(compared: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values out of ``compared`` that keep a pair alive.

    With a uniform prior the similarity given m matches of n is Beta(m + 1, n - m + 1), and the
    chance that it is at least t equals P(Binomial(n + 1, t) <= m).
    """
    total, n = 0.0, compared + 1
    for m in range(compared + 1):
        total += comb(n, m) * similarity**m * (1 - similarity) ** (n - m)
        if total >= tolerance:
            return m
    return compared


_LEAST = [(n, least_matches(n)) for n in ROUNDS]


def _shared(shingles: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each pair of sets shares; memory is bounded by taking shingles in portions."""
    used, where = np.unique(np.concatenate([left, right]), return_inverse=True)
    every = np.concatenate([shingles[i] for i in used])
    owner = np.repeat(np.arange(len(used)), [len(shingles[i]) for i in used])
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    new = np.ones(len(every), bool)
    new[1:] = every[1:] != every[:-1]
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    total = np.zeros((len(used), len(used)), np.float32)
    width = max(256, (4 << 20) // len(used))
    for lo in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [lo, lo + width])
        portion = np.zeros((len(used), width), np.float32)
        portion[owner[a:b], column[a:b] - lo] = 1
        total += portion @ portion.T
    return total[where[: len(left)], where[len(left) :]].astype(np.int64)


def links(
    signs: np.ndarray, shingles: list[np.ndarray], one: np.ndarray, two: np.ndarray, within: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs between the members ``one`` and ``two``, or ``within`` one list given twice."""
    out_left, out_right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    n, least = _LEAST[0]
    for lo in range(0, len(one), 64):
        rows = one[lo : lo + 64]
        same = np.zeros((len(rows), len(two)), np.uint8)
        for k in range(n):
            same += signs[rows, k][:, None] == signs[two, k][None, :]
        left, right = np.nonzero(same >= least)
        out_left.append(rows[left])
        out_right.append(two[right])
    left, right = np.concatenate(out_left), np.concatenate(out_right)
    if within:
        left, right = left[left < right], right[left < right]
    for n, least in _LEAST[1:]:
        keep = np.concatenate(
            [np.zeros(0, bool), *((signs[left[i : i + 65536], :n] == signs[right[i : i + 65536], :n]).sum(1) >= least for i in range(0, len(left), 65536))]
        )
        left, right = left[keep], right[keep]
    if not len(left):
        return left, right
    size = np.array([len(s) for s in shingles])
    both = _shared(shingles, left, right)
    similar = both / (size[left] + size[right] - both) >= SIMILARITY
    return left[similar], right[similar]


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n members the smallest member that it is linked to, directly or not."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, left, low[right])
        np.minimum.at(new, right, low[left])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _joined(cell: pa.Table) -> pa.Table:
    """Links inside one cell: whole small groups, or one pair of blocks of a large group."""
    cell = cell.sort_by("group")
    group = cell.column("group").to_pylist()
    sets = cell.column("set").to_pylist()
    copies, upper = cell.column("copies").to_numpy(), cell.column("upper").to_numpy().astype(bool)
    within = not cell.column("mixed")[0].as_py()
    signs = np.frombuffer(b"".join(cell.column("signature").to_pylist()), np.uint32).reshape(len(sets), -1)
    shingles = [np.frombuffer(s, _U) for s in cell.column("shingles").to_pylist()]
    edges = [0, *(i for i in range(1, len(group)) if group[i] != group[i - 1]), len(group)]
    texts, documents, to = np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64), np.arange(len(sets))
    for lo, hi in zip(edges[:-1], edges[1:]):
        every = np.arange(hi - lo)
        one, two = (every, every) if within else (every[~upper[lo:hi]], every[upper[lo:hi]])
        a, b = links(signs[lo:hi], shingles[lo:hi], one, two, within)
        for x, y in ((a, b), (b, a)):
            texts[lo:hi] += np.bincount(x, minlength=hi - lo)
            documents[lo:hi] += np.bincount(x, copies[lo:hi][y], minlength=hi - lo).astype(np.int64)
        to[lo:hi] = lo + _forest(hi - lo, a, b)
    return pa.table({"set": sets, "to": [sets[i] for i in to], "n_set_links": texts, "n_links": documents})


def _groups(marks: DataFrame) -> DataFrame:
    """``set, group, n``: sets that share a ``mark``, directly or through others, and the group's size.

    Sets that share none are left out.
    """
    hubs = marks.groupBy("mark").agg(F.min("set").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    hits = marks.join(hubs, "mark").where("set != hub").select(F.col("set").alias("src"), F.col("hub").alias("dst")).distinct()
    hits = materialized(hits)
    ends = hits.select(F.col("src").alias("node")).union(hits.select("dst")).distinct()
    groups = materialized(connected_components(ends, hits).select(F.col("node").alias("set"), F.col("component").alias("group")))
    return groups.join(groups.groupBy("group").agg(F.count(F.lit(1)).alias("n")), "group")


def _shingled(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set, shingles`` of the ``wanted`` sets, whose texts are found by ``text_hash`` and ``key``. Repeated rows give a set again."""
    row = F.struct("text_hash", F.xxhash64("key").alias("key_hash")).alias("row")
    wanted = wanted.select("set", row)
    if wanted.count() <= LOOKED_UP:
        wanted = F.broadcast(wanted)
    return texts.select(row, "text").join(wanted, "row").select("set", "text").mapInArrow(_with_shingles, "set binary, shingles binary")


def candidate_groups(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """``set, group, n`` of all sets that may be similar to another one, which is then in their group."""
    groups = materialized(_groups(sets.select("set", "one.signature").mapInArrow(_banded, "set binary, mark bigint")))
    large = groups.where(F.col("n") > BLOCK)
    if large.isEmpty():
        return groups
    shingled = _shingled(texts, materialized(large.join(sets, "set").select("set", "one.key", "one.text_hash")))
    found = shingled.select("shingles").mapInArrow(_tallied, "entry bigint, n bigint").groupBy("entry").agg(F.sum("n").alias("n")).toArrow()
    tally = np.zeros(1 << TALLY_BITS, np.int64)
    tally[found["entry"].to_numpy()] = found["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(tally)

    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            h, owner = rarest(part.column("shingles").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([part.column("set").take(pa.array(owner)), pa.array(h.view(np.int64))], ["set", "mark"])

    split = _groups(shingled.select("set", "shingles").mapInArrow(marked, "set binary, mark bigint"))
    return groups.where(F.col("n") <= BLOCK).unionByName(split)


def _classes(docs: DataFrame, key: str) -> DataFrame:
    """``key, text_hash, set, class, class_id, n_links, n_set_links`` of each document row; the
    last five are null for texts without words."""
    texts = docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("text_hash"), "text")
    kind = docs.schema[key].dataType.simpleString()
    sketches = materialized(texts.mapInArrow(_sketched, f"key {kind}, text_hash bigint, set binary, signature binary"))
    sets = materialized(
        sketches.where("set IS NOT NULL")
        .groupBy("set")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("low"), F.min(F.struct("text_hash", "key", "signature")).alias("one"))
    )
    members = materialized(
        candidate_groups(texts, sets).join(sets, "set").select("set", "group", "copies", "one.*", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    )
    bundles = members.count() // BLOCK + 1
    shingled = _shingled(texts, members).dropDuplicates(["set"])
    chosen = members.join(shingled, "set").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")))
    # Small groups share cells; a group of several blocks has a cell for each pair of blocks.
    cells = chosen.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {
            "cell": F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("string")).otherwise(
                F.concat_ws("-", F.hex("group"), F.least("block", "other"), F.greatest("block", "other"))
            ),
            "upper": F.col("block") > F.col("other"),
            "mixed": F.col("block") != F.col("other"),
        }
    )
    found = materialized(
        cells.select("cell", "set", "group", "copies", "signature", "shingles", "upper", "mixed")
        .groupBy("cell")
        .applyInArrow(_joined, "set binary, to binary, n_set_links bigint, n_links bigint")
    )
    counts = found.groupBy("set").agg(F.sum("n_set_links").alias("n_set_links"), F.sum("n_links").alias("n_links"))
    tied = found.where("set != to").select(F.col("set").alias("src"), F.col("to").alias("dst"))
    classes = connected_components(counts.select(F.col("set").alias("node")), tied)
    rated = (
        sets.select("set", "copies", "low")
        .join(classes.select(F.col("node").alias("set"), "component"), "set", "left")
        .join(counts, "set", "left")
        .select("set", "low", F.coalesce("component", "set").alias("class"), F.coalesce("n_set_links", F.lit(0)).alias("n_set_links"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    lows = rated.groupBy("class").agg(F.min("low").alias("class_id"))
    return sketches.select("key", "text_hash", "set").join(rated.join(lows, "class").drop("low"), "set", "left")


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document row: ``key``, ``class_id`` (the smallest key of its class),
    ``n_links`` (other documents at or above the threshold, copies counted) and
    ``n_set_links`` (the same, counting documents with equal shingle sets once)."""
    return _classes(docs, key).select(
        F.col("key").alias(key),
        F.when(F.col("set").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_links", "n_set_links")),
    )


def one_of_each_class(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One document of each class of near-duplicates, with its columns as they were.

    The one with the smallest key stays; among rows that share this key, the one whose text has
    the smallest hash. Rows without a key stay only in classes where no row has one.
    """
    classes = _classes(docs, key)
    best = classes.where("set IS NOT NULL").groupBy("class").agg(F.min(F.struct(F.col("key").isNull().alias("none"), "key", "text_hash")).alias("one"))
    chosen = best.select(F.col("one.key").alias("_key"), F.col("one.text_hash").alias("_hash"))
    hashed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(key).alias("key"), F.xxhash64("text").alias("text_hash"), "text")
    has_word = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    kept = hashed.where(has_word).join(chosen, (F.col("text_hash") == F.col("_hash")) & F.col("key").eqNullSafe(F.col("_key")))
    first = kept.drop("text", "_key", "_hash").dropDuplicates(["key", "text_hash"])
    return first.select("row.*").unionByName(hashed.where(~has_word).select("row.*"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
