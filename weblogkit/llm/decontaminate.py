"""Benchmark decontamination with spaced seeds.

A spaced seed is a fixed mask over consecutive words: words at its 0 places are ignored, so
two passages with a substituted word still share a seed hash. Benchmark items and documents
are hashed under the same masks; where hashes meet, the item is laid along the document at
that offset and the words around the hit are compared. A document is contaminated when, in
some window of ``WINDOW`` aligned words (the whole item if it is shorter), at least
``SIMILARITY`` of the words agree. The masks hit every such window with up to two
substitutions. Items too short for them have masks of their own length: the item is cut into
blocks, and each mask leaves out as many of them as the item may have substituted words, so one
mask always misses all substitutions.

The benchmark is read in blocks of bounded size, each broadcast to one pass over the
documents; ordinary benchmarks fit one block, and a larger one costs more passes, not more
memory. Documents are never shuffled for the search.

Words are compared without regard to case. Null and empty texts match nothing. Items of fewer than
``least_words`` words (``LEAST_WORDS`` unless asked otherwise) are not searched: such phrases are common
in texts that never saw the benchmark. When they are, all their words must agree. Repeated documents are judged alike, repeated items
are each reported, and an empty table on either side gives no matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .words import Words, slices

MASKS = ("11001011", "11010011")
#: Words from which on an item is searched with ``MASKS``.
MASKED_WORDS = 12
WINDOW = 13
SIMILARITY = 0.8
#: Shorter items are too common as phrases to show that a document holds them.
LEAST_WORDS = 5
#: UTF-8 bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20

_FILTER_BITS = 22


def _places(mask: str) -> list[int]:
    return [i for i, c in enumerate(mask) if c == "1"]


def _short_masks(n: int) -> list[list[int]]:
    """Places of masks for items of ``n`` words, of which one is intact whatever allowed words are substituted."""
    allowed = next(k for k in range(n) if n - k - 1 < SIMILARITY * n)
    if not allowed:
        return [list(range(n))]
    # Few blocks need few masks, but a seed of under four words would hit too often.
    blocks = next(b for b in range(allowed + 2, n + 1) if b == n or n - allowed * -(-n // b) >= 4)
    return [[i for i in range(n) if i * blocks // n not in out] for out in combinations(range(blocks), allowed)]


class _Seeds:
    """The benchmark items of one block: their words, and a sorted table of their seed hashes."""

    def __init__(self, ids: list[int], texts: list[str | None], least_words: int = LEAST_WORDS):
        words = Words(pc.utf8_lower(pa.array(texts, pa.string())))
        self.ids = ids
        self.items = [words.hashes[a:b] for a, b in zip(words.word_at[:-1], words.word_at[1:])]
        short = {n for n in words.counts.tolist() if max(1, least_words) <= n < MASKED_WORDS}
        self.patterns = [(_places(m), None) for m in MASKS] + [(m, n) for n in sorted(short) for m in _short_masks(n)]
        self.tables = []
        for places, only in self.patterns:
            h, first = words.picked(places)
            item = words.text_of[first] if len(first) else first
            at = first - words.word_at[item]
            fits = (words.counts[item] == only) & (at == 0) if only else words.counts[item] >= MASKED_WORDS
            h, item, at = h[fits], item[fits], at[fits]
            order = np.argsort(h, kind="stable")
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[h >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables.append((h[order], item[order], at[order], known))

    def offsets(self, words: Words) -> set[tuple[int, int, int]]:
        """(text, item, document word on which the item's first word lies) for all seed hits."""
        found: set[tuple[int, int, int]] = set()
        for (places, _), (table, item, at, known) in zip(self.patterns, self.tables):
            h, first = words.picked(places)
            some = np.flatnonzero(known[h >> np.uint64(64 - _FILTER_BITS)])
            lo, hi = np.searchsorted(table, h[some], "left"), np.searchsorted(table, h[some], "right")
            many = hi - lo
            hit = np.repeat(first[some], many)
            row = np.repeat(lo - np.cumsum(many) + many, many) + np.arange(many.sum())
            found.update(zip(words.text_of[hit].tolist(), item[row].tolist(), (hit - at[row]).tolist()))
        return found

    def found_in(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """(text, item) to the most words that agree at one offset, for all contaminations."""
        words = Words(pc.utf8_lower(texts))
        best: dict[tuple[int, int], int] = {}
        for text, item, offset in self.offsets(words):
            if n := self.overlap(words, text, item, offset):
                best[text, item] = max(n, best.get((text, item), 0))
        return best

    def overlap(self, words: Words, text: int, item: int, offset: int) -> int:
        """Words of the item that agree at this offset, or 0 if no window of them is similar enough."""
        wanted = self.items[item]
        lo = max(offset, int(words.word_at[text]))
        hi = min(offset + len(wanted), int(words.word_at[text + 1]))
        agree = words.hashes[lo:hi] == wanted[lo - offset : hi - offset]
        size = min(WINDOW, len(wanted))
        if len(agree) < size:
            return 0
        sums = np.concatenate([[0], np.cumsum(agree)])
        return int(sums[-1]) if (sums[size:] - sums[:-size]).max() >= SIMILARITY * size else 0


def _blocks(benchmark: DataFrame, block_bytes: int, least_words: int) -> Iterator[_Seeds]:
    items = benchmark.select(F.col("item_id").cast("bigint").alias("id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(total // block_bytes) + 1
    part = F.pmod(F.xxhash64("id", "text"), F.lit(n))
    for k in range(n):
        rows = (items if n == 1 else items.where(part == k)).collect()  # about block_bytes at most
        if rows:
            yield _Seeds([r.id for r in rows], [r.text for r in rows], least_words)


def matches(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", block_bytes: int = BLOCK_BYTES, least_words: int = LEAST_WORDS
) -> DataFrame:
    """One row per document row and benchmark item found in it: ``key``, ``item_id``,
    ``item_words`` and ``matched_words``, the most words that agree at one offset."""
    schema = StructType(
        [StructField(key, docs.schema[key].dataType), *(StructField(c, LongType()) for c in ("item_id", "item_words", "matched_words"))]
    )
    found = docs.sparkSession.createDataFrame([], schema)
    for seeds in _blocks(benchmark, block_bytes, least_words):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for part in slices(batches):
                best = block.found_in(part.column("text"))
                rows = sorted(best)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(key).take(pa.array([t for t, _ in rows], pa.int64())),
                        pa.array([block.ids[i] for _, i in rows], pa.int64()),
                        pa.array([len(block.items[i]) for _, i in rows], pa.int64()),
                        pa.array([best[r] for r in rows], pa.int64()),
                    ],
                    [key, "item_id", "item_words", "matched_words"],
                )

        found = found.unionByName(docs.select(key, "text").mapInArrow(search, schema))
    return found


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES, least_words: int = LEAST_WORDS
) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns as they were."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    for seeds in _blocks(benchmark, block_bytes, least_words):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)

        def clean(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                keep = np.ones(part.num_rows, bool)
                keep[[text for text, _ in shared.value.found_in(part.column("text"))]] = False
                yield part.filter(pa.array(keep))

        rows = rows.mapInArrow(clean, rows.schema)
    return rows.select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found in each."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
