"""Removal of passages that an earlier document already holds, found with suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with a
smaller id. To find equal strings without comparing everything, texts are cut by *minimizers*:
the smallest hash among the ``GRAM``-byte strings of a window depends on the window's bytes alone,
so equal windows have equal minimizers. Neighbouring windows with one minimizer form a piece,
which is at most ``2 * LENGTH - GRAM`` bytes long unless its text repeats itself.

1. Minimizers that occur in one document only are set aside. Tasks exchange packed numbers for this,
   and what may repeat passes a table that grows with the texts. A fuller table lets more through
   and never less.
2. The remaining pieces meet by minimizer, once. Where all pieces of a minimizer are equal, the
   smallest id among them settles the matter.
3. Other pieces may share a part. The suffix array of the different ones is built by induced
   sorting. Neighbouring suffixes that share ``LENGTH`` bytes are one string, whose smallest id
   shows where a piece repeats an earlier document.
4. The findings meet their documents, whose overlapping strings merge into spans.

Pieces are told apart by 38 bits of their minimizer and 56 of a hash of their own. Matches never
cross documents, and strings are judged on the input, not on what is left. Null and empty texts and
rows without an id lose nothing. Rows that share an id are the same document. An empty table gives
no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import Words, mix, slices

LENGTH = 50
GRAM = 16
#: The table of repeated minimizers has one entry for 8 to 16 bytes of text, and at least ``2**TABLE_BITS``.
TABLE_BITS = 26
#: Entries of the table that one task fills, as a power of two.
PART_BITS = 20
#: Bytes of text that are cut at once, about; array work takes some hundred bytes for each.
SLICE = 2 << 20
#: Bytes of pieces that are compared at once, about.
SHARD_BYTES = 4 << 20

_U = np.uint64
#: A hash for each byte value.
_BYTE = mix(np.arange(1, 257, dtype=_U))


def induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from the order of the leftmost-smaller ones (``seeds``).

    Buckets of a first character are filled a whole batch at a time: once for suffixes larger than
    their successor, from the left, and once for the smaller ones, from the right.
    """
    kinds = int(text.max()) + 1

    def deal(found: np.ndarray, queues: list, here: int) -> np.ndarray:
        of = text[found]
        order = np.argsort(of, kind="stable")
        found, of = found[order], of[order]
        edges = np.flatnonzero(np.diff(of, prepend=-1, append=-1))
        own = found[:0]
        for a, b in zip(edges[:-1], edges[1:]):
            if of[a] == here:
                own = found[a:b]
            else:
                queues[of[a]].append(found[a:b])
        return own

    def fill(start: list, extra: list, order: Iterable[int], kind: bool) -> list:
        queues, out = start, [None] * kinds
        for c in order:
            batch = np.concatenate([seeds[:0], *queues[c]])
            done = [batch]
            while len(batch):
                before = batch[batch > 0] - 1
                batch = deal(before[small[before] == kind], queues, c)
                done.append(batch)
            more = extra[c][extra[c] > 0] - 1
            deal(more[small[more] == kind], queues, c)
            out[c] = np.concatenate(done)
        return out

    order = np.argsort(text[seeds], kind="stable")
    by_first = np.split(seeds[order], np.searchsorted(text[seeds][order], np.arange(1, kinds)))
    large = fill([[] for _ in range(kinds)], by_first, range(kinds), False)
    last = [[] for _ in range(kinds)]
    last[0].append(np.array([len(text) - 1]))
    rest = fill(last, [x[::-1] for x in large], range(kinds - 1, -1, -1), True)
    return np.concatenate([part for c in range(kinds) for part in (large[c], rest[c][::-1])])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Sorted suffixes of an array that ends with its only 0."""
    n = len(text)
    turn = np.where(np.append(text[1:] != text[:-1], True), np.arange(n), n)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    small = np.append(text[:-1] < text[1:], True)[turn]
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    rough = induce(text, small, seeds)
    is_seed = np.zeros(n, bool)
    is_seed[seeds] = True
    ranked = rough[is_seed[rough]]
    # Equal substrings between seeds get one name; hashes of prefixes tell them apart.
    power = np.cumprod(np.append(_U(1), np.full(n, 0x9E3779B97F4A7C15, _U)))
    total = np.append(_U(0), np.cumsum(mix(text.astype(_U) + _U(1)) * power[:n]))
    end = np.append(seeds[1:], n - 1) + 1
    value = (total[end] - total[seeds]) * power[n - seeds]
    place = np.searchsorted(seeds, ranked)
    new = np.append(True, (value[place][1:] != value[place][:-1]) | ((end - seeds)[place][1:] != (end - seeds)[place][:-1]))
    rank = np.empty(len(seeds), np.int64)
    rank[place] = np.cumsum(new)
    step = 1
    while rank.max(initial=0) < len(rank):  # the shorter string of names, sorted by doubled prefixes
        key = rank * (len(rank) + 1) + np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
        rank = np.unique(key, return_inverse=True)[1] + 1
        step *= 2
    return induce(text, small, seeds[np.argsort(rank)])


def _minimizers(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The minimizer of each window of ``LENGTH`` bytes inside one text, and where the window starts."""
    n, width = len(raw) - 8 - LENGTH + 1, LENGTH - GRAM + 1
    if n <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    eight = np.ndarray(len(raw) - 7, "<u8", buffer=raw, strides=(1,)).copy()
    h = mix(eight[: n + width - 1] * _U(0x9E3779B97F4A7C15) ^ mix(eight[8 : n + width + 7].copy()))
    full = np.full(-(-len(h) // width) * width, 2**64 - 1, _U)
    full[: len(h)] = h
    rows = full.reshape(-1, width)
    left = np.minimum.accumulate(rows, 1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    low = np.minimum(right[:n], left[width - 1 : width - 1 + n])
    start = np.arange(n)
    inside = start + LENGTH <= np.repeat(at[1:], np.diff(at))[:n]
    return low[inside], start[inside]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, which make sums over bytes independent of their place."""
    base = 0x9E3779B97F4A7C15
    return np.cumprod(np.full(n, base, _U)), np.cumprod(np.full(n, pow(base, -1, 2**64), _U))


def _pieces(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, Words]:
    """Minimizer, hash, first byte, end and text of each piece."""
    words = Words(part.column("text"))
    low, start = _minimizers(words.bytes, words.text_at)
    new = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (start[1:] != start[:-1] + 1))) if len(low) else start
    a, b = start[new], start[np.append(new[1:], len(low)) - 1] + LENGTH if len(low) else start
    up, down = _powers(1 << len(words.bytes).bit_length())
    total = np.append(_U(0), np.cumsum(_BYTE[words.bytes] * up[: len(words.bytes)]))
    mark = mix((total[b] - total[a]) * down[a])
    return low[new], mark, a, b, np.searchsorted(words.text_at, a, "right") - 1, words


def _packed(parts: int):
    """Minimizers and halves of their pieces' hashes, as sorted numbers for each part of the table."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in slices(batches, limit=SLICE):
            low, mark, _, _, text, _ = _pieces(some)
            part, seen = low & _U(parts - 1), (low // _U(parts)) << _U(32) | mark >> _U(32)
            order = np.lexsort((seen, part))
            part, seen, doc = part[order], seen[order], some.column("doc").to_numpy()[text[order]]
            new = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (seen[1:] != seen[:-1]))[: len(seen)])
            # A piece goes along once, or twice if several documents hold it.
            several = np.minimum.reduceat(doc, new) != np.maximum.reduceat(doc, new) if len(new) else new > 0
            part, seen = np.repeat(part[new], 1 + several), np.repeat(seen[new], 1 + several)
            edges = np.searchsorted(part, np.arange(parts + 1, dtype=_U)).astype(np.int32) * 8
            packed = pa.Array.from_buffers(pa.binary(), parts, [None, pa.py_buffer(edges), pa.py_buffer(seen)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), packed], ["part", "seen"])

    return pack


def _table_part(rows: pa.Table) -> pa.Table:
    """One part of the table, two bits an entry: the minimizer repeats, and its pieces differ."""
    seen = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), _U) for x in rows.column("seen")]))
    entry = seen >> _U(32)
    again = np.flatnonzero(entry[1:] == entry[:-1])
    place = (entry & _U((1 << PART_BITS) - 1)).astype(np.int64)
    kind = np.zeros(1 << PART_BITS, np.uint8)
    kind[place[again]] = 1
    kind[place[again[seen[again] != seen[again + 1]]]] = 3
    bits = (kind.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return pa.table({"part": rows.column("part").slice(0, 1), "bits": pa.array([bits.tobytes()], pa.binary())})


def _by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, int]]:
    """Sorted pieces in tables of about ``SHARD_BYTES``, and how many rows of each were in an earlier one.

    A table holds all different pieces of its minimizers. Only the last minimizer's further copies may go on
    in the next table, which then begins with the different pieces again.
    """
    held, size, limit, old = [], 0, SHARD_BYTES, 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < limit:
            continue
        table = pa.Table.from_batches(held)
        key = table.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1] >> 25 << 25))
        if cut:
            yield table.slice(0, cut), old
            table, old = table.slice(cut), 0
        elif key[-1] >> 24 & 1:
            yield table, old
            table = table.filter(pa.array(key >> 24 & 1 == 0))
            old = len(table)
        held = table.combine_chunks().to_batches()
        size = sum(b.nbytes for b in held)
        limit = SHARD_BYTES + 2 * size
    if size:
        yield pa.Table.from_batches(held), old


def _repeats(pieces: list[bytes], least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that also start in a piece with a smaller ``least``: their piece, start and end."""
    size = np.array([len(p) for p in pieces])
    raw = np.frombuffer(b"\0".join(pieces) + b"\0" * 9, np.uint8)
    text = raw[: size.sum() + len(size)].astype(np.int64) + 2
    begin = np.cumsum(size + 1) - size - 1
    text[begin + size] = 1
    sa = suffix_array(np.append(text, 0))
    owner = np.repeat(np.arange(len(size)), size + 1)
    sa = sa[sa < len(owner)]
    sa = sa[sa + LENGTH <= (begin + size)[owner[sa]]]
    eight = np.ndarray(len(raw) - 7, "<u8", buffer=raw, strides=(1,))
    common = np.ones(len(sa) - 1, bool)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        common &= eight[sa[1:] + k] == eight[sa[:-1] + k]
    first = np.flatnonzero(np.append(True, ~common))
    own = least[owner[sa]]
    earlier = np.zeros(len(owner) + 2, bool)
    earlier[sa + 1] = np.repeat(np.minimum.reduceat(own, first), np.diff(np.append(first, len(sa)))) < own
    a = np.flatnonzero(earlier[1:-1] & ~earlier[:-2])
    b = np.flatnonzero(earlier[1:-1] & ~earlier[2:]) + LENGTH
    return owner[a], a - begin[owner[a]], b - begin[owner[a]]


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of each document that start in an earlier one."""
    for shard, old in _by_anchor(batches):
        key, rest, place, doc = (shard.column(c).to_numpy() for c in ("key", "rest", "place", "doc"))
        low, mark, n = key >> 25, (key & (1 << 24) - 1) << 32 | rest >> 32 & (1 << 32) - 1, rest & (1 << 32) - 1
        text_hash, at = place >> 32, place & (1 << 32) - 1
        order = np.lexsort((doc, mark, low))
        other = low[order][1:] != low[order][:-1]
        new = np.append(True, other | (mark[order][1:] != mark[order][:-1]))
        kind = np.empty(len(low), np.int64)
        kind[order] = np.cumsum(new) - 1
        first = order[new]
        least = doc[first]
        # Only minimizers whose pieces differ, and not within one document, need a closer look.
        edges = np.flatnonzero(np.append(True, low[first][1:] != low[first][:-1]))
        mixed = np.minimum.reduceat(least, edges) != np.maximum.reduceat(least, edges)
        mixed = np.flatnonzero(np.repeat(mixed, np.diff(np.append(edges, len(first)))))
        lead = np.flatnonzero(shard.column("piece").is_valid().to_numpy())
        holder = np.full(len(first), -1)
        holder[kind[lead]] = lead
        mixed = mixed[holder[mixed] >= 0]
        # A piece whose first document is an earlier one goes whole.
        whole = np.flatnonzero(doc > least[kind])
        rows, a, b = [whole], [at[whole]], [(at + n)[whole]]
        if len(mixed):
            which, start, end = _repeats(shard.column("piece").take(pa.array(holder[mixed])).to_pylist(), least[mixed])
            runs = np.searchsorted(mixed[which], np.arange(len(first) + 1))
            some = np.flatnonzero((doc == least[kind]) & (np.diff(runs)[kind] > 0))
            count = np.diff(runs)[kind[some]]
            run = np.arange(count.sum()) + np.repeat(runs[kind[some]] - np.cumsum(count) + count, count)
            some = np.repeat(some, count)
            rows, a, b = [whole, some], [*a, at[some] + start[run]], [*b, at[some] + end[run]]
        rows, a, b = (np.concatenate(x) for x in (rows, a, b))
        now = rows >= old
        rows, a, b = rows[now], a[now], b[now]
        columns = [pa.array(doc[rows]), pa.array(text_hash[rows], pa.int32()), pa.array(a << 32 | b)]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "text_hash", "span"])


def _cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        rows = []
        for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
            raw = (text or "").encode()
            merged: list[list[int]] = []
            for a, b in ((s >> 32, s & (1 << 32) - 1) for s in sorted(spans or ())):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            ends = [0, *(x for span in merged for x in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2]))
            rows.append((len(raw), len(raw) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([part.column("doc"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)


def remove_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` bytes of each document row."""
    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.hash("text").alias("text_hash"), "text")
    known = rows.where("doc IS NOT NULL AND text IS NOT NULL")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << max(TABLE_BITS, (size >> 4).bit_length()) - PART_BITS
    packed = known.select("doc", "text").mapInArrow(_packed(parts), "part int, seen binary")
    table = np.zeros((parts, 1 << PART_BITS - 2), np.uint8)
    for row in packed.groupBy("part").applyInArrow(_table_part, "part int, bits binary").collect():
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table.ravel())

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE):
            low, mark, a, b, text, words = _pieces(part)
            entry = (low & _U(parts - 1)) << _U(PART_BITS) | low // _U(parts) & _U((1 << PART_BITS) - 1)
            kind = shared.value[entry >> _U(2)] >> ((entry & _U(3)) * _U(2)).astype(np.uint8) & 3
            some = np.flatnonzero(kind)
            doc = part.column("doc").to_numpy()[text]
            low, mark = low & _U(2**38 - 1), mark >> _U(8)
            some = some[np.lexsort((doc[some], mark[some], low[some]))]
            low, mark, a, b, text, doc, mixed = low[some], mark[some], a[some], b[some], text[some], doc[some], kind[some] > 1
            # Of equal pieces in a slice, the one with the smallest document leads and may bring the bytes.
            copy = np.append(False, (low[1:] == low[:-1]) & (mark[1:] == mark[:-1]))[: len(some)]
            data, pieces = words.bytes.tobytes(), np.full(len(some), None, object)
            for i in np.flatnonzero(mixed & ~copy):
                pieces[i] = data[a[i] : b[i]]
            # Few and full columns: gaps between small numbers would take half of the shuffled bytes.
            key = low << _U(25) | copy.astype(_U) << _U(24) | mark >> _U(32)
            rest = mark << _U(32) | (b - a).astype(_U)
            place = part.column("text_hash").to_numpy().astype(np.int64)[text] << 32 | a - words.text_at[text]
            columns = [pa.array(x) for x in (key.view(np.int64), rest.view(np.int64), place, doc)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary())], ["key", "rest", "place", "doc", "piece"])

    pieces = known.mapInArrow(cut, "key bigint, rest bigint, place bigint, doc bigint, piece binary")
    found = pieces.repartition(F.shiftright("key", 25)).sortWithinPartitions("key").mapInArrow(_compared, "doc bigint, text_hash int, span bigint")
    spans = found.groupBy("doc", "text_hash").agg(F.collect_list("span").alias("spans"))
    cleaned = rows.join(spans, ["doc", "text_hash"], "left").select("doc", "text", "spans").mapInArrow(
        _cleaned, "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )
    return cleaned.withColumnRenamed("doc", key)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are gone."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
