"""Fill-in-the-middle training texts: cut a text in three and move its middle to the end.

Cuts fall between units, a word with the white space before it, or white space that ends a text. To
count and find units, texts are read eight bytes at a time as 64-bit numbers: arithmetic on a whole
number marks each byte that ends a unit, a bit count gives the ends in it, a search in the running sum
of these counts finds the number with the wanted end, and one multiplication finds the byte in it.

Where a text is cut, and whether, depends on the seed and the document's key alone, so a rerun gives
the same texts. Texts that are empty or hold a mark stay plain; a null text counts as empty. A null
key counts as an empty one, and rows with equal keys draw alike. Texts are never shortened, however long.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from .words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of texts to cut, and percentage of those with the suffix first.
CUT, SUFFIX_FIRST = 50, 80

_U = np.uint64
_ONES = _U(0x0101010101010101)
_HIGH = _ONES * _U(0x80)
_LOW = ~_HIGH


def _space_bytes(eight: np.ndarray) -> np.ndarray:
    """The high bit of each byte that is a space or one of the characters 9 to 13."""
    low = eight & _LOW
    # Adding 128 - n to seven bits carries into the eighth for values from n on, and never further.
    controls = (low + _ONES * _U(128 - 9)) & ~(low + _ONES * _U(128 - 14))
    blank = ~((low ^ _ONES * _U(0x20)) + _LOW)
    return (controls | blank) & ~eight & _HIGH


class Units:
    """The units of a column of texts."""

    def __init__(self, texts: pa.Array):
        column = pc.fill_null(texts.cast(pa.large_binary()), b"")
        self.texts = column.to_pylist()
        size = np.array([len(t) for t in self.texts], np.int64)
        #: Texts start at a new number and end with a space at least.
        self.first = np.concatenate([[0], np.cumsum(size // 8 + 1)])
        padded = np.full(8 * self.first[-1], 0x20, np.uint8)
        for text, at in zip(self.texts, (8 * self.first).tolist()):
            padded[at : at + len(text)] = np.frombuffer(text, np.uint8)
        spaces = _space_bytes(padded.view("<u8"))
        following = np.append(spaces[1:], _U(0))
        self.ends = ~spaces & _HIGH & (spaces >> _U(8) | following << _U(56))
        full = np.flatnonzero(size)
        last = size[full] - 1
        self.ends[self.first[full] + last // 8] |= _U(0x80) << (last % 8 * 8).astype(_U)
        self.upto = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])
        self.counts = self.upto[self.first[1:]] - self.upto[self.first[:-1]]

    def byte_after(self, units: np.ndarray) -> np.ndarray:
        """Per text, the number of bytes that its first ``units`` units take."""
        wanted = self.upto[self.first[:-1]] + units
        at = np.maximum(np.searchsorted(self.upto, wanted) - 1, 0)
        rank = (wanted - self.upto[at]).astype(_U)
        running = (self.ends[at] >> _U(7)) * _ONES  # each byte: the ends up to it
        reached = (running | _HIGH) - rank * _ONES
        place = np.bitwise_count(~reached & _HIGH)
        return np.where(units > 0, 8 * (at - self.first[:-1]) + place + 1, 0)


def _draws(seed: int, key: object) -> list[int]:
    text = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(text[i : i + 8], 16) for i in range(0, 32, 8)]


def _cut_texts(batches: Iterable[pa.RecordBatch], seed: int, cut: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for part in slices(batches):
        units = Units(part.column("text"))
        draws = np.array([_draws(seed, key) for key in part.column("key").to_pylist()], np.int64)
        two = np.sort(draws[:, :2] % (units.counts[:, None] + 1), axis=1)
        starts, stops = units.byte_after(two[:, 0]).tolist(), units.byte_after(two[:, 1]).tolist()
        forms, sizes, out = [], [], []
        for text, a, b, form, order in zip(units.texts, starts, stops, draws[:, 2] % 100, draws[:, 3] % 100):
            if form >= cut or not text or p in text or s in text or m in text:
                forms.append("plain"), sizes.append((None, None)), out.append(text)
                continue
            before, middle, after = text[:a], text[a:b], text[b:]
            sizes.append((len(before.decode()), len(middle.decode())))
            first = order < suffix_first
            forms.append("spm" if first else "psm")
            out.append(b"".join((s, after, p, before, m, middle) if first else (p, before, s, after, m, middle)))
        yield pa.RecordBatch.from_arrays(
            [
                part.column("key"), pa.array(units.counts, pa.int64()), pa.array(forms, pa.string()),
                pa.array([x for x, _ in sizes], pa.int64()), pa.array([x for _, x in sizes], pa.int64()), pa.array(out, pa.binary()).cast(pa.string()),
            ],
            ["key", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def fill_in_middle(docs: DataFrame, seed: int = 42, key: str = "doc_id", cut: int = CUT, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Per document: the key, ``n`` units, ``form`` (``plain``, ``psm`` or ``spm``), the characters of the
    prefix and of the middle (null if plain) and ``output``, the text to train on."""
    schema = StructType().add("key", docs.schema[key].dataType).add("n", LongType()).add("form", StringType())
    schema = schema.add("prefix_chars", LongType()).add("middle_chars", LongType()).add("output", StringType())
    rows = docs.select(F.col(key).alias("key"), "text")
    return rows.mapInArrow(lambda batches: _cut_texts(batches, seed, cut, suffix_first), schema).withColumnRenamed("key", key)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""

    def joined(first: str, second: str) -> tuple[Column, Column]:
        head = F.substring_index(output, MIDDLE, 1)
        return F.substring_index(F.substring_index(head, second, 1), first, -1), F.substring_index(head, second, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    before, after = joined(PREFIX, SUFFIX)
    late, early = joined(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(before, middle, after)).when(form == "spm", F.concat(early, middle, late)).otherwise(output)


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cut, with digests of the training text and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
