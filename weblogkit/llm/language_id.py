"""Language identification with one interpolated Kneser-Ney character model per language.

Texts are read as lower-case letters with one space for anything between them. Character
trigrams of a bounded sample of labelled documents are counted on the cluster; the models made
from them fit in one sorted array of trigram hashes with a column of log-probabilities for each
language, so a text is scored by a single search per character. A trigram that no language has
seen falls back to its last two characters, then to its last one, with Kneser-Ney's own weights.

The language with the lowest cross-entropy per character wins. ``score`` is its probability among
the learned languages, with the evidence of a text counted as at most ``EVIDENCE`` characters.
``accepted`` is false where the cross-entropy is higher than for nearly all labelled texts of that
language that the model was not trained on, which a filter may treat as "none of the learned languages".

A text without letters (null and empty ones too) is ``und`` with score 0. Without any labelled
text everything is ``und``. Repeated rows are judged alike; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from .words import mix, slices

#: Labelled documents to learn from, for each language, about.
SAMPLE = 1500
#: Part of them that is kept out of the models and only sets what is accepted.
CALIBRATION = 0.25
DISCOUNT = 0.75
EVIDENCE = 40
#: Share of labelled texts whose cross-entropy is accepted.
ACCEPTED = 0.995
UNKNOWN = "und"

_BITS = 21


@lru_cache(maxsize=1)
def _folds() -> np.ndarray:
    """Each code point as its lower-case letter, or as a space if it is no letter."""
    points = (chr(i) for i in range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in points], np.uint32)


def _letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of all texts, and where each text's begin; every text starts with two spaces."""
    raw = [np.frombuffer(("  " + (t or "") + " ").encode("utf-32-le"), np.uint32) for t in texts]
    at = np.cumsum([0, *(len(r) for r in raw)])
    codes = _folds()[np.concatenate(raw)] if raw else np.zeros(0, np.uint32)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    keep[at[:-1]] = keep[at[:-1] + 1] = keep[at[:-1] + 2] = True  # so that every text has a trigram
    kept = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep].astype(np.uint64), kept[at]


def _trigrams(codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trigram that ends at each character but a text's first two, and its text."""
    b = np.uint64(_BITS)
    grams = ((codes[:-2] << b | codes[1:-1]) << b) | codes[2:]
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[2:]
    inside = np.ones(len(grams), bool)
    edges = at[1:-1]
    inside[edges - 2] = inside[edges - 1] = False
    return grams[inside], text[inside]


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        lang = part.column("lang").to_pandas()
        for one, rows in lang.groupby(lang).groups.items():
            texts = part.column("text").take(pa.array(rows)).to_pylist()
            grams, n = np.unique(_trigrams(*_letters(texts))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([one] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])


class Models:
    """Log-probabilities of all languages, in arrays sorted by n-gram hash."""

    def __init__(self, counts: pd.DataFrame):
        counts = counts.sort_values(["lang", "gram"])
        self.langs = sorted(counts["lang"].unique())
        grams = counts["gram"].to_numpy().astype(np.uint64)
        low = np.uint64(2**_BITS - 1)
        three, two, one = np.unique(grams), np.unique(grams & np.uint64(2 ** (2 * _BITS) - 1)), np.unique(grams & low)
        pairs = np.unique(np.concatenate([two, three >> np.uint64(_BITS)]))
        k = len(self.langs)
        p1, p2 = np.zeros((len(one) + 1, k)), np.zeros((len(two), k))
        w2, w3, p3 = np.ones((len(one) + 1, k)), np.ones((len(pairs), k)), np.zeros((len(three), k))
        for j, lang in enumerate(self.langs):
            mine = counts["lang"].to_numpy() == lang
            g, n = grams[mine], counts["n"].to_numpy()[mine].astype(float)
            # Lower orders count different left neighbours, not occurrences.
            g2, n2 = np.unique(g & np.uint64(2 ** (2 * _BITS) - 1), return_counts=True)
            g1, n1 = np.unique(g2 & low, return_counts=True)
            p1[:, j] = DISCOUNT * len(g1) / n1.sum() / (len(one) + 1)
            p1[np.searchsorted(one, g1), j] += (n1 - DISCOUNT) / n1.sum()
            context = np.searchsorted(one, g2 >> np.uint64(_BITS))
            total, kinds = np.bincount(context, n2, len(one) + 1), np.bincount(context, minlength=len(one) + 1)
            w2[:, j] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            p2[:, j] = w2[np.searchsorted(one, two >> np.uint64(_BITS)), j] * p1[np.searchsorted(one, two & low), j]
            p2[np.searchsorted(two, g2), j] += (n2 - DISCOUNT) / total[context]
            context = np.searchsorted(pairs, g >> np.uint64(_BITS))
            total, kinds = np.bincount(context, n, len(pairs)), np.bincount(context, minlength=len(pairs))
            w3[:, j] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            last = np.searchsorted(two, three & np.uint64(2 ** (2 * _BITS) - 1))
            p3[:, j] = w3[np.searchsorted(pairs, three >> np.uint64(_BITS)), j] * p2[last, j]
            p3[np.searchsorted(three, g), j] += (n - DISCOUNT) / total[context]
        self.one, self.p1, self.w2 = one, np.log(p1), np.log(w2)
        self.two, self.p2 = self._sorted(two, p2)
        self.pairs, self.w3 = self._sorted(pairs, w3)
        self.three, self.p3 = self._sorted(three, p3)
        self.limits = np.full(k, np.inf)

    @staticmethod
    def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix(keys.copy())
        order = np.argsort(hashes)
        return hashes[order], np.log(values[order]).astype(np.float32)

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Per trigram and language, the log-probability of its last character."""
        at, seen = self._find(self.three, mix(grams.copy()))
        out = self.p3[at]
        rest = np.flatnonzero(~seen)
        if len(rest):
            g, low = grams[rest], np.uint64(2**_BITS - 1)
            at, seen = self._find(self.pairs, mix(g >> np.uint64(_BITS)))
            back = np.where(seen[:, None], self.w3[at], 0)
            at, seen = self._find(self.two, mix(g & np.uint64(2 ** (2 * _BITS) - 1)))
            at1, seen1 = self._find(self.one, g & low)
            at2, seen2 = self._find(self.one, g >> np.uint64(_BITS) & low)
            single = self.p1[np.where(seen1, at1, len(self.one))] + self.w2[np.where(seen2, at2, len(self.one))]
            out[rest] = back + np.where(seen[:, None], self.p2[at], single)
        return out

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: the best language (-1 without letters), its cross-entropy and its score."""
        codes, at = _letters(texts)
        grams, text = _trigrams(codes, at)
        logs = self.log_probabilities(grams)
        starts = np.searchsorted(text, np.arange(len(texts)))
        n = np.bincount(text, minlength=len(texts))
        mean = np.add.reduceat(logs, starts, 0, np.float64) / n[:, None]
        letters = np.add.reduceat(codes != 32, at[:-1], dtype=np.int64)
        best = mean.argmax(1)
        top = mean[np.arange(len(texts)), best]
        score = 1 / np.exp((mean - top[:, None]) * np.minimum(n, EVIDENCE)[:, None]).sum(1)
        return np.where(letters > 0, best, -1), -top, np.where(letters > 0, score, 0.0)


def train(labelled: DataFrame, key: str = "doc_id") -> Models | None:
    """Models for the languages of ``labelled`` (``key, text, lang``; rows without a label are left out)."""
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").count().collect()  # one row for each language
    if not sizes:
        return None
    part = F.pmod(F.xxhash64(F.lit(11), key), F.lit(1_000_000)) / 1e6
    share: Column = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col("lang") == row["lang"], F.lit(SAMPLE / row["count"])).otherwise(share)
    sample, tuning = known.where(part < share * (1 - CALIBRATION)), known.where((part >= share * (1 - CALIBRATION)) & (part < share))
    counts = sample.select("text", "lang").mapInArrow(_counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()  # trigrams of the bounded sample
    if counts.empty:
        return None
    models = Models(counts)
    entropy = _judged(tuning.select(F.col("lang").alias("key"), "text"), models, StringType())
    limits = entropy.where("key = lang_pred").groupBy("key").agg(F.percentile_approx("entropy", ACCEPTED, 10_000).alias("most")).collect()
    for row in limits:
        models.limits[models.langs.index(row["key"])] = row["most"]
    return models


def _judged(rows: DataFrame, models: Models, key_type) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.langs, UNKNOWN], object)  # -1 is the last
        for part in slices(batches, limit=1 << 20):
            best, entropy, score = shared.value.judge(part.column("text").to_pylist())
            accepted = (best >= 0) & (entropy <= shared.value.limits[best])
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(names[best], pa.string()), pa.array(score), pa.array(entropy), pa.array(accepted)],
                ["key", "lang_pred", "score", "entropy", "accepted"],
            )

    schema = StructType(
        [StructField("key", key_type), StructField("lang_pred", StringType()), StructField("score", DoubleType()),
         StructField("entropy", DoubleType()), StructField("accepted", BooleanType())]
    )
    return rows.select("key", "text").mapInArrow(judge, schema)


def identify(docs: DataFrame, models: Models | None, key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred``, ``score``, ``entropy`` and ``accepted`` of each document, from its text alone."""
    rows = docs.select(F.col(key).alias("key"), "text")
    if models is None:
        none = F.lit(None).cast("double")
        return rows.select(F.col("key").alias(key), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), none.alias("entropy"), F.lit(False).alias("accepted"))
    return _judged(rows, models, docs.schema[key].dataType).withColumnRenamed("key", key)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    models = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy", "accepted")
