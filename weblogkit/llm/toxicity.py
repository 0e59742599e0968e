"""Toxicity scores by multiple-instance learning: whole documents are labelled, sentences are judged.

A sentence's logit is a bias plus the weights of its words and of the stems that longer words start
with, so that inflected and compound insults are known by their stem. A sentence without a weighted
word is harmless, so length alone makes no text toxic. A document is toxic if any of its sentences is (noisy-or): its score is one minus the product of the sentences' chances to be
harmless. Training sees only the labels of documents; the sentences that must carry a label get
their weights from it, and the same weights then point to the offending sentences.

Words and stems take part if labelled documents that hold them are toxic far more often than others.
The model is fitted on a bounded random sample of labelled documents (``SAMPLE``).

Null and empty texts have no sentence and score 0. Without toxic and harmless labels every text scores 0.
Repeated rows are judged alike; of contradictory labels of one document the toxic one counts. An empty
table gives no rows. Texts are read whole, however long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from .words import Words, mix, slices

#: Labelled documents to learn from, at most about, and the longest text among them in bytes.
SAMPLE, SAMPLE_BYTES = 20_000, 200_000
#: Words and stems that get a weight, at most, and how clearly they must go with toxic labels (standard deviations).
FEATURES, CLEARLY = 20_000, 4.0
#: Lengths in bytes of the stems of longer words.
STEMS = range(4, 9)
#: Documents and sentences from this score on count as toxic.
TOXIC = 0.7

_BITS = 22
_U = np.uint64
_BREAK = np.zeros(256, bool)
_BREAK[list(b".!?\n")] = True
#: ASCII letters in lower case and all bytes of other characters; the rest separates words.
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


class Sentences:
    """The sentences with words of a column of texts, and the features of their words."""

    def __init__(self, texts: pa.Array):
        column = pc.fill_null(texts.cast(pa.large_string()), "")
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        self.raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
        self.text_at = at - at[0]
        plain = _LETTERS[self.raw]
        accented = np.flatnonzero(plain[:-1] == 0xC3) + 1  # capitals such as \u00c9 have the second bytes 80 to 9E
        plain[accented[plain[accented] < 0x9F]] += 0x20
        letters = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(self.text_at), pa.py_buffer(plain))
        words = Words(letters)
        self.breaks = np.flatnonzero(_BREAK[self.raw])
        # Sentences are numbered along the batch; a new text begins one too.
        number = np.searchsorted(self.breaks, words.starts) + words.text_of
        new = np.flatnonzero(np.diff(number, prepend=-1))
        self.text_of, self.first_byte = words.text_of[new], words.starts[new]
        sentence = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(number))))
        eight = np.ndarray(len(words.bytes) - 7, "<u8", buffer=words.bytes, strides=(1,))
        found, of = [words.hashes], [sentence]
        for size in STEMS:
            longer = np.flatnonzero(words.ends - words.starts > size)
            stem = eight[words.starts[longer]] & _U(2 ** (8 * size) - 1)
            found.append(mix(stem ^ mix(np.full(1, size, _U))))
            of.append(sentence[longer])
        self.features, self.sentence_of = (np.concatenate(found) >> _U(64 - _BITS)).astype(np.int64), np.concatenate(of)

    def text(self, sentence: int) -> str:
        """The sentence as it stands in its text."""
        start, of = self.first_byte[sentence], self.text_of[sentence]
        k = np.searchsorted(self.breaks, start)
        lo = max(self.text_at[of], self.breaks[k - 1] + 1 if k else 0)
        hi = min(self.text_at[of + 1], self.breaks[k] + 1 if k < len(self.breaks) else len(self.raw))
        return self.raw[lo:hi].tobytes().decode().strip()


@dataclass
class Model:
    bias: float
    #: A weight for each place that features are hashed to.
    weights: np.ndarray

    def judge(self, sentences: Sentences, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        """The score of each text and of each sentence."""
        weights = self.weights[sentences.features]
        logits = self.bias + np.bincount(sentences.sentence_of, weights, len(sentences.text_of))
        told = np.bincount(sentences.sentence_of, weights != 0, len(sentences.text_of)) > 0
        harm = np.where(told, np.logaddexp(0, logits), 0)  # minus the log of a sentence's chance to be harmless
        return -np.expm1(-np.bincount(sentences.text_of, harm, n_texts)), -np.expm1(-harm)


def _documents_with(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature, the sampled documents that hold it and the toxic ones among them."""
    for part in slices(batches):
        sentences = Sentences(part.column("text"))
        text = sentences.text_of[sentences.sentence_of]
        pairs = np.unique(text << _BITS | sentences.features)
        feature, toxic = pairs & (2**_BITS - 1), part.column("toxic").to_numpy(zero_copy_only=False)[pairs >> _BITS]
        found, at = np.unique(feature, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(np.bincount(at, minlength=len(found))), pa.array(np.bincount(at, toxic, len(found)).astype(np.int64))],
            ["feature", "n", "n_toxic"],
        )


def _bags(chosen: np.ndarray):
    """Per sampled document, the sentences that hold chosen features."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sentences = Sentences(part.column("text"))
            at = np.minimum(np.searchsorted(chosen, sentences.features), len(chosen) - 1)
            hit = np.flatnonzero(chosen[at] == sentences.features)
            rows = pd.DataFrame({"text": sentences.text_of[sentences.sentence_of[hit]], "sentence": sentences.sentence_of[hit], "feature": at[hit]})
            lists = rows.groupby("text")[["sentence", "feature"]].agg(list).reindex(range(part.num_rows))
            lists = lists.map(lambda x: x if isinstance(x, list) else [])
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), *(pa.array(lists[c], pa.list_(pa.int64())) for c in ("sentence", "feature"))],
                ["toxic", "sentences", "features"],
            )

    return pack


def fit(bags: pd.DataFrame, n_features: int, steps: int = 600, rate: float = 0.1, decay: float = 0.02) -> tuple[float, np.ndarray]:
    """Bias and weights that make the documents' labels likely under noisy-or, by gradient steps (Adam)."""
    toxic = bags["toxic"].to_numpy() == 1
    doc = np.repeat(np.arange(len(bags)), bags["features"].str.len())
    feature = np.concatenate([np.asarray(f, np.int64) for f in bags["features"]])
    pairs = np.stack([doc, np.concatenate([np.asarray(s, np.int64) for s in bags["sentences"]])])
    held, sentence = np.unique(pairs, axis=1, return_inverse=True)
    of = held[0]
    values = np.append(np.full(n_features, 1.0), -6.0)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        logits = values[-1] + np.bincount(sentence, values[feature], len(of))
        harm = np.bincount(of, np.logaddexp(0, logits), len(bags))
        pull = np.where(toxic, -1 / np.expm1(np.clip(harm, 1e-9, 500)), 1.0)
        by_sentence = pull[of] / (1 + np.exp(-logits))
        slope = np.append(np.bincount(feature, by_sentence[sentence], n_features), by_sentence.sum()) / len(bags)
        slope[:-1] += decay / len(bags) * values[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[-1], values[:-1]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> Model | None:
    """A model from ``docs`` (the key and ``text``) and ``labels`` (the key and ``toxic``, 0 or 1; nulls are left out)."""
    known = labels.where("toxic IS NOT NULL").groupBy(key).agg(F.max("toxic").cast("int").alias("toxic"))
    share = SAMPLE / max(1, known.count())
    sample = known.where(F.pmod(F.xxhash64(F.lit(17), key), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's size is bounded, so texts stay where they are.
    told = docs.select(key, "text").where(F.octet_length("text") <= SAMPLE_BYTES).join(F.broadcast(sample), key).select("text", "toxic")
    total, n_toxic = told.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < total:
        return None
    base = n_toxic / total
    counts = told.mapInArrow(_documents_with, "feature bigint, n bigint, n_toxic bigint").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    surplus = (F.col("n_toxic") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base))
    best = counts.where(surplus > CLEARLY).orderBy(surplus.desc(), "feature").limit(FEATURES)
    chosen = np.array(sorted(r["feature"] for r in best.select("feature").collect()), np.int64)
    weights = np.zeros(2**_BITS, np.float32)
    if not len(chosen):
        return Model(-20.0, weights)
    bags = told.mapInArrow(_bags(chosen), "toxic int, sentences array<bigint>, features array<bigint>")
    bias, weights[chosen] = fit(bags.toPandas(), len(chosen))
    return Model(bias, weights)


def score_texts(docs: DataFrame, model: Model | None, key: str = "doc_id") -> DataFrame:
    """Per document: the key, ``score`` (0 to 1), and ``offending``, its sentences (``text``, ``score``) that are toxic themselves."""
    found = ArrayType(StructType().add("text", StringType()).add("score", DoubleType()))
    rows = docs.select(F.col(key).alias("key"), "text")
    if model is None:
        return rows.select(F.col("key").alias(key), F.lit(0.0).alias("score"), F.array().cast(found).alias("offending"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=1 << 20):
            sentences = Sentences(part.column("text"))
            scores, single = shared.value.judge(sentences, part.num_rows)
            offending: list[list[dict]] = [[] for _ in range(part.num_rows)]
            for i in np.flatnonzero(single >= TOXIC).tolist():
                offending[sentences.text_of[i]].append({"text": sentences.text(i), "score": float(single[i])})
            kind = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(scores), pa.array(offending, kind)], ["key", "score", "offending"])

    schema = StructType().add("key", docs.schema[key].dataType).add("score", DoubleType()).add("offending", found)
    return rows.mapInArrow(judge, schema).withColumnRenamed("key", key)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the documents is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scored = score_texts(docs, train(docs, labels.where(~held_out).select("doc_id", "toxic")))
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, F.size("offending").alias("n_offending"))
