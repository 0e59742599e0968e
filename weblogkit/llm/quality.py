"""Quality rules: every rule is evaluated once and kept as a bit, policies are applied afterwards.

``ledger`` reads each whole text once and stores its measurements and ``failed_rules``, one
bit per rule. A policy is a named, versioned set of rules, so a
stricter or looser filter, or the effect of leaving a rule out, is computed from the bits
alone and never reads the texts again.

Rows are judged one by one: repeated rows get equal verdicts, an empty or null text has
zeros everywhere and fails ``few_words``, an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .words import Words, slices

#: Characters that prose rarely uses.
SYMBOLS = "#*$%&|<>"
#: Words of a window whose repetition inside a text counts.
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals")

#: What a text must have at least to count as prose; part of every policy.
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

#: Rule name to failure condition. A rule keeps its place, hence its bit, for good: new rules go last.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "capitals": "100 * n_capitals > 30 * n_letters",
    "repeated_lines": "10 * n_dup_lines > n_words",
    "long_words": "word_chars > 20 * n_words",
}

#: Policy versions: the rules that reject a text.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS.encode())] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_LETTER = _CAPITAL.copy()
_LETTER[ord("a") : ord("z") + 1] = True
_BLANK = " \t\n\v\f\r"


def _per_text(flags: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[text_at[1:]] - total[text_at[:-1]]


def _repeated_words(words: Words, size: int) -> np.ndarray:
    """Per text, the words that lie in a window found at least twice in that text."""
    h, first = words.windows(size)
    covered = np.zeros(len(words.starts) + 1, np.int64)
    if len(h):
        text = words.text_of[first]
        order = np.lexsort((h, text))
        same = (h[order][1:] == h[order][:-1]) & (text[order][1:] == text[order][:-1])
        again = np.zeros(len(h), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        np.add.at(covered, first[again], 1)
        np.add.at(covered, first[again] + size, -1)
    return _per_text(np.cumsum(covered)[:-1] > 0, words.word_at)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(_BLANK)]
    return len(lines) - len(set(lines))


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        texts = part.column("text")
        words = Words(texts)
        raw, at = words.bytes[:-8], words.text_at
        found = {
            "n_words": words.counts,
            "word_chars": _per_text(words.inside & ((raw & 0xC0) != 0x80), at),
            "n_symbols": _per_text(_SYMBOL[raw], at),
            "n_dup_lines": np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64),
            "n_repeat_words": _repeated_words(words, WINDOW),
            "n_letters": _per_text(_LETTER[raw], at),
            "n_capitals": _per_text(_CAPITAL[raw], at),
        }
        columns = [part.column("row"), *(pa.array(found[m], pa.int64()) for m in MEASURES)]
        yield pa.RecordBatch.from_arrays(columns, ["row", *MEASURES])


def _rated(docs: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``row`` (the given columns as a struct), the measurements and ``failed_rules``."""
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), "text")
    schema = StructType([packed.schema["row"], *(StructField(m, LongType()) for m in MEASURES)])
    bits = " | ".join(f"IF({rule}, {1 << i}L, 0L)" for i, rule in enumerate(RULES.values()))
    return packed.mapInArrow(_measured, schema).withColumn("failed_rules", F.expr(bits))


def ledger(docs: DataFrame, *keys: str) -> DataFrame:
    """The ``keys`` columns of each document, the measurements of its whole ``text``, and
    ``failed_rules``: bit i is set where the i-th of ``RULES`` fails."""
    return _rated(docs, keys).select("row.*", *MEASURES, "failed_rules")


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.expr(f"failed_rules & {policy_mask(policy)}L = 0")


def ablation(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """Per ``rule`` of a policy: ``n_failed`` documents, and ``n_only`` that no other rule of it rejects.

    Reads a ledger's bits only, counted per distinct pattern: at most 2 to the number of rules.
    """
    patterns = rows.groupBy(F.expr(f"failed_rules & {policy_mask(policy)}L").alias("bits")).count()
    names = list(RULES)
    listed = ", ".join(f"struct('{rule}' AS rule, {1 << names.index(rule)}L AS bit)" for rule in POLICIES[policy])
    return (
        patterns.selectExpr("bits", "count", f"inline(array({listed}))")
        .groupBy("rule")
        .agg(
            F.expr("sum(IF(bits & bit != 0, count, 0L))").alias("n_failed"),
            F.expr("sum(IF(bits = bit, count, 0L))").alias("n_only"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass a policy, with all their columns as they were."""
    return _rated(docs, docs.columns).where(passes(policy)).select("row.*")


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the current policy."""
    rows = ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"), "doc_id")
    return rows.withColumns({"base_failed": F.expr(BASE_FAILED), "kept": passes("v1")})
