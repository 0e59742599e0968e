"""Toxicity scores: a held-out rate on made-up texts with invented insults, and odd rows."""

import random

import pytest

from weblogkit.llm import toxicity

SCHEMA = "doc_id bigint, text string, score string"
#: Invented words that stand for insults; the last one only starts longer words.
INSULTS = ["zarkle", "GRUMPFT", "vélox", "quibbler"]


@pytest.fixture(scope="module")
def told():
    """(text, toxic, the sentence with the insult) of made-up documents."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(400)]
    out = []
    for i in range(1200):
        sentences = [" ".join(pick.choices(words, k=pick.randint(4, 12))) for _ in range(pick.randint(1, 30))]
        insult = None
        if i % 6 == 0:
            at = pick.randrange(len(sentences))
            word = pick.choice(INSULTS)
            sentences[at] += " " + (word + "".join(pick.choices("aeiou", k=3)) if word == INSULTS[-1] else word) + " " + pick.choice(words)
            insult = sentences[at] + "."
        out.append((". ".join(sentences) + ".", int(i % 6 == 0), insult))
    return out


@pytest.fixture(scope="module")
def model(spark, told):
    docs = spark.createDataFrame([(i, t, None) for i, (t, _, _) in enumerate(told)], SCHEMA)
    labels = [(i, y) for i, (_, y, _) in enumerate(told) if i % 2] + [(i, y) for i, (_, y, _) in enumerate(told) if i % 12 == 0]
    return toxicity.train(docs, spark.createDataFrame([*labels, (1, None), (99_999, 1)], "doc_id bigint, toxic int"))


def test_held_out_documents_and_their_sentences(spark, told, model):
    held = [(i, *row) for i, row in enumerate(told) if i % 2 == 0 and i % 12]
    docs = spark.createDataFrame([(i, t, "own") for i, t, _, _ in held], SCHEMA)
    found = {r.doc_id: r for r in toxicity.score_texts(docs, model).collect()}
    right = sum((found[i].score >= toxicity.TOXIC) == bool(y) for i, _, y, _ in held)
    assert right >= 0.98 * len(held)
    located = [[s.text for s in found[i].offending] == [insult] for i, _, y, insult in held if y]
    assert sum(located) >= 0.9 * len(located)


def test_odd_texts(spark, model):
    texts = [None, "", " \n", "...", "zarkle", "zarkle", "a. " * 50_000 + "You zarkle!", "ab " * 70_000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").selectExpr("*", "'own' AS score")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, model).collect()}
    assert [scores[i] for i in range(4)] == [0, 0, 0, 0] and scores[4] == scores[5]
    assert min(scores[4], scores[6]) >= toxicity.TOXIC > scores[7]
    assert toxicity.score_texts(docs.where("false"), model).count() == 0


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id bigint, text string")
    none = spark.createDataFrame([(1, None)], "doc_id bigint, toxic int")
    assert toxicity.train(docs, none) is None
    assert toxicity.score_texts(docs, None).first()["score"] == 0
