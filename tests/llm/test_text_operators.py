"""The text operators against brute force, on small made-up texts with odd rows among them."""

import hashlib
import itertools
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weblogkit.llm import (
    chat, decontaminate, language_id, mixing, near_duplicates, quality, repeated_passages, sharding, token_blocks,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, shard string"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose: near copies, exact copies, shared passages, a repeated row, null, empty and blank texts."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(300)]
    prose = [" ".join(pick.choices(words, k=pick.randint(25, 120))) for _ in range(25)]
    near = [p.replace(p.split()[12], "changed", 1) for p in prose[:8]]
    shared = [prose[9][:150] + " " + p for p in prose[10:14]]
    return [*prose, *near, *prose[:3], *shared, None, "", " \n", "one", "one", "É", "x" * 70_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "ab"[i % 2], [None, "s1", "s2", "s3"][i % 4], "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_rules(docs, texts, empty):
    for r in quality.ledger(docs, "doc_id").collect():
        words = (texts[r.doc_id] or "").split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 40
    assert {r["rule"]: r.n_failed for r in quality.ablation(quality.ledger(docs, "doc_id")).collect()}["few_words"] == 7
    assert quality.keep_good(empty).count() == 0


def similar_texts(texts):
    """For each text, the places of the texts at or above the threshold and the least place of its class."""

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    linked = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    least = list(range(len(texts)))
    while (new := [min([least[i], *(least[j] for j in near)]) for i, near in enumerate(linked)]) != least:
        least = new
    return linked, least


def test_near_duplicates(docs, texts, empty):
    linked, least = similar_texts(texts)
    for r in near_duplicates.near_duplicate_classes(docs).collect():
        assert (r.n_links, r.class_id) == (len(linked[r.doc_id]), least[r.doc_id])
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_one_of_each_class_stays(docs, texts):
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(similar_texts(texts)[1]))


def test_repeated_and_missing_keys_are_documents_of_their_own(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (1, "another text"), (None, None)], "doc_id bigint, text string")
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((r.n_links, r.class_id is None) for r in rows) == [(0, False), (0, True), (2, False), (2, False), (2, False)]
    assert sorted((r.doc_id or 0, r.text or "") for r in near_duplicates.one_of_each_class(docs).collect()) == [(0, ""), (1, "another text"), (1, text)]


def test_texts_of_one_template_are_not_compared(spark, monkeypatch):
    """Made-up texts that share half their words form one candidate group, of which only near copies stay."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    head = " ".join(f"form{i}" for i in range(60))
    texts = [f"{head} " + " ".join(f"own{n}x{i}" for i in range(40)) for n in range(120)]
    texts += [t.replace("own", "new", 2) for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    compared = []
    found = near_duplicates.candidate_groups
    monkeypatch.setattr(near_duplicates, "candidate_groups", lambda *given: compared.append(found(*given)) or compared[0])
    linked, least = similar_texts(texts)
    for r in near_duplicates.near_duplicate_classes(docs).collect():
        assert (r.n_links, r.class_id) == (len(linked[r.doc_id]), least[r.doc_id])
    assert compared[0].agg(F.max("n"), F.count("*")).first() == (2, 40)


def test_decontamination_finds_substituted_passages(spark, docs, texts, empty):
    passage = texts[4].upper().split()[3:23]
    passage[6] = "other"
    items = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "a b"), (4, "not in any of the texts at all")], "item_id bigint, text string")
    hits = {(r.doc_id, r.item_id) for r in decontaminate.matches(docs, items).collect()}
    assert (4, 1) in hits and hits <= {(4, 1), (29, 1)}
    assert {(r.doc_id, r.item_id) for r in decontaminate.matches(docs, items, block_bytes=40).collect()} == hits
    assert decontaminate.decontaminate(docs, items).count() == docs.count() - len(hits)
    assert decontaminate.matches(empty, items).count() == decontaminate.matches(docs, items.limit(0)).count() == 0


def test_decontamination_finds_short_items_on_request(docs, spark):
    items = spark.createDataFrame([(1, "one"), (2, "Other One two"), (3, "")], "item_id bigint, text string")
    texts = spark.createDataFrame([(1, "so other one two it is"), (2, "other one too")], "doc_id bigint, text string")
    assert decontaminate.matches(texts, items).count() == 0
    assert [(r.doc_id, r.item_id) for r in decontaminate.matches(texts, items, least_words=3).collect()] == [(1, 2)]
    assert decontaminate.decontaminate(texts, items, least_words=1).count() == 0


@pytest.mark.parametrize("n", range(5, 15))
def test_decontamination_finds_every_allowed_substitution(n):
    item = [f"w{i}" for i in range(n)]
    # Made-up documents: the item with every choice of up to three words replaced, between other words.
    changes = [c for k in range(4) for c in itertools.combinations(range(n), k)]
    texts = [" ".join(["before", *("other" if i in c else w for i, w in enumerate(item)), "after"]) for c in changes]
    found = {text for text, _ in decontaminate._Seeds([1], [" ".join(item)]).found_in(pa.array(texts))}
    size = min(n, decontaminate.WINDOW)
    fewest = [min(sum(lo <= i < lo + size for i in c) for lo in range(n - size + 1)) for c in changes]
    assert found == {i for i, k in enumerate(fewest) if size - k >= decontaminate.SIMILARITY * size}


def test_repeated_passages(docs, texts, empty):
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        windows = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = {b for k, w in enumerate(windows) if w in seen for b in range(k, k + 50)}
        seen.update(windows)
        assert got[i].kept_sha256 == hashlib.sha256(bytes(b for k, b in enumerate(raw) if k not in gone)).hexdigest()
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_finding_repeats_exchanges_less_than_the_texts(spark, monkeypatch):
    """Minimizers of made-up texts travel as eight bytes each; pieces of a common line are compared in several tables."""
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 4000)
    pick = random.Random(3)
    own = ["".join(pick.choices("abcdefghij ", k=900)) for _ in range(300)]
    line = "this line of sixty and more characters stands in each and every one of these texts"
    texts = [f"{o[:400]}{line}{o[400:]}" for o in own]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    packed = docs.withColumnRenamed("doc_id", "doc").mapInArrow(repeated_passages._packed(64), "part int, seen binary")
    assert packed.agg(F.sum(F.length("seen"))).first()[0] < sum(map(len, texts))
    seen, kept = set(), []
    for text in texts:
        strings = [text[i : i + 50] for i in range(len(text) - 49)]
        gone = {k for i, s in enumerate(strings) if s in seen for k in range(i, i + 50)}
        kept.append("".join(c for k, c in enumerate(text) if k not in gone))
        seen.update(strings)
    assert {r.doc_id: r.kept.decode() for r in repeated_passages.remove_repeats(docs).collect()} == dict(enumerate(kept))


@pytest.mark.parametrize(("n", "kinds"), [(1, 3), (40, 2), (700, 2), (700, 90)])
def test_suffix_array(n, kinds):
    text = np.append(np.random.default_rng(n).integers(1, kinds, n), 0)
    assert repeated_passages.suffix_array(text).tolist() == sorted(range(n + 1), key=lambda i: text.tolist()[i:])


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix(mixing.with_sizes(docs)).toPandas()
    by = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by.taken - by.target) <= 1).all() and (rows.taken <= 2 * rows["size"]).all()
    assert mixing.mixed_documents(empty).count() == 0


def test_mix_has_more_blocks_for_more_words(spark, monkeypatch):
    # Made-up texts of one word each; a block may hold ten words, as if they were very many.
    monkeypatch.setattr(mixing, "BLOCKS", 4)
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 10)
    docs = spark.range(3000).selectExpr("id AS doc_id", "'w' AS text", "'a' AS source")
    seen = []
    real = mixing._blocks
    monkeypatch.setattr(mixing, "_blocks", lambda dealt, *rest: seen.append(dealt.groupBy("block").count().count()) or real(dealt, *rest))
    assert mixing.mix(mixing.with_sizes(docs)).agg({"taken": "sum"}).first()[0] == 4500 and seen[0] >= 290


def test_language_limits_hold_for_new_texts(spark):
    """Made-up languages: letters of their own. About one in 200 unseen texts may be refused, so hardly any of 400."""
    pick = random.Random(4)
    letters = {"a": "abcdefgh", "b": "mnopqrst"}
    rows = [(i, " ".join("".join(pick.choices(letters[lang], k=5)) for _ in range(40)), lang) for i in range(1600) for lang in [pick.choice("ab")]]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.identify(table.where("doc_id >= 1200"), language_id.train(table.where("doc_id < 1200"))).toPandas()
    assert found["accepted"].mean() > 0.97


def test_mix_deals_used_takings_evenly(spark):
    # Made-up texts of one word each, one source; every block is taken once or twice.
    docs = spark.range(3000).selectExpr("id AS doc_id", "'w' AS text", "'a' AS source")
    sized = mixing.with_sizes(docs).withColumn("block", F.pmod("draw", F.lit(500)))
    sources = mixing.source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    blocks = mixing._blocks(sized, sources, 17).collect()
    assert all(len(r.shards) == r.times + (r.more > 0) for r in blocks)
    dealt = [sum(r.shards.count(s) for r in blocks) for s in range(2**mixing.LEVELS)]
    assert max(dealt) - min(dealt) <= 1


def test_written_mix_is_shuffled_by_shard(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'w' AS text", "'a' AS source")
    wanted = [r.doc_id for r in mixing.mixed_documents(docs).orderBy("shard", "shuffle_key").collect()]
    assert [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()] == wanted


def test_mixed_documents_hold_the_words_counted(spark):
    # Made-up texts: one is far longer than its source's other ones.
    texts = ["\n a  b\tc " * n for n in (1, 2, 900, 3, 1, 40, 7, 5)]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    counted = mixing.mix(mixing.with_sizes(docs)).groupBy("source").agg({"taken": "sum"}).collect()
    mixed = mixing.mixed_documents(docs).collect()
    assert dict(counted) == {s: sum(len(r.text.split()) for r in mixed if r.source == s) for s in "ab"}
    assert all(texts[r.doc_id].startswith(r.text) for r in mixed)


def test_shards_are_even_and_gapless(docs, empty):
    rows = sharding.shard_documents(docs.where("doc_id < 43"), 3).toPandas()
    assert rows.groupby("shard")["size"].sum().max() < 1.3 * rows["size"].sum() / 3
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert sharding.shard_documents(empty).count() == 0


def test_equal_texts_share_a_shard(spark):
    """40 made-up groups of copies, each 5% of a shard, one of more than a shard, and many small texts."""
    rows = [("g%d " % g + "x" * 990, c) for g in range(40) for c in range(20)] + [("huge " + "y" * 995, c) for c in range(900)]
    rows += [("small %d " % i + "z" * (i % 300), 0) for i in range(9000)] + [(None, c) for c in range(50)]
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id bigint, text string").repartition(6)
    found = sharding.shard_documents(table, 8).toPandas()
    assert len(found) == len(rows) and found["shard"].between(0, 7).all()
    homes = found.fillna({"text": "null"}).groupby("text")["shard"].nunique()
    assert homes.drop("huge " + "y" * 995).max() == 1 < homes["huge " + "y" * 995]
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() < 1.03 * sizes.mean() and sizes.min() > 0.97 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])


def test_ranges_stay_small_as_the_input_grows(spark, monkeypatch):
    # Made-up texts; a range may hold 2,000 bytes, as if they were very many.
    monkeypatch.setattr(sharding, "RANGE_BYTES", 2000)
    rows = sharding.with_keys(spark.range(20_000).selectExpr("id AS doc_id", "repeat(cast(id AS string), 5) AS text"))
    edges, sums = sharding._cut(rows, 2000.0)
    assert sums["bytes"].max() <= 6000 and sums["rows"].sum() == 20_000
    assert sharding.shard_rows(rows, 2).groupBy("shard").count().count() == 2


def test_languages(docs, texts, empty):
    models = language_id.train(docs)
    got = {r.doc_id: r for r in language_id.identify(docs, models).collect()}
    assert all((got[i].lang_pred == "und") == (not any(c.isalpha() for c in t or "")) for i, t in enumerate(texts))
    assert language_id.train(empty) is None and language_id.identify(docs, None).where("lang_pred = 'und'").count() == len(texts)


def test_token_blocks(spark, docs, texts, scratch_dir):
    for n in (0, 1, 1023, 1025, 5000):
        ids = np.random.default_rng(n).integers(0, 2**32 - 1 if n % 2 else 90, n).astype(np.uint32)
        assert (token_blocks.unpack(token_blocks.pack(ids)) == ids).all()
    token_blocks.write_tokens(docs, scratch_dir + "/tokens", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = token_blocks.read_index(spark, scratch_dir + "/tokens").orderBy("doc_id").collect()
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist() and len(rows) == len(texts)


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    said = ["\\", "</turn>", "\\</turn>\n", "### User: x", "a\n</turn>\n### Assistant: b", "", "\\\\### User: \\", "😀</turn>"]
    turns = [(c, i, role, t) for c, role in enumerate(["user", "assistant", "a:b </turn>"]) for i, t in enumerate(said)]
    table = spark.createDataFrame([*turns, (None, None, None, None)], "conv_id int, turn int, role string, text string")
    for r in chat.format_conversations(table).select("conv_id", chat.parsed("formatted").alias("turns")).collect():
        assert [t.text for t in r.turns] == (said if r.conv_id is not None else [""])
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_shingles_are_made_in_little_memory():
    words = np.random.default_rng(4).integers(0, 50_000, (2000, 400))  # numbers stand for words
    texts = pa.array([" ".join(map(str, row)) for row in words])
    tracemalloc.start()
    batch = pa.RecordBatch.from_arrays([pa.array([b"s"] * len(texts)), texts], ["set", "text"])
    found = sum(part.num_rows for part in near_duplicates._with_shingles([batch]))
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    assert found == len(texts)
    assert peak < 40
