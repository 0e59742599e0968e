"""Merkle manifests and fill-in-the-middle texts against plain step-by-step versions, odd rows included."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from weblogkit.llm import fill_in_middle as fim
from weblogkit.llm import merkle

SCHEMA = "doc_id bigint, text string, source string, tree string, n string"
# Made-up texts: marks of the output format, all kinds of white space, characters of one to four bytes.
ODD = [None, "", " ", "\n\t x", "a", "a ", "eight by", "eight by\x0b", "holds <S> itself", "ends with <S", "é ü x \U0001f600 z", "x" * 70_000 + " y"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [" ".join(f"w{i * j % 97}" for j in range(i % 40)) for i in range(9000)]
    rows = [(i, t, "big" if i % 3 else (None, "", "é", "b")[i // 3 % 4], "own", "own") for i, t in enumerate(texts)]
    rows += [(5, "a ", "big", "own", "own"), (None, "no key", "big", "own", "own"), (None, None, "single", "own", "own")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


def told(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i : i + 16])) for i in range(0, len(below), 16)])
    return levels


def proof(levels, at):
    """The digests that a leaf is joined with on each level, as (left, right)."""
    out = []
    for level in levels[:-1]:
        lo = at // 16 * 16
        out.append(("".join(level[lo:at]), "".join(level[at + 1 : lo + 16])))
        at //= 16
    return out


def test_every_leaf_is_proven_and_changes_are_found(spark, docs, scratch_dir):
    columns = [F.col(c) for c in ("doc_id", "text")]
    changed = F.when(F.col("doc_id") % 7 == 0, F.upper("text")).otherwise(F.col("text"))
    leaves = docs.withColumns({"leaf": merkle.leaf_digest(*columns), "received": merkle.leaf_digest(F.col("doc_id"), changed)})
    merkle.write_manifest(leaves, f"{scratch_dir}/m")
    got = merkle.proofs(spark, f"{scratch_dir}/m", merkle.manifest_leaves(spark, f"{scratch_dir}/m"))
    rows = sorted(
        ((r.source, r.doc_id, r.text) for r in docs.collect()),
        key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, sha(told(r[1]) + told(r[2]))),
    )
    sources = list(dict.fromkeys(r[0] for r in rows))
    trees = {s: tree([sha(told(k) + told(t)) for of, k, t in rows if of == s]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    want, seen = [], dict.fromkeys(sources, 0)
    for source, key, text in rows:
        path = proof(trees[source], seen[source]) + proof(top, sources.index(source))
        seen[source] += 1
        now = text.upper() if key is not None and key % 7 == 0 and text else text
        folded = sha(told(key) + told(now))
        for left, right in path:
            folded = sha(left + folded + right)
        want.append((str(source), str(key), trees[source][-1][0], top[-1][0], sha("".join(a + b for a, b in path)), folded, now == text))
    found = [(str(r.source), str(r.doc_id), r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in got.collect()]
    assert sorted(found) == sorted(want) and len(trees["big"][0]) > merkle.PART

    few = merkle.manifest_leaves(spark, f"{scratch_dir}/m").where("doc_id IN (3, 4, 4000, 8999)")
    some = {r.doc_id: r.proof_sha256 for r in merkle.proofs(spark, f"{scratch_dir}/m", few).collect()}
    assert some == {r.doc_id: r.proof_sha256 for r in got.where("doc_id IN (3, 4, 4000, 8999)").collect()} and len(some) == 4


def test_missing_nodes_are_the_fewest():
    # Of 40 leaves: 0 lacks its 15 neighbours and two nodes above; 0 and 16 together know two of those three.
    assert len(merkle.missing_nodes([0], 40)) == 17
    assert merkle.missing_nodes(range(32), 40) == [(1, 2)]
    assert len(merkle.missing_nodes([0, 16], 40)) == 31
    assert merkle.missing_nodes([0], 1) == []


def test_manifest_of_no_documents(spark, docs, scratch_dir):
    leaves = docs.where("false").withColumns({"leaf": F.lit("x"), "received": F.lit("x")})
    merkle.write_manifest(leaves, f"{scratch_dir}/none")
    assert merkle.manifest_root(spark, f"{scratch_dir}/none") is None
    assert merkle.proofs(spark, f"{scratch_dir}/none", merkle.manifest_leaves(spark, f"{scratch_dir}/none")).count() == 0


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_middles_move_and_come_back(docs):
    made = fim.fill_in_middle(docs, cut=80)
    assert made.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    found = made.withColumn("text", fim.restored(F.col("output"), F.col("form"))).collect()
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id IS NOT NULL").collect()}
    forms = set()
    for r in found:
        if r.doc_id is None:
            continue
        text = texts[r.doc_id]
        ends = [0, *(m.end() for m in UNIT.finditer(text))]
        n = len(ends) - 1
        digest = sha(f"42:{r.doc_id}")
        draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = (ends[i] for i in sorted(d % (n + 1) for d in draws[:2]))
        before, middle, after = text[:a], text[a:b], text[b:]
        form = "spm" if draws[3] % 100 < 80 else "psm"
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 80:
            want = (n, "plain", None, None, text)
        else:
            out = f"<S>{after}<P>{before}<M>{middle}" if form == "spm" else f"<P>{before}<S>{after}<M>{middle}"
            want = (n, form, len(before), len(middle), out)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == want and r.text == text
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"} and len(found) == docs.count()
    assert fim.fill_in_middle(docs.where("false")).count() == 0
