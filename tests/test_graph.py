import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from weblogkit import catalog
from weblogkit.operators.graph import connected_components, pagerank


def exact_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    m = np.zeros((n, n))
    for a in range(n):
        m[:, a] = w[a] / out[a] if out[a] > 0 else 1.0 / n
    x = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return dict(zip(nodes, x))


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


# Made-up click graphs: endpoints from a small set, weighted directed edges, isolated nodes allowed.
graphs = st.lists(
    st.tuples(st.sampled_from(list("abcdefg")), st.sampled_from(list("abcdefg")), st.integers(1, 5)),
    max_size=12,
).map(lambda es: [e for e in es if e[0] != e[1]])


@settings(max_examples=4, deadline=None)
@given(graphs)
def test_graph_algorithms_match_brute_force(spark, edges):
    names = sorted(set("abcdefg") - {"g"})
    names = sorted(set(names) | {e[0] for e in edges} | {e[1] for e in edges})
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    edf = spark.createDataFrame(edges, "src string, dst string, w bigint")
    exact = exact_pagerank(names, edges)
    got = {r.node: r.rank for r in pagerank(nodes, edf).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 1e-6 * v
    assert {r.node: r.component for r in connected_components(nodes, edf).collect()} == components(names, edges)


def test_click_graph_jobs_on_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    trans = [(r.from_endpoint, r.to_endpoint, r.transitions) for r in catalog.page_transitions(spark, d).collect()
             if r.from_endpoint != r.to_endpoint]
    nodes = sorted({r.endpoint for r in catalog.parse_access_log(spark, d).select("endpoint").distinct().collect()})
    exact = exact_pagerank(nodes, trans)
    got = {r.endpoint: r.rank for r in catalog.endpoint_pagerank(spark, d).collect()}
    assert got.keys() == exact.keys()
    assert max(abs(got[k] - v) / v for k, v in exact.items()) <= 1e-6
    comp = {r.endpoint: r.component for r in catalog.endpoint_components(spark, d).collect()}
    assert comp == components(nodes, trans)


def _component_case(spark, names, edges):
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    edf = spark.createDataFrame([(a, b, 1) for a, b in edges], "src string, dst string, w bigint")
    got = {r.node: r.component for r in connected_components(nodes, edf).collect()}
    assert got == components(names, [(a, b, 1) for a, b in edges])


def test_components_of_a_long_scrambled_chain_a_hub_and_random_graphs(spark):
    import random

    rng = random.Random(5)
    # a 120-node path whose labels are shuffled, so the smallest node sits mid-chain
    chain = [f"/p{i:03d}" for i in range(120)]
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    # a hub linked both ways to many pages, and a separate small cycle
    edges += [("/hub", f"/h{i:02d}") for i in range(30)] + [(f"/h{i:02d}", "/hub") for i in range(0, 30, 3)]
    edges += [("/c3", "/c1"), ("/c1", "/c2"), ("/c2", "/c3")]
    # random sparse graph with several components and repeated edges
    pool = [f"/r{i:02d}" for i in range(40)]
    edges += [(rng.choice(pool), rng.choice(pool)) for _ in range(35)]
    edges = [(a, b) for a, b in edges if a != b]
    names = sorted({n for e in edges for n in e} | {"/alone"})
    _component_case(spark, names, edges)


def test_ranks_that_settle_at_once_take_one_step(spark):
    nodes = spark.createDataFrame([("/a",), ("/b",)], "node string")
    edges = spark.createDataFrame([("/a", "/b", 1), ("/b", "/a", 1)], "src string, dst string, w long")
    spark.sparkContext.setJobGroup("ranks of two pages", "")
    got = {r.node: r.rank for r in pagerank(nodes, edges).collect()}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("ranks of two pages")
    spark.sparkContext.setJobGroup("", "")
    assert got == pytest.approx({"/a": 0.5, "/b": 0.5})
    assert len(jobs) < 30, len(jobs)
