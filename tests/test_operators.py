"""Ordered operators and clustering against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from profileflow.operators.clusters import connected_components
from profileflow.operators.ordered import assign_ids, missing_runs, with_prior_max


def _rows(spark, n=800, seed=7):
    rng = random.Random(seed)
    keys = sorted(rng.sample(range(-50, 5000), n))
    # One hot group holds most rows, as one topic partition does.
    data = [(k, "hot" if rng.random() < 0.8 else rng.choice("abc"), rng.random()) for k in keys]
    return spark.createDataFrame(data, "k long, g string, x double"), data


def test_assign_ids_dense_and_partitioning_free(spark):
    df, data = _rows(spark)
    expected = {}
    for g in {d[1] for d in data}:
        for i, k in enumerate(sorted(d[0] for d in data if d[1] == g)):
            expected[(g, k)] = 101 + i
    for variant in (df, df.repartition(7), df.orderBy(F.rand(3)).coalesce(2)):
        got = {(r.g, r.k): r.id for r in assign_ids(variant, "k", after=100, groups=["g"]).collect()}
        assert got == expected


def test_assign_ids_empty_input(spark):
    empty = spark.createDataFrame([], "k long")
    assert assign_ids(empty, "k").count() == 0


def test_missing_runs_and_prior_max(spark):
    df, data = _rows(spark)
    for g in {d[1] for d in data}:
        ks = sorted(d[0] for d in data if d[1] == g)
        present = set(ks)
        brute, k = [], ks[0]
        while k <= ks[-1]:
            if k not in present:
                start = k
                while k not in present:
                    k += 1
                brute.append((start, k - 1, k - start))
            k += 1
        got = sorted((r.gap_start, r.gap_end, r.missing)
                     for r in missing_runs(df, "k", ["g"]).where(F.col("g") == g).collect())
        assert got == brute
    got = {(r.g, r.k): r.prior_max for r in with_prior_max(df, "k", "x", ["g"]).collect()}
    running = {}
    for k, g, x in sorted(data):
        assert got[(g, k)] == running.get(g)
        running[g] = x if running.get(g) is None else max(running[g], x)


def test_connected_components_matches_union_find(spark):
    rng = random.Random(11)
    rows = []
    for i in range(1, 301):
        rows.append((i, rng.choice([None, f"e{rng.randint(1, 60)}"]),
                     rng.choice([None, f"p{rng.randint(1, 80)}"]), rng.choice([None, f"c{rng.randint(1, 90)}"])))
    parent = {r[0]: r[0] for r in rows}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for col in (1, 2, 3):
        first = {}
        for r in rows:
            if r[col] is not None:
                if r[col] in first:
                    a, b = find(r[0]), find(first[r[col]])
                    parent[max(a, b)] = min(a, b)
                else:
                    first[r[col]] = r[0]
    comp = {}
    for r in rows:
        comp.setdefault(find(r[0]), []).append(r[0])
    expected = {i: min(members) for members in comp.values() for i in members}
    df = spark.createDataFrame(rows, "id long, e string, p string, c string")
    got = {r.id: r.cluster_id for r in connected_components(df, "id", ["e", "p", "c"]).collect()}
    assert got == expected
    # Every key with more than two rows salted: the same components.


def test_long_chain_is_one_component(spark):
    # Each row shares a key with the next one only.
    df = spark.range(1, 1001).selectExpr("id", "string(int(id / 2)) a", "concat('b', int((id + 1) / 2)) b")
    assert [r.cluster_id for r in connected_components(df, "id", ["a", "b"]).select("cluster_id").distinct().collect()] == [1]
