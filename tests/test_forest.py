"""Isolation forest, scaler and exact quantile."""

from __future__ import annotations

import numpy as np
import pandas as pd

from logwarden.operators import forest as fo

COLS = ["a", "b"]


def _points(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    xy = rng.normal(0.0, 1.0, size=(n, 2))
    rows = [(int(i), float(x), float(y)) for i, (x, y) in enumerate(xy)]
    rows.append((n, 25.0, -25.0))             # one far outlier
    rows += [(n + 1 + k, 0.0, 0.0) for k in range(5)]   # repeated identical points
    return spark.createDataFrame(rows, "id long, a double, b double"), rows


def test_scaler_is_population_mean_and_deviation(spark):
    df, rows = _points(spark)
    z = {r["id"]: (r["a"], r["b"]) for r in fo.standardize(df, fo.fit_scaler(df, COLS), COLS).collect()}
    arr = np.array([[r[1], r[2]] for r in rows])
    expected = (arr - arr.mean(axis=0)) / arr.std(axis=0)
    for i, row in enumerate(rows):
        assert np.allclose(z[row[0]], expected[i])


def test_outlier_scores_lowest_and_scores_do_not_depend_on_partitioning(spark):
    df, rows = _points(spark)
    z = fo.standardize(df, fo.fit_scaler(df, COLS), COLS)
    model = fo.fit_forest(spark, z, n_trees=50, sample_size=128, seed=11, columns=COLS)
    scored = {r["id"]: r["s"] for r in fo.score_events(spark, z, model, "s").collect()}
    again = {r["id"]: r["s"] for r in fo.score_events(spark, z.repartition(7), model, "s").collect()}
    assert scored == again
    assert min(scored, key=scored.get) == 600
    assert all(-1.0 <= s < 0.0 for s in scored.values())
    refit = fo.fit_forest(spark, z.repartition(3), n_trees=50, sample_size=128, seed=11, columns=COLS)
    assert np.array_equal(refit.threshold, model.threshold)


def test_path_lengths_equal_a_walk_from_node_to_node(monkeypatch):
    rng = np.random.default_rng(8)
    nodes = [(t, *node) for t in range(20) for node in fo.grow_tree(rng.normal(size=(64, 2)).round(1), rng, 6)]
    forest = fo.forest_of(pd.DataFrame(nodes, columns=fo.NODE_SCHEMA.names), 64, COLS)
    x = np.vstack([rng.normal(size=(300, 2)).round(1), [[np.inf, -np.inf], [np.nan, 0.0]]])

    def walk(tree, row):
        node = depth = 0
        while forest.feature[tree, node] >= 0:
            left = row[forest.feature[tree, node]] <= forest.threshold[tree, node]
            node, depth = (forest.left if left else forest.right)[tree, node], depth + 1
        return depth + fo.average_path([forest.size[tree, node]])[0]

    expected = [sum(walk(tree, row) for tree in range(20)) / 20 for row in x]
    laid_out = []
    average = fo.average_path
    monkeypatch.setattr(fo, "average_path", lambda m: laid_out.append(len(m)) or average(m))
    assert forest.path_lengths(x).tolist() == expected
    assert forest.path_lengths(x[:5]).tolist() == expected[:5]
    assert len(laid_out) == 20       # once for each tree, however many batches are scored


def test_exact_quantile_matches_linear_interpolation(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(size=2000), 3)      # many ties
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for q in (0.0, 0.05, 0.5, 0.999, 1.0):
        assert fo.exact_quantile(df, "v", q) == np.quantile(values, q, method="linear") or \
            abs(fo.exact_quantile(df, "v", q) - np.quantile(values, q)) < 1e-12
    small = fo.kth_smallest(df, "v", [0, 7, 1999], len(values), buckets=8)
    ordered = np.sort(values)
    assert small == {0: ordered[0], 7: ordered[7], 1999: ordered[1999]}


def test_contamination_flag_is_strictly_below(spark):
    df = spark.createDataFrame([(i, -i / 100.0) for i in range(100)], "id long, score double")
    out = fo.contamination_flag(df, "score", 0.05).collect()
    thr = out[0]["threshold"]
    assert abs(thr - np.quantile([-i / 100.0 for i in range(100)], 0.05)) < 1e-12
    assert sum(r["if_anomaly"] for r in out) == sum(1 for i in range(100) if -i / 100.0 < thr)
