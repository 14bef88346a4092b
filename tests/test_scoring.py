"""The stored anomaly model on made-up events."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwarden.operators import forest as fo
from logwarden.plans import detect, scoring

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "id long, timestamp timestamp, source string, " + ", ".join(f"{c} {'long' if c == 'bytes_total' else 'int'}" for c in fo.FEATURES)


def _events(spark, n, first=0):
    rng = np.random.default_rng(first)
    rows = [(first + i, T0 + dt.timedelta(minutes=i) if i % 50 else None, "linux", int(rng.integers(24)), 0, int(rng.integers(2)),
             None if i % 9 == 0 else int(rng.integers(4)), int(rng.integers(1, 4)), int(rng.integers(1000))) for i in range(n)]
    rows += [(first + n + i, T0, "network", 3, 1, 1, 90, 5, 10**9) for i in range(3)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_stored_model_scores_each_event_by_itself(spark, tmp_path):
    past, rows = _events(spark, 700)
    new, new_rows = _events(spark, 300, 5000)
    path = str(tmp_path / "model")
    scoring.fit_model(spark, past, path, n_trees=40)
    model = scoring.read_model(spark, path)
    got = {r.id: r for r in scoring.score_new_events(new, model).collect()}
    assert len(got) == len(new_rows)

    values = lambda rows: np.array([[x or 0 for x in r[3:]] for r in rows], float)
    old = values(rows)
    scaled = lambda x: np.where(old.std(0) > 0, (x - old.mean(0)) / np.where(old.std(0) > 0, old.std(0), 1), 0)
    threshold = np.quantile(model.forest.score(scaled(old)), 0.05)
    want = model.forest.score(scaled(values(new_rows)))
    assert np.allclose([got[r[0]].if_score for r in new_rows], want, atol=1e-9)
    assert all(abs(r.threshold - threshold) < 1e-9 and r.if_anomaly == (r.if_score < r.threshold) for r in got.values())
    assert all(got[5300 + i].if_anomaly for i in range(3)) and len({got[5300 + i].if_score for i in range(3)}) == 1

    alone = scoring.score_new_events(new.where("id in (5007, 5301)"), scoring.read_model(spark, path)).collect()
    assert [tuple(r) for r in alone] == [tuple(got[r.id]) for r in alone] and len(alone) == 2
    assert scoring.score_new_events(new.limit(0), model).count() == 0


def test_no_past_events_are_an_error(spark, tmp_path):
    past, _ = _events(spark, 5)
    with pytest.raises(ValueError):
        scoring.fit_model(spark, past.limit(0), str(tmp_path / "model"))


def test_scored_events_keep_their_columns(spark):
    events, rows = _events(spark, 200)
    s = detect.score_with_forest(spark, events, n_trees=10, source="linux")
    assert s.scored.columns == [*events.columns, "score"]
    assert sorted(tuple(r)[:-1] for r in s.scored.fillna(-1).collect()) == sorted(
        tuple(r) for r in events.where("source = 'linux'").fillna(-1).collect())


def test_feed_analysis_carries_only_the_columns_it_reads(spark, monkeypatch):
    events, rows = _events(spark, 200)
    scored, score = [], detect.score_with_forest
    monkeypatch.setattr(detect, "score_with_forest", lambda s, e, *a, **k: scored.append(e.columns) or score(s, e, *a, **k))
    found = detect.analyze_feeds(spark, events.withColumn("event_type", F.lit("flow")), n_trees=10)
    assert "timestamp" in events.columns and scored == [detect.ANALYZED]
    assert {r.id for r in found.where("rule_flag").collect()} == {r[0] for r in rows if (r[6] or 0) >= 5}
