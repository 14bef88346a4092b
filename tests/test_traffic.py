"""Predicted traffic labels: accuracy on later flows, and what must not change them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logwarden.plans import traffic
from logwarden.sources.feeds import read_table


def test_labels_of_later_flows_are_mostly_right(spark, data_root, tmp_path):
    flows = read_table(spark, f"{data_root}/sf0.01", "flows")
    features = traffic.flow_features(flows, "flow_id").persist()
    model = traffic.fit_labels(features, str(tmp_path / "model"))
    first = traffic.predict_labels(features, model).persist()
    assert first.count() == features.count() - features.where("actual_label IS NOT NULL AND time < '2026-03-23'").count()
    assert first.where("predicted_label IS NULL OR NOT confidence BETWEEN 0 AND 1").isEmpty()
    right = {r.actual_label: (r.flows, r.share_right) for r in traffic.right_per_label(first).collect()}
    assert sum(n * share for n, share in right.values()) >= 0.9 * sum(n for n, _ in right.values())
    assert right["Botnet"][1] >= 0.9 and right["Infiltration"][1] >= 0.9

    # Another order of rows, other labels of the later flows and a stored model change nothing.
    later = F.to_date("time") >= "2026-03-23"
    changed = features.withColumn("actual_label", F.when(later, F.lit("DoS")).otherwise(F.col("actual_label"))).repartition(5, "sent")
    traffic.fit_labels(changed, str(tmp_path / "again"))
    again = traffic.predict_labels(changed, traffic.PipelineModel.load(str(tmp_path / "again")))
    both = first.join(again.select("id", F.col("predicted_label").alias("other")), "id")
    assert both.count() > 1000 and both.where("predicted_label <> other").isEmpty()

    with pytest.raises(ValueError):
        traffic.fit_labels(features, str(tmp_path / "none"), dt.datetime(2020, 1, 1))


def test_flows_without_readable_values_get_a_label(spark, data_root, tmp_path):
    flows = read_table(spark, f"{data_root}/sf0.001", "flows")
    model = traffic.fit_labels(traffic.flow_features(flows, "flow_id"), str(tmp_path / "model"))
    blank = flows.limit(1).select(*[(F.lit(-1) if c == "flow_id" else F.lit(None)).cast(t).alias(c) for c, t in flows.dtypes])
    got = traffic.predict_labels(traffic.flow_features(blank, "flow_id"), model).collect()
    assert [(r.id, r.actual_label) for r in got] == [(-1, None)] and got[0].predicted_label in traffic.LABELS
