"""Learn traffic labels from labelled flows and predict them for flows without one.

The model is a decision tree over what both exporters report: ports, protocol, duration
and bytes. Values are put into narrow steps first, so the tree is fitted on one weighted row for each
combination, its input stays small, and equal flows always get equal labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import scalars as S
from ..operators.normalize import resolve_flow_columns

LABELS = ["BENIGN", "PortScan", "DoS", "BruteForce-SSH", "Botnet", "Infiltration"]
CUTOFF = dt.datetime(2026, 3, 23)
FEATURES = ["port", "is_ssh", "transport", "duration", "sent", "received", "rate"]


def _step(value: Column) -> Column:
    """A quantity on a logarithmic scale, in steps of a quarter of a doubling; -1 if it is missing."""
    return F.when(value >= 0, F.round(F.log2(value + 1) * 4) / 4).otherwise(-1.0)


def flow_features(flows: DataFrame, id_column: str) -> DataFrame:
    """``id, time, actual_label`` and the features of each flow; repeated ids are one flow."""
    rows = resolve_flow_columns(flows.dropDuplicates([id_column]))
    label = F.col("label") if "label" in flows.columns else F.lit(None).cast("string")
    number = lambda c: F.coalesce(S.to_double_finite(F.col(c)), F.lit(-1.0))
    port = F.coalesce(S.to_int_loose(F.col("dst_port")), F.lit(-1))
    duration, sent, received = number("flow_duration_us"), number("fwd_bytes"), number("bwd_bytes")
    return rows.select(
        F.col(id_column).alias("id"), S.flow_timestamp(F.col("timestamp")).alias("time"),
        F.when(label.isin(LABELS), label).alias("actual_label"),
        # Ports up to 1023 have fixed services; above, only the magnitude matters.
        F.when(port < 1024, port.cast("double")).otherwise(1000 + _step(port.cast("double"))).alias("port"),
        (port == 22).cast("double").alias("is_ssh"), number("protocol").alias("transport"), _step(duration).alias("duration"),
        _step(sent).alias("sent"), _step(received).alias("received"),
        F.when((duration >= 0) & (sent >= 0), _step(sent) - _step(duration)).otherwise(-99.0).alias("rate"))


def _learned_from(cutoff: dt.datetime) -> Column:
    return F.coalesce(F.col("actual_label").isNotNull() & (F.col("time") < F.lit(cutoff)), F.lit(False))


def fit_labels(features: DataFrame, path: str, cutoff: dt.datetime = CUTOFF) -> PipelineModel:
    """Fit the model on labelled flows before ``cutoff``, store it at ``path`` and return it."""
    number = F.array_position(F.array(*map(F.lit, LABELS)), F.col("actual_label")) - 1
    seen = features.where(_learned_from(cutoff)).groupBy(*FEATURES, number.cast("double").alias("of")).agg(
        F.count("*").cast("double").alias("weight"))
    # A fixed order of rows makes the choice of split points repeatable.
    seen = seen.repartition(8, *FEATURES).sortWithinPartitions(*FEATURES, "of").persist()
    if seen.isEmpty():
        raise ValueError(f"no labelled flow before {cutoff}")
    vector = VectorAssembler(inputCols=FEATURES, outputCol="vector")
    tree = DecisionTreeClassifier(featuresCol="vector", labelCol="of", weightCol="weight", maxDepth=12, maxBins=256, seed=1)
    model = PipelineModel([vector, tree.fit(vector.transform(seen))])
    seen.unpersist()
    model.write().save(path)
    return model


def predict_labels(features: DataFrame, model: PipelineModel, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """``id, actual_label, predicted_label, confidence`` of the flows that the model wasn't fitted on."""
    found = model.transform(features.where(~_learned_from(cutoff)))
    return found.select("id", "actual_label", F.get(F.array(*map(F.lit, LABELS)), F.col("prediction").cast("int")).alias("predicted_label"),
                        F.array_max(vector_to_array("probability")).alias("confidence"))


def right_per_label(predicted: DataFrame) -> DataFrame:
    """``actual_label, flows, share_right``: how many predictions are right, where the label is known."""
    return predicted.where("actual_label IS NOT NULL").groupBy("actual_label").agg(
        F.count("*").alias("flows"), F.avg((F.col("actual_label") == F.col("predicted_label")).cast("int")).alias("share_right"))
