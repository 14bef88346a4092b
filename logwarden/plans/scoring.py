"""A stored anomaly model: fitted once on past events, then applied to later ones as they come."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forest as fo


@dataclass
class Model:
    """How features are scaled (one row), the forest, and the score below which an event is an anomaly."""

    scaler: DataFrame
    forest: fo.Forest
    threshold: float


def fit_model(spark: SparkSession, past: DataFrame, path: str, contamination: float = 0.05,
              n_trees: int = 200, seed: int = 42) -> Model:
    """Fit scaler, forest and threshold on past events, store them under ``path`` and read them back.

    The threshold is the ``contamination`` quantile of the past events' own scores, which are stored too.
    No past events are an error.
    """
    if not 0.0 < contamination < 1.0:
        raise ValueError("contamination must lie in (0, 1)")
    features = fo.scoring_features(past)
    fo.fit_scaler(features).write.mode("errorifexists").parquet(f"{path}/scaler")
    scaler = spark.read.parquet(f"{path}/scaler")
    scaled = fo.standardize(features, scaler)
    forest = fo.fit_forest(spark, scaled, n_trees=n_trees, seed=seed)
    spark.createDataFrame(fo.nodes_of(forest), fo.NODE_SCHEMA).write.parquet(f"{path}/trees")
    fo.score_events(spark, scaled, forest).select("id", "if_score").write.parquet(f"{path}/past_scores")
    threshold = fo.exact_quantile(spark.read.parquet(f"{path}/past_scores"), "if_score", contamination)
    spark.createDataFrame([(threshold, forest.sample_size, forest.columns)], "threshold double, sample_size int, columns array<string>") \
        .write.parquet(f"{path}/threshold")
    return read_model(spark, path)


def read_model(spark: SparkSession, path: str) -> Model:
    """The model stored under ``path``."""
    kept = spark.read.parquet(f"{path}/threshold").first()
    nodes = spark.read.schema(fo.NODE_SCHEMA).parquet(f"{path}/trees").toPandas()  # a few hundred small trees
    return Model(spark.read.parquet(f"{path}/scaler"), fo.forest_of(nodes, kept.sample_size, kept["columns"]), kept.threshold)


def score_new_events(events: DataFrame, model: Model) -> DataFrame:
    """``id, timestamp, if_score, threshold, if_anomaly`` of each event.

    A score depends on the event's own features and the model alone, so any share of the events may be anomalies.
    """
    columns = model.forest.columns
    features = fo.scoring_features(events, features=columns, keep=[F.col("timestamp")])
    scored = fo.score_events(events.sparkSession, fo.standardize(features, model.scaler, columns), model.forest)
    limit = F.lit(model.threshold)
    return scored.select("id", "timestamp", "if_score", limit.alias("threshold"), (F.col("if_score") < limit).alias("if_anomaly"))
