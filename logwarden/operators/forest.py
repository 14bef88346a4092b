"""Distributed Isolation Forest (Liu, Ting and Zhou, ICDM 2008).

Fit: each tree needs only ``psi = min(256, n)`` rows, so the whole training set
is a bounded pool of at most ``trees * psi`` rows chosen by the lowest
``xxhash64(id, seed)`` (a distributed top-k, independent of partitioning). Pool
rows are dealt to trees, and ``applyInPandas`` grows one tree per group in
NumPy. The forest is a node table of at most ``trees * (2 * psi - 1)`` rows.

Score: the node table is broadcast and every Arrow batch is scored in NumPy,
each distinct feature vector of the batch once. Scores depend only on feature
values, so they do not change with partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = ["hour_of_day", "is_night", "is_weekend", "failed_last_5min", "severity",
            "bytes_total"]
EULER_GAMMA = 0.5772156649


def scoring_features(events: DataFrame, source: str | None = None,
                     features: list[str] = FEATURES, keep: list[Column] | None = None) -> DataFrame:
    """id plus the numeric scoring features as doubles, NULL becoming 0, and the columns ``keep``. No row cap."""
    df = events if source is None else events.filter(F.col("source") == source)
    return df.select("id", *(keep or []), *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                             for c in features])


# ---------------------------------------------------------------- scaling
def fit_scaler(features: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """One row of population mean and deviation per feature (``<c>_mean``, ``<c>_sd``)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd")]
    return features.agg(*aggs)


def standardize(features: DataFrame, scaler: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """z = (x - mean) / sd with the fitted scaler; a constant column gives 0.

    The scaler is one row, so the cross join is a broadcast of a single row.
    """
    joined = features.crossJoin(F.broadcast(scaler))
    out = []
    for c in columns:
        sd, mean = F.col(f"{c}_sd"), F.col(f"{c}_mean")
        out.append(F.when(sd.isNull() | (sd == 0), F.lit(0.0))
                   .otherwise((F.col(c) - mean) / sd).alias(c))
    keep = [c for c in features.columns if c not in columns]
    return joined.select(*keep, *out)


# ---------------------------------------------------------------- tree growth
def average_path(m):
    """c(m): average path length of an unsuccessful search in a binary search tree."""
    m = np.asarray(m, dtype="float64")
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; nodes as (node, feature, threshold, left, right, size)."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node = len(nodes)
        nodes.append([node, -1, 0.0, -1, -1, len(idx)])
        if parent >= 0:
            nodes[parent][4 if is_right else 3] = node
        if depth >= max_depth or len(idx) <= 1:
            continue
        part = x[idx]
        lo, hi = part.min(axis=0), part.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            continue
        f = int(rng.choice(candidates))
        threshold = float(rng.uniform(lo[f], hi[f]))
        go_left = part[:, f] <= threshold
        nodes[node][1], nodes[node][2] = f, threshold
        stack.append((idx[~go_left], depth + 1, node, True))
        stack.append((idx[go_left], depth + 1, node, False))
    return [tuple(n) for n in nodes]


NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()), T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("size", T.LongType())])


@dataclass
class Forest:
    """A fitted forest: flat node arrays per tree, padded to one width."""
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    sample_size: int
    columns: list[str]

    @property
    def n_trees(self) -> int:
        return self.feature.shape[0]

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length over trees for each row of ``x``."""
        n = len(x)
        total = np.zeros(n)
        values, rows = np.ascontiguousarray(x.T).reshape(-1), np.arange(n)
        for feature, threshold, child, length, depth in self._by_level:
            start = feature * n
            node = np.zeros(n, dtype=np.int64)
            for _ in range(depth):
                node = child.take(node) + (values.take(start.take(node) + rows) <= threshold.take(node))
            total += length.take(node)
        return total / self.n_trees

    @cached_property
    def _by_level(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
        """Each tree's nodes level by level: feature, threshold, right child, path length; and the tree's depth.

        A left child stands behind its right one, and a leaf, which no value compares with, leads back to itself.
        So every step down is the same look-up and comparison for all rows.
        """
        trees = []
        for feature, threshold, left, right, size in zip(self.feature, self.threshold, self.left, self.right, self.size):
            levels = [np.zeros(1, dtype=np.int64)]
            while (inner := levels[-1][feature[levels[-1]] >= 0]).size:
                levels.append(np.column_stack([right[inner], left[inner]]).reshape(-1))
            order = np.concatenate(levels)
            depths = np.repeat(np.arange(len(levels), dtype="float64"), [len(level) for level in levels])
            leaf = feature[order] < 0
            child = np.arange(len(order))
            child[~leaf] = 1 + 2 * np.arange(np.count_nonzero(~leaf))
            trees.append((np.where(leaf, 0, feature[order]), np.where(leaf, np.nan, threshold[order]), child,
                          depths + average_path(size[order]), len(levels) - 1))
        return trees

    def score(self, x: np.ndarray) -> np.ndarray:
        """-2^(-E[h(x)] / c(psi)); in [-1, 0), lower is more anomalous."""
        if self.sample_size <= 1:
            return np.full(len(x), -0.5)
        norm = float(average_path(np.array([self.sample_size]))[0])
        return -np.power(2.0, -self.path_lengths(x) / norm)


def _sample_pool(features: DataFrame, n_trees: int, psi: int, n: int, seed: int) -> DataFrame:
    """(tree_id, features) rows: psi rows per tree from a hash-ordered pool.

    The pool is the ``n_trees * psi`` rows with the lowest ``xxhash64(id, seed)``
    (all rows when there are fewer). With a full pool each tree gets a disjoint
    block; otherwise tree t takes psi consecutive pool ranks starting at
    ``t * psi`` modulo the pool size, so every tree still sees psi distinct rows.
    """
    pool_size = min(n, n_trees * psi)
    hashed = features.withColumn("_h", F.xxhash64(F.col("id"), F.lit(seed)))
    # Only hashes below a cut-off take part in the sort. It leaves a little more than the pool.
    share = (pool_size + 8 * math.sqrt(pool_size) + 16) / max(n, 1)
    while share < 1:
        low = hashed.filter(F.col("_h") < int(-2**63 + share * 2**64))
        if low.count() >= pool_size:
            hashed = low
            break
        share *= 2
    # The pool is bounded by n_trees * psi rows, so ranking it in one window is cheap.
    ranked = (hashed.orderBy("_h", "id").limit(pool_size)
              .withColumn("_r", F.row_number().over(Window.orderBy("_h", "id")) - 1))
    if pool_size == n_trees * psi:
        # Full pool: tree t owns ranks t * psi .. (t + 1) * psi - 1.
        return ranked.withColumn("tree_id", F.floor(F.col("_r") / psi).cast("int")) \
            .drop("_h", "_r")
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)),
                     lambda t: F.pmod(F.col("_r") - t * psi, F.lit(pool_size)) < psi)
    return ranked.withColumn("tree_id", F.explode(trees)).drop("_h", "_r")


def fit_forest(spark: SparkSession, standardized: DataFrame, n_trees: int = 200,
               sample_size: int = 256, seed: int = 42, columns: list[str] = FEATURES) -> Forest:
    """Fit an isolation forest on standardised features (columns ``id`` + features)."""
    n = standardized.count()
    psi = max(1, min(sample_size, n))
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    pool = _sample_pool(standardized.select("id", *columns), n_trees, psi, n, seed)
    cols = list(columns)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        x = pdf.sort_values("id")[cols].to_numpy(dtype="float64")
        rng = np.random.default_rng([seed, tree_id])
        nodes = grow_tree(x, rng, max_depth)
        out = pd.DataFrame(nodes, columns=["node_id", "feature", "threshold", "left", "right",
                                           "size"])
        out.insert(0, "tree_id", tree_id)
        return out

    nodes = (pool.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)
             .toPandas())  # at most n_trees * (2 * psi - 1) rows
    return forest_of(nodes, psi, cols)


def forest_of(nodes: pd.DataFrame, psi: int, columns: list[str]) -> Forest:
    """The forest whose trees were grown from ``psi`` rows each, from a table of its nodes."""
    shape = (int(nodes["tree_id"].max()) + 1, int(nodes["node_id"].max()) + 1)
    arrays = {k: np.full(shape, fill, dtype=dt) for k, fill, dt in [
        ("feature", -1, np.int64), ("threshold", 0.0, np.float64), ("left", 0, np.int64),
        ("right", 0, np.int64), ("size", 0, np.float64)]}
    t, i = nodes["tree_id"].to_numpy(), nodes["node_id"].to_numpy()
    for k in arrays:
        arrays[k][t, i] = nodes[k].to_numpy()
    return Forest(sample_size=psi, columns=columns, **arrays)


def nodes_of(forest: Forest) -> pd.DataFrame:
    """The table of a forest's nodes."""
    tree, node = np.nonzero(forest.size)
    return pd.DataFrame({"tree_id": tree.astype("int32"), "node_id": node.astype("int32"), **{
        k: getattr(forest, k)[tree, node].astype(kind) for k, kind in (
            ("feature", "int32"), ("threshold", "float64"), ("left", "int32"), ("right", "int32"), ("size", "int64"))}})


def score_events(spark: SparkSession, standardized: DataFrame, forest: Forest,
                 out: str = "if_score") -> DataFrame:
    """Add the anomaly score to every row, in Arrow batches on the executors."""
    handle = spark.sparkContext.broadcast(forest)
    cols = forest.columns

    def score_batches(batches):
        for batch in batches:
            score = np.zeros(len(batch))
            if len(batch):
                x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in cols]).astype("float64")
                uniq, inverse = np.unique(x, axis=0, return_inverse=True)
                score = handle.value.score(uniq)[inverse.reshape(-1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, out])

    schema = T.StructType(standardized.schema.fields + [T.StructField(out, T.DoubleType())])
    return standardized.mapInArrow(score_batches, schema)


# ---------------------------------------------------------------- thresholds
def kth_smallest(df: DataFrame, col: str, ks: list[int], n: int, buckets: int = 4096,
                 bounds: tuple[float, float] | None = None) -> dict[int, float]:
    """Exact k-th smallest values (0-based ranks) without sorting all rows.

    Histogram narrowing: each pass counts rows per value bucket inside the
    current range (a tiny grouped result), keeps the bucket holding rank k, and
    stops when that bucket holds one value.
    """
    if bounds is None:
        stats = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        bounds = (float(stats["lo"]), float(stats["hi"]))
    result = {}
    for k in ks:
        lo, hi, below = bounds[0], bounds[1], 0
        while True:
            rng = df.filter((F.col(col) >= lo) & (F.col(col) <= hi))
            if lo == hi:
                result[k] = lo
                break
            width = (hi - lo) / buckets
            b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1))
            hist = sorted(rng.groupBy(b.alias("b")).agg(
                F.count("*").alias("n"), F.min(col).alias("mn"), F.max(col).alias("mx")).collect())
            for row in hist:
                if below + row["n"] > k:
                    break
                below += row["n"]
            if row["mn"] == row["mx"]:
                result[k] = float(row["mn"])
                break
            lo, hi = float(row["mn"]), float(row["mx"])
    return result


def exact_quantile(df: DataFrame, col: str, q: float) -> float:
    """The q quantile, interpolated linearly at position q * (n - 1) (as ``percentile``).

    Count and range come from one pass; the next value after the k-th (for the
    interpolation) from one more: equal to it when ties reach past rank k,
    otherwise the smallest larger value.
    """
    stats = df.agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    n = int(stats["n"])
    if n == 0:
        return float("nan")
    pos = q * (n - 1)
    k = int(math.floor(pos))
    low = kth_smallest(df, col, [k], n, bounds=(float(stats["lo"]), float(stats["hi"])))[k]
    if pos == k or k + 1 >= n:
        return low
    nxt = df.agg(F.count_if(F.col(col) <= F.lit(low)).alias("upto"),
                 F.min(F.when(F.col(col) > F.lit(low), F.col(col))).alias("above")).first()
    high = low if nxt["upto"] > k + 1 else float(nxt["above"])
    return low + (high - low) * (pos - k)


def contamination_flag(scored: DataFrame, score_col: str = "score", contamination: float = 0.05,
                       threshold: float | None = None) -> DataFrame:
    """Add threshold, ``if_anomaly`` (strictly below) and margin = score - threshold."""
    if not 0.0 < contamination < 1.0:
        raise ValueError("contamination must lie in (0, 1)")
    if threshold is None:
        threshold = exact_quantile(scored.select(score_col), score_col, contamination)
    thr = F.lit(float(threshold))
    return (scored.withColumn("threshold", thr)
            .withColumn("if_anomaly", F.col(score_col) < thr)
            .withColumn("margin", F.col(score_col) - thr))


def approx_threshold(scored: DataFrame, score_col: str = "score", contamination: float = 0.05,
                     accuracy: int = 10_000) -> float:
    """Quantile from Spark's Greenwald-Khanna sketch: rank error at most n / accuracy."""
    return float(scored.agg(F.percentile_approx(score_col, contamination, accuracy)).first()[0])
