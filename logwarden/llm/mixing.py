"""Mix the sources of a corpus to target weights.

Every document has a fixed 60-bit hash. A source that is to give part of its
words gives the documents whose hash lies below a cut, so a larger budget always
keeps what a smaller one took. The cut is found from histograms: words are
summed by source and leading hash digit, the bucket in which the budget runs
out is the boundary, and only the documents of that bucket are looked at again
with the next digit. Nothing is sorted, and a source's histogram has at most
4,096 rows whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.tables import store

HASH_BITS = 60
DIGIT_BITS = 12


def document_hash(*columns: str | Column) -> Column:
    """The hash that decides when a document is taken, from 0 to 2**60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def source_weights(rows: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``source, source_size, weight``: weights repeat over the sources in code point order, null last.

    The ranking handles one row per source, not per document.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]),
                                                   (nth % len(cycle) + 1).cast("int")))


def targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target``: the words each source is to give, in all as many as there are.

    A source gives at most ``most`` times its words; what it can't give is
    shared out by weight among the others until no source is above its limit.
    """
    limit, weight = F.col("source_size") * F.lit(most), F.col("weight")
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / weights if weights else 0.0
    while True:
        full = limit <= weight * F.lit(level)
        given, left = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, weight))).first()
        if not left or (higher := (total - (given or 0)) / left) <= level:
            break
        level = higher
    return sources.withColumn("target", F.least(limit, weight * F.lit(level)))


def plan_mix(rows: DataFrame, sources: DataFrame, most: float = 3.0) -> DataFrame:
    """For each source its ``target``, the full ``copies`` to take and the hash ``cut`` below which one more is taken.

    ``rows`` has ``source``, ``size`` and ``hash``. Documents of one hash are taken
    or left together, whichever comes closer to the target.
    """
    wanted = targets(sources, most)
    size = F.col("source_size")
    state = store(wanted.select(
        "source", "source_size", "target",
        F.when(size > 0, F.least(F.lit(int(most)), F.floor(F.col("target") / size))).otherwise(0).cast("long").alias("copies"))
        .withColumns({
            "want": F.col("target") - F.col("copies") * size, "below": F.lit(0).cast("long"),
            "prefix": F.lit(0).cast("long"), "words": size,
            "low": F.lit(0).cast("long"), "high": F.lit(2**HASH_BITS).cast("long")}), "mix-targets")
    for shift in range(HASH_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        s, r = state.alias("s"), rows.alias("r")
        inside = r.join(s, F.col("r.source").eqNullSafe(F.col("s.source"))
                        & (F.shiftright("r.hash", shift + DIGIT_BITS) == F.col("s.prefix")))
        buckets = inside.groupBy("s.source", F.shiftright("r.hash", shift).alias("bucket")).agg(
            F.sum("r.size").alias("in_bucket"), F.min("r.hash").alias("first"), F.max("r.hash").alias("last"))
        by_hash = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        b = buckets.withColumn("upto", F.sum("in_bucket").over(by_hash)).alias("b")
        # The boundary: the first bucket with which the source would exceed what is wanted.
        boundary = b.join(s, F.col("b.source").eqNullSafe(F.col("s.source"))) \
            .where(F.col("s.below") + F.col("b.upto") > F.col("s.want")) \
            .groupBy("b.source").agg(F.min(F.struct(
                "b.bucket", (F.col("s.below") + F.col("b.upto") - F.col("b.in_bucket")).alias("below"),
                "b.in_bucket", "b.first", "b.last")).alias("at")).alias("n")
        state = store(s.join(boundary, F.col("s.source").eqNullSafe(F.col("n.source")), "left").select(
            "s.source", "source_size", "target", "copies", "want", F.coalesce("n.at.below", "s.below").alias("below"),
            F.coalesce("n.at.bucket", F.lit(-1).cast("long")).alias("prefix"),
            F.coalesce("n.at.in_bucket", F.lit(0).cast("long")).alias("words"),
            F.coalesce("n.at.first", "s.high").alias("low"), F.coalesce("n.at.last", "s.high").alias("high")), "mix-cuts")
        if state.where("low < high").isEmpty():
            break
    nearer = F.col("want") - F.col("below") > F.col("words") / 2
    return state.select("source", "source_size", "target", "copies", (F.col("low") + nearer.cast("long")).alias("cut"))


def apply_mix(rows: DataFrame, plan: DataFrame, hashed: Column) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times``: how often the mix takes each row.

    Columns of these names are replaced, any others may have any names. Null and empty texts have
    no words; they are taken like others of their hash. No rows give no rows.
    """
    kept = [c for c in rows.columns if c.lower() not in ("source_size", "target", "times")]
    own = rows.select(F.struct(*[rows[c] for c in kept]).alias("_row"), rows["source"].alias("_source"), hashed.alias("_hash"))
    p = plan.select(F.struct(*plan.columns).alias("_plan"))
    return own.join(p, own["_source"].eqNullSafe(p["_plan"]["source"])).select(
        *[F.col("_row")[c].alias(c) for c in kept], F.col("_plan.source_size"), F.col("_plan.target"),
        (F.col("_plan.copies") + (F.col("_hash") < F.col("_plan.cut")).cast("long")).alias("times"))
