"""Daily figures of the stored events, kept up to date load by load.

Two tables lie beside the events: ``daily_figures`` has the counts of each day, and
``first_seen`` the days on which an address may have appeared first. A load rewrites only
the days its events fall on. Both writes can be repeated, so a load that was stopped is
simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import Store, append_events, read_or_empty

FIGURES = "source string, events bigint, critical bigint, auth_failures bigint, addresses bigint, day date"
FIRST_SEEN = "source string, src_ip string, day date"
ALL = "all"


def refresh_daily_figures(store: Store, load: DataFrame) -> DataFrame:
    """Store the events of ``load`` that are new, recount their days and return all ``daily_figures``."""
    load = load.dropDuplicates(["id", "source"]).persist()
    days = [r[0] for r in load.select(F.to_date("timestamp")).distinct().collect()]
    append_events(store, load)
    load.unpersist()
    if days:
        touched = F.col("event_date").isin([d for d in days if d is not None])
        _recount(store, store.events().where(touched | F.col("event_date").isNull() if None in days else touched))
    return daily_figures(store)


def _recount(store: Store, events: DataFrame) -> None:
    """Replace the figures of the days of ``events``, which are all events of these days."""
    count_if = lambda condition: F.count_if(F.coalesce(condition, F.lit(False)))
    # One row per day, source and address first, so no task holds the events of a whole day.
    by_address = events.groupBy(F.col("event_date").alias("day"), "source", "src_ip").agg(
        F.count("*").alias("events"), count_if(F.col("severity") == 5).alias("critical"),
        count_if(F.col("event_type") == "auth_failure").alias("auth_failures"))
    both = by_address.withColumn("source", F.explode(F.array("source", F.lit(ALL)))).persist()
    figures = both.groupBy("day", "source").agg(*[F.sum(c).alias(c) for c in ("events", "critical", "auth_failures")],
                                                F.count_distinct("src_ip").alias("addresses"))
    figures.select("source", "events", "critical", "auth_failures", "addresses", "day").repartition("day").write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store.path("daily_figures"))

    found = both.where("day IS NOT NULL AND src_ip IS NOT NULL").groupBy("source", "src_ip").agg(F.min("day").alias("day"))
    known = first_days(store).withColumnRenamed("day", "known")
    earlier = found.join(known, ["source", "src_ip"], "left").where("known IS NULL OR day < known")
    earlier.select("source", "src_ip", "day").write.mode("append").parquet(store.path("first_seen"))
    both.unpersist()


def first_days(store: Store) -> DataFrame:
    """``source, src_ip, day``: the first day of each address, for each source and for all together."""
    return read_or_empty(store.spark, store.path("first_seen"), FIRST_SEEN).groupBy("source", "src_ip").agg(F.min("day").alias("day"))


def daily_figures(store: Store) -> DataFrame:
    """A row for each day and source, and one with source ``all``; addresses are counted exactly.

    ``addresses_to_date`` counts those of this day and all before it. Events without a time
    have a null day, and no ``addresses_to_date``.
    """
    new = first_days(store).groupBy("source", "day").agg(F.count("*").alias("new"))
    so_far = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = read_or_empty(store.spark, store.path("daily_figures"), FIGURES)
    return figures.join(new, ["source", "day"], "left").select(
        "day", "source", "events", "critical", "auth_failures", "addresses",
        F.when(F.col("day").isNotNull(), F.sum(F.coalesce("new", F.lit(0))).over(so_far)).alias("addresses_to_date"))
