"""Cut a corpus into contiguous shards of equal bytes.

Rows keep their stored order: by file, then by row in the file. The files are cut
into runs of rows, and prefix sums over the runs' total bytes tell in which run each
shard begins. Only those few runs are looked into row by row. As a row's number
follows from its file and its place there, the texts themselves are
neither sorted nor shuffled: a last pass numbers the rows and reads off their shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.tables import store, with_place

RUN_ROWS = 1 << 16


def shard_by_bytes(docs: DataFrame, size: Column, shards: int = 16) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    ``size`` is a row's size in bytes as an expression over column names; null counts as 0. A shard
    begins with the first row that starts at or beyond its equal part of all bytes, so
    its bytes differ from that part by less than its longest row. Columns named
    ``shard`` or ``slot`` are replaced. Equal rows are placed one by one, so any number
    of copies spreads over the shards. No rows give no rows.
    """
    placed = with_place(docs)
    # The size is an expression over the table's own columns, which may have any names.
    sized = with_place(docs, F.coalesce(size.cast("long"), F.lit(0).cast("long")))
    sizes = store(sized.select("place.file", "place.nth", F.col("extra").alias("bytes")), "row-bytes")
    if not sizes.groupBy("file").agg(F.count("*").alias("n"), F.max("nth").alias("last")).where("n <= last").isEmpty():
        return shard_by_bytes(store(docs, "filtered-rows"), size, shards)  # some rows of the files aren't asked for

    run = F.floor(F.col("nth") / RUN_ROWS).alias("run")
    before = Window.orderBy("file", "run").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    runs = store(sizes.groupBy("file", run).agg(F.sum("bytes").alias("in_run"), F.count("*").alias("rows")).select(
        "file", "run", "in_run", F.coalesce(F.sum("in_run").over(before), zero).alias("at"),
        F.coalesce(F.sum("rows").over(before), zero).alias("start")), "runs")
    total = max(runs.agg(F.sum("in_run")).first()[0] or 0, 1)

    def shard_at(at: Column) -> Column:
        return F.least(F.lit(shards - 1), F.floor(at * shards / F.lit(total))).cast("int")

    # A shard's first row is the first of its run, or lies in a run that reaches into a further shard.
    open_runs = runs.where(shard_at(F.col("at")) < shard_at(F.col("at") + F.col("in_run")))
    in_run = Window.partitionBy("file", "run").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    looked_into = sizes.withColumn("run", run).join(open_runs, ["file", "run"]).select(
        shard_at(F.col("at") + F.coalesce(F.sum("bytes").over(in_run), zero)).alias("shard"),
        (F.col("start") + F.col("nth") - F.col("run") * RUN_ROWS).alias("nth"))
    firsts = looked_into.union(runs.select(shard_at(F.col("at")), "start")).groupBy("shard").agg(F.min("nth")).collect()

    files = store(runs.where("run = 0").select("file", "start"), "file-starts")
    numbered = placed.join(files, placed["place.file"] == files["file"]).select(
        "row", (F.col("start") + F.col("place.nth")).alias("nth"))
    shard, slot = F.lit(0), F.col("nth")
    for number, first in sorted(firsts):
        shard = F.when(F.col("nth") >= first, number).otherwise(shard)
        slot = F.when(F.col("nth") >= first, F.col("nth") - first).otherwise(slot)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return numbered.select(*kept, shard.cast("int").alias("shard"), slot.alias("slot"))
