"""Loading drops as they become complete.

The listing of landed objects arrives as a stream. Streaming state holds, for each drop, which
of its three files are there; once all are, the drop's files are loaded into the curated tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.cleaning import cast_to_schema
from shoreline.plans.loads import file_verdicts
from shoreline.session import checkpoint_root
from shoreline.sources.landing import drop_of, table_of_file
from shoreline.sources.tables import stored_exists
from shoreline.spec import SPECS, TableSpec
from shoreline.streaming.ingest import merge_newer, newest_per_key

REPORT_SCHEMA = "drop string, ready_at timestamp, loaded array<string>, rows_loaded bigint"


def ready_drops(listing: DataFrame) -> DataFrame:
    """Per drop of a listing stream: ``ready_at``, when the last of its three files landed; null while one is missing."""
    files = listing.withColumn("_table", table_of_file(F.col("path"))).where("_table IS NOT NULL")
    seen = [F.max(F.when(F.col("_table") == name, F.col("modified_at"))).alias(name) for name in SPECS]
    held = files.groupBy(drop_of(F.col("path")).alias("drop")).agg(*seen)
    complete = F.lit(True)
    for name in SPECS:
        complete = complete & F.col(name).isNotNull()
    return held.select("drop", F.when(complete, F.greatest(*SPECS)).alias("ready_at"))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per loaded drop, with the micro-batch that loaded it."""
    if not stored_exists(spark, path):
        return spark.createDataFrame([], f"{REPORT_SCHEMA}, _batch int")
    return spark.read.schema(f"{REPORT_SCHEMA}, _batch int").parquet(path)


def load_ready_drops(
    spark: SparkSession, listing: DataFrame, inventory: DataFrame, rows_of: Callable[[TableSpec, DataFrame], DataFrame], folder: str, checkpoint: str
) -> DataFrame:
    """Load every drop that is complete by now, each once; returns the report of all drops loaded so far.

    ``listing`` is a stream of landed objects (path, modified_at), ``inventory`` the same objects
    with their headers. ``rows_of`` gives the raw rows of a table's files (path). In a drop,
    products load first, then orders, then order items; the first refused file stops it. Later
    drops replace the rows of earlier ones, so neither batches nor replays change the tables.
    """
    report = f"{folder}/drop_report"

    def load(batch: DataFrame, batch_id: int) -> None:
        done = read_report(spark, report).where(F.col("_batch") != batch_id)
        ready = batch.where("ready_at IS NOT NULL").join(done, "drop", "left_anti").checkpoint()
        if ready.isEmpty():
            return
        going = ready.withColumn("loaded", F.array().cast("array<string>")).withColumn("rows_loaded", F.lit(0).cast("long"))
        for step, spec in enumerate(SPECS.values()):
            files = going.where(F.size("loaded") == step).select("drop", "ready_at", F.concat("drop", F.lit(spec.file_name)).alias("path"))
            rows = cast_to_schema(rows_of(spec, files.select("path")), spec).checkpoint()
            accepted = file_verdicts(rows, inventory.join(files, "path", "left_semi"), spec).where("accepted").select("path")
            taken = files.join(accepted, "path")
            timed = rows.join(taken.select(F.col("path").alias("source_file"), F.col("ready_at").alias("_modified_at")), "source_file")
            merge_newer(spark, f"{folder}/{spec.name}", newest_per_key(timed.withColumnRenamed("source_file", "_source_file"), spec), spec)
            counts = rows.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("_rows"))
            now = taken.join(counts, "path", "left").select("drop", F.coalesce("_rows", F.lit(0)).alias("_rows"), F.lit(True).alias("_taken"))
            going = going.join(now, "drop", "left").select(
                "drop",
                "ready_at",
                F.when(F.col("_taken"), F.array_append("loaded", F.lit(spec.name))).otherwise(F.col("loaded")).alias("loaded"),
                (F.col("rows_loaded") + F.coalesce("_rows", F.lit(0))).alias("rows_loaded"),
            ).checkpoint()
        (
            going.withColumn("_batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(report)
        )

    checkpoint_root(spark)
    query = ready_drops(listing).writeStream.outputMode("update").foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_report(spark, report).drop("_batch")
