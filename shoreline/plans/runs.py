"""Jobs over the loader's run log: outcomes, durations and declared row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.timing import instant_seconds, utc_day
from shoreline.sources.landing import read_table
from shoreline.spec import DROP_TABLES


def load_run_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Per table: runs, status counts, retried and never-loaded drops, overwrites."""
    runs = read_table(spark, tables, "load_runs")
    per_prefix = runs.groupBy("table_name", "source_prefix").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "RUNNING").alias("running"),
        F.count_if(F.col("load_mode") == "overwrite").alias("overwrites"),
    )
    return per_prefix.groupBy("table_name").agg(
        F.sum("runs").alias("runs"),
        F.sum("succeeded").alias("succeeded"),
        F.sum("failed").alias("failed"),
        F.sum("running").alias("running"),
        F.count_if(F.col("runs") > 1).alias("retried_prefixes"),
        F.count_if(F.col("succeeded") == 0).alias("never_loaded"),
        F.sum("overwrites").alias("overwrites"),
    )


LOAD_RUN_OUTCOMES_SQL = """
WITH p AS (
  SELECT table_name, source_prefix, count(*) AS runs,
         count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
         count(*) FILTER (WHERE status = 'FAILED') AS failed,
         count(*) FILTER (WHERE status = 'RUNNING') AS running,
         count(*) FILTER (WHERE load_mode = 'overwrite') AS overwrites
  FROM load_runs GROUP BY 1, 2
)
SELECT table_name, sum(runs)::BIGINT AS runs, sum(succeeded)::BIGINT AS succeeded, sum(failed)::BIGINT AS failed,
       sum(running)::BIGINT AS running, count(*) FILTER (WHERE runs > 1) AS retried_prefixes,
       count(*) FILTER (WHERE succeeded = 0) AS never_loaded, sum(overwrites)::BIGINT AS overwrites
FROM p GROUP BY 1
"""


def folder_prefixes(path_col: str = "path") -> F.Column:
    """Every folder prefix of a path (each ending in '/'), for equi-joins on 'starts with'."""
    parts = F.split(F.col(path_col), "/", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")),
    )


def load_run_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Per table and UTC day of start: finished runs, mean/max duration, mean landing-to-load latency.

    Latency is measured from the newest listed object below the run's drop folder;
    "below" is an equi-join on the objects' folder prefixes, not a range join.
    """
    runs = read_table(spark, tables, "load_runs").where(F.col("finished_at").isNotNull())
    listing = read_table(spark, tables, "landing_files")
    newest = (
        listing.select(F.explode(folder_prefixes()).alias("source_prefix"), "modified_at")
        .groupBy("source_prefix")
        .agg(F.max("modified_at").alias("_landed"))
    )
    timed = runs.join(newest, "source_prefix", "left").select(
        "table_name",
        utc_day(F.col("started_at")).alias("day"),
        (instant_seconds(F.col("finished_at")) - instant_seconds(F.col("started_at"))).alias("_duration"),
        (instant_seconds(F.col("started_at")) - instant_seconds(F.col("_landed"))).alias("_latency"),
    )
    return timed.groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("_duration").alias("mean_duration"),
        F.max("_duration").alias("max_duration"),
        F.avg("_latency").alias("mean_latency"),
    )


LOAD_RUN_DURATIONS_SQL = """
WITH r AS (
  SELECT r.table_name, CAST(timezone('UTC', r.started_at) AS DATE) AS day,
         epoch(r.finished_at) - epoch(r.started_at) AS duration,
         epoch(r.started_at) - epoch((SELECT max(modified_at) FROM landing_files l WHERE starts_with(l.path, r.source_prefix))) AS latency
  FROM load_runs r WHERE r.finished_at IS NOT NULL
)
SELECT table_name, day, count(*) AS runs, avg(duration) AS mean_duration, max(duration) AS max_duration,
       avg(latency) AS mean_latency
FROM r GROUP BY 1, 2
"""


def row_count_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per load run: rows its sender declared against rows its file actually holds."""
    runs = read_table(spark, tables, "load_runs")
    counts = None
    for table_name, drop_table in DROP_TABLES.items():
        part = (
            read_table(spark, tables, drop_table)
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("actual"))
            .withColumn("_table", F.lit(table_name))
        )
        counts = part if counts is None else counts.unionByName(part)
    run_file = F.concat(F.col("source_prefix"), F.col("table_name"), F.lit(".csv"))
    joined = runs.join(
        counts, (run_file == counts["source_file"]) & (runs["table_name"] == counts["_table"]), "left"
    )
    actual = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("unknown"))
        .when(F.col("declared_rows") == actual, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "load_id", runs["table_name"], F.col("declared_rows").alias("declared"), actual.alias("actual"), status.alias("status")
    )


ROW_COUNT_CHECK_SQL = """
WITH c AS (
  SELECT 'products' AS t, source_file, count(*) AS n FROM product_drops GROUP BY 2
  UNION ALL SELECT 'orders', source_file, count(*) FROM order_drops GROUP BY 2
  UNION ALL SELECT 'order_items', source_file, count(*) FROM order_item_drops GROUP BY 2
)
SELECT r.load_id, r.table_name, r.declared_rows AS declared, coalesce(c.n, 0)::BIGINT AS actual,
       CASE WHEN r.declared_rows IS NULL THEN 'unknown' WHEN r.declared_rows = coalesce(c.n, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM load_runs r LEFT JOIN c ON c.t = r.table_name AND c.source_file = r.source_prefix || r.table_name || '.csv'
"""
