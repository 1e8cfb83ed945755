"""Quarantine, redelivery, skew, approximate-count and consistency reports over raw drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.functions.cleaning import trim_blanks
from shoreline.functions.timing import wall_seconds
from shoreline.operators.quarantine import split_valid, with_reasons
from shoreline.operators.sequence import previous_in_order
from shoreline.plans.current import CURRENT_ORDERS_CTE, current_orders, typed_drops
from shoreline.plans.raw_checks import RAW_ORDER_COLUMNS
from shoreline.plans.sql_rules import clean_sql, typed_select_sql, typed_sql
from shoreline.session import work_folder
from shoreline.sources.landing import drop_stamp, read_table
from shoreline.spec import ORDER_ITEMS, ORDERS


def judged_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw order row, typed, with the reason it is rejected (null when valid)."""
    raw = read_table(spark, tables, "order_drops").select(*RAW_ORDER_COLUMNS)
    return with_reasons(raw, read_table(spark, tables, "landing_files"), ORDERS)


def split_and_store(rows: DataFrame, folder: str) -> DataFrame:
    """Write the valid rows to ``<folder>/load`` and the rejected ones, with their reason, to ``<folder>/quarantine``; return all of them."""
    valid, rejected = split_valid(rows)
    valid.write.parquet(f"{folder}/load")
    rejected.write.parquet(f"{folder}/quarantine")
    read = rows.sparkSession.read
    stored = read.schema(valid.schema).parquet(f"{folder}/load").withColumn("reason", F.lit(None).cast("string"))
    return stored.unionByName(read.schema(rejected.schema).parquet(f"{folder}/quarantine"))


def clean_and_reject(spark: SparkSession, tables: str) -> DataFrame:
    """Store valid order rows for the load and rejected ones in quarantine; return every row with its reason."""
    return split_and_store(judged_orders(spark, tables), work_folder(spark, "clean_and_reject"))


_REQUIRED_ORDER_NAMES = ", ".join(f"'{c}'" for c in ORDERS.required)
_REASON_SQL = f"""
WITH r AS (SELECT d.*, lf.header FROM order_drops d LEFT JOIN landing_files lf ON lf.path = d.source_file)
SELECT source_file, {', '.join(f'{typed_sql(c, t)} AS {c}' for c, t in ORDERS.columns)},
  CASE WHEN {clean_sql('order_id')} IS NULL THEN 'null key'
       {' '.join(f"WHEN {clean_sql(c)} IS NOT NULL AND {typed_sql(c, t)} IS NULL THEN 'bad {c}'" for c, t in ORDERS.columns if t != 'string')}
       WHEN header IS NOT NULL AND NOT list_has_all(string_split(header, ','), [{_REQUIRED_ORDER_NAMES}]) THEN 'missing column'
  END AS reason
FROM r"""

CLEAN_AND_REJECT_SQL = _REASON_SQL


def quarantine_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per order file and rejection reason: rejected rows, the file's rows and their share."""
    rows = judged_orders(spark, tables)
    file_rows = rows.groupBy(F.col("source_file").alias("_f")).agg(F.count(F.lit(1)).alias("file_rows"))
    rejected = rows.where(F.col("reason").isNotNull()).groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    joined = rejected.join(file_rows, rejected["source_file"] == file_rows["_f"])
    return joined.select(
        "source_file", "reason", "rejected", "file_rows", (F.col("rejected") / F.col("file_rows")).alias("share")
    )


QUARANTINE_SUMMARY_SQL = f"""WITH q AS ({_REASON_SQL}),
f AS (SELECT source_file, count(*) AS file_rows FROM order_drops GROUP BY 1),
r AS (SELECT source_file, reason, count(*) AS rejected FROM q WHERE reason IS NOT NULL GROUP BY 1, 2)
SELECT r.source_file, r.reason, r.rejected, f.file_rows, r.rejected / f.file_rows AS share
FROM r JOIN f ON f.source_file = r.source_file"""


def redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of order files with the same multiset of rows (a replayed drop), original first.

    Files are grouped by a content fingerprint (row count, distinct rows and two
    independent sums of per-row hashes with multiplicity); only files sharing a
    fingerprint are paired, and every pair is then verified row by row, so the
    result is exact and no file is compared with files of other content.
    """
    value_cols = ORDERS.names
    rows = read_table(spark, tables, "order_drops").select(*RAW_ORDER_COLUMNS)
    row_key = F.to_json(F.struct(*[F.col(c) for c in value_cols]), {"ignoreNullFields": "false"})
    per_row = rows.groupBy("source_file", row_key.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    h1 = F.xxhash64(F.col("_row"), F.col("_n")).cast("decimal(38,0)")
    h2 = F.hash(F.lit("second"), F.col("_row"), F.col("_n")).cast("decimal(38,0)")
    prints = per_row.groupBy("source_file").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_distinct"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    a = prints.select(*[F.col(c).alias(f"a{c}") for c in prints.columns])
    b = prints.select(*[F.col(c).alias(f"b{c}") for c in prints.columns])
    same = [F.col(f"a{c}") == F.col(f"b{c}") for c in ("rows", "_distinct", "_h1", "_h2")]
    cond = same[0] & same[1] & same[2] & same[3] & (F.col("asource_file") < F.col("bsource_file"))
    pairs = a.join(b, cond).select(F.col("asource_file").alias("_a"), F.col("bsource_file").alias("_b"), F.col("arows").alias("rows"))
    left = pairs.join(per_row.withColumnRenamed("_n", "_na"), F.col("_a") == F.col("source_file")).drop("source_file")
    right = pairs.select("_a", "_b").join(per_row.withColumnRenamed("_n", "_nb"), F.col("_b") == F.col("source_file")).drop(
        "source_file"
    )
    matched = left.join(right, ["_a", "_b", "_row"], "full_outer")
    bad = matched.where(F.col("_na").isNull() | F.col("_nb").isNull() | (F.col("_na") != F.col("_nb"))).select("_a", "_b")
    verified = pairs.join(bad.distinct(), ["_a", "_b"], "left_anti")
    stamp_a, stamp_b = drop_stamp(F.col("_a")), drop_stamp(F.col("_b"))
    a_first = (stamp_a < stamp_b) | ((stamp_a == stamp_b) & (F.col("_a") < F.col("_b")))
    return verified.select(
        F.when(a_first, F.col("_a")).otherwise(F.col("_b")).alias("original"),
        F.when(a_first, F.col("_b")).otherwise(F.col("_a")).alias("copy"),
        "rows",
    )


REDELIVERED_FILES_SQL = f"""
WITH c AS (SELECT source_file, {', '.join(ORDERS.names)}, count(*) AS n FROM order_drops GROUP BY ALL),
f AS (SELECT source_file, sum(n) AS rows FROM c GROUP BY 1),
p AS (SELECT a.source_file AS fa, b.source_file AS fb, a.rows FROM f a JOIN f b ON a.rows = b.rows AND a.source_file < b.source_file),
m AS (SELECT p.fa, p.fb,
        (SELECT count(*) FROM (
           SELECT {', '.join(ORDERS.names)}, n FROM c WHERE c.source_file = p.fa
           EXCEPT ALL SELECT {', '.join(ORDERS.names)}, n FROM c WHERE c.source_file = p.fb)) AS d1,
        (SELECT count(*) FROM (
           SELECT {', '.join(ORDERS.names)}, n FROM c WHERE c.source_file = p.fb
           EXCEPT ALL SELECT {', '.join(ORDERS.names)}, n FROM c WHERE c.source_file = p.fa)) AS d2,
        p.rows
      FROM p),
s AS (SELECT fa, fb, rows, regexp_extract(fa, 'drop_([^_/]*)', 1) AS sa, regexp_extract(fb, 'drop_([^_/]*)', 1) AS sb
      FROM m WHERE d1 = 0 AND d2 = 0)
SELECT CASE WHEN sa < sb OR (sa = sb AND fa < fb) THEN fa ELSE fb END AS original,
       CASE WHEN sa < sb OR (sa = sb AND fa < fb) THEN fb ELSE fa END AS copy, rows
FROM s"""

SKEW_COLUMNS = ["product_id", "user_id", "order_id"]


def key_skew_report(spark: SparkSession, tables: str, top: int = 5) -> DataFrame:
    """Per key column of the raw order lines, the ``top`` most frequent trimmed values and their share.

    One scan stacks the three columns; counts are combined map-side; the top values
    per column come from a row-number limit that Spark applies before the shuffle
    as well as after it, so no column's distinct values gather in one task.
    """
    rows = read_table(spark, tables, "order_item_drops")
    stacked = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), trim_blanks(F.col(c)).alias("value")) for c in SKEW_COLUMNS])).alias("_s")
    ).select("_s.column_name", "_s.value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy(F.col("column_name").alias("_c")).agg(F.sum("rows").alias("_total"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    best = counts.where(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    joined = best.join(totals, best["column_name"] == totals["_c"])
    return joined.select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


KEY_SKEW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
           CAST(row_number() OVER (ORDER BY count(*) DESC, v) AS INTEGER) AS rank, v AS value, count(*) AS rows,
           count(*) / (SELECT count(*) FROM order_item_drops) AS share
         FROM (SELECT regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g') AS v FROM order_item_drops) WHERE v IS NOT NULL
         GROUP BY v QUALIFY rank <= 5)"""
    for c in SKEW_COLUMNS
)


def approx_distinct_users_daily(spark: SparkSession, tables: str, lg_k: int = 14) -> DataFrame:
    """Per date of the cleaned order lines: a HyperLogLog sketch estimate of distinct users.

    Each task keeps one fixed-size sketch per date (2^``lg_k`` buckets, relative
    standard error about 0.8% at the default), merged after the shuffle; small
    counts stay exact because the sketch lists values until it fills.
    """
    items = typed_drops(spark, tables, ORDER_ITEMS).where(F.col("date").isNotNull())
    sketches = items.groupBy("date").agg(F.hll_sketch_agg("user_id", lg_k).alias("_sketch"))
    return sketches.select("date", F.hll_sketch_estimate("_sketch").alias("users"))


APPROX_DISTINCT_USERS_DAILY_EXACT_SQL = f"""WITH t AS ({typed_select_sql(ORDER_ITEMS, 'order_item_drops')})
SELECT date, count(DISTINCT user_id) AS users FROM t WHERE date IS NOT NULL GROUP BY 1"""


#: Products above this share of all lines are reported.
HEAVY_SHARE = 0.0075


def approx_heavy_products(spark: SparkSession, tables: str) -> DataFrame:
    """Products on more than 0.75% of raw order lines, with their exact number of lines."""
    rows = read_table(spark, tables, "order_item_drops").select(trim_blanks(F.col("product_id")).alias("product_id"))
    counts = rows.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count("*").alias("rows_estimate"))
    total = counts.agg(F.sum("rows_estimate").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("rows_estimate") > HEAVY_SHARE * F.col("_total")).drop("_total")


APPROX_HEAVY_PRODUCTS_EXACT_SQL = """
SELECT v AS product_id, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT regexp_replace(product_id, '^[ \\t]+|[ \\t]+$', '', 'g') AS v FROM order_item_drops) WHERE v IS NOT NULL GROUP BY v"""


def prior_order_gap_check(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines whose sent days-since-prior-order differs from the user's actual gap (capped at 30).

    Each order's previous order of the same user comes from a range-partitioned
    lag, so a user with a very large share of all orders is spread over many tasks.
    """
    orders = current_orders(spark, tables).where(F.col("user_id").isNotNull() & F.col("order_timestamp").isNotNull())
    secs = orders.select("order_id", "user_id", "order_timestamp", wall_seconds(F.col("order_timestamp")).alias("_secs"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = previous_in_order(secs, "user_id", ["order_timestamp", "order_id"], ["_secs"], parts)
    days = F.floor((F.col("_secs") - F.col("prev__secs")) / 86400.0)
    # A first order has no gap; `least` alone would skip the null and give 30.
    gaps = ordered.select(F.col("order_id").alias("_oid"), F.when(days.isNotNull(), F.least(days, F.lit(30))).cast("int").alias("computed"))
    items = typed_drops(spark, tables, ORDER_ITEMS).where(F.col("order_id").isNotNull())
    joined = items.join(gaps, items["order_id"] == gaps["_oid"])
    return joined.where(~F.col("days_since_prior_order").eqNullSafe(F.col("computed"))).select(
        "source_file", "id", "order_id", F.col("days_since_prior_order").alias("sent"), "computed"
    )


PRIOR_ORDER_GAP_CHECK_SQL = f"""WITH {CURRENT_ORDERS_CTE},
d AS (SELECT order_id, floor((epoch(order_timestamp) - lag(epoch(order_timestamp)) OVER (PARTITION BY user_id
             ORDER BY order_timestamp, order_id)) / 86400) AS days
      FROM cur_orders WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL),
g AS (SELECT order_id, CASE WHEN days IS NOT NULL THEN CAST(least(days, 30) AS INTEGER) END AS computed FROM d),
i AS ({typed_select_sql(ORDER_ITEMS, 'order_item_drops')})
SELECT i.source_file, i.id, i.order_id, i.days_since_prior_order AS sent, g.computed
FROM i JOIN g ON g.order_id = i.order_id WHERE i.days_since_prior_order IS DISTINCT FROM g.computed"""
