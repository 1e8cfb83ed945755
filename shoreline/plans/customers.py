"""Scores of customers by their orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.plans.current import CURRENT_ORDERS_CTE, current_orders
from shoreline.session import checkpoint_root

#: Approximate quantiles are off by one row in so many at most.
ACCURACY = 10_000


def fifth_cuts(df: DataFrame, column: str) -> list[Column]:
    """The exact values at one to four fifths of the sorted, non-null ``column``; none for an empty table.

    Approximate quantiles on both sides of each fifth leave a few rows in 10,000 between them.
    Only those are put in order, after the number of smaller ones.
    """
    kind, value = df.schema[column].dataType, F.col(column)

    def literal(v: object) -> Column:
        return F.lit(str(v)).cast(kind)

    near = [min(1.0, max(0.0, k / 5 + side)) for k in range(1, 5) for side in (-2 / ACCURACY, 2 / ACCURACY)]
    bounds, rows = df.agg(F.percentile_approx(value, near, ACCURACY), F.count(value)).first()
    if not rows:
        return []
    ranges = [(literal(low), literal(high)) for low, high in zip(bounds[::2], bounds[1::2])]
    below = df.agg(*(F.count_if(value < low) for low, _ in ranges)).first()
    inside = F.array_compact(F.array(*(F.when(value.between(low, high), F.lit(k)) for k, (low, high) in enumerate(ranges))))
    counted = df.select(F.explode(inside).alias("fifth"), value.alias("value")).groupBy("fifth", "value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("fifth").orderBy("value"))
    wanted = F.get(F.array(*(F.lit(-(-(k + 1) * rows // 5) - b) for k, b in enumerate(below))), F.col("fifth"))
    cuts = counted.withColumn("upto", upto).where(F.col("upto") >= wanted).groupBy("fifth").agg(F.min("value").alias("cut"))
    return [literal(r.cut) for r in cuts.collect()]


def score(df: DataFrame, column: str) -> Column:
    """1 to 5: one more than the whole fifths of all rows that have a smaller value."""
    return sum(((F.col(column) > cut).cast("int") for cut in fifth_cuts(df, column)), F.lit(1))


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Per user: last order, number of orders and revenue, each with its score from 1 to 5.

    Orders without a user or a time are left out; missing amounts count as nothing. Equal values
    share a score, and high scores mean late, many or large.
    """
    checkpoint_root(orders.sparkSession)
    users = orders.where("user_id IS NOT NULL AND order_timestamp IS NOT NULL").groupBy("user_id").agg(
        F.max("order_timestamp").alias("last_order"),
        F.count("*").alias("orders"),
        F.round(F.coalesce(F.sum("total_amount"), F.lit(0.0)), 2).alias("revenue"),
    ).checkpoint()
    return users.select(
        "*",
        score(users, "last_order").alias("recency_score"),
        score(users, "orders").alias("frequency_score"),
        score(users, "revenue").alias("revenue_score"),
    )


def customer_rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they order."""
    return rfm_scores(current_orders(spark, tables))


CUSTOMER_RFM_SCORES_SQL = f"""WITH {CURRENT_ORDERS_CTE}, users AS (
  SELECT user_id, max(order_timestamp) AS last_order, count(*) AS orders, round(coalesce(sum(total_amount), 0), 2) AS revenue
  FROM cur_orders WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM users"""
