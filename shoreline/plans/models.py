"""Models over current orders and lines: reorder prediction and per-user amount anomalies."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.plans.current import current_items, current_orders
from shoreline.session import checkpoint_root

# Timeline split by line date: features of training lines come from lines up to the
# HISTORY_SHARE quantile, training lines run to the TRAIN_SHARE quantile, and later
# lines are held out (their features come from everything before them).
HISTORY_SHARE = 0.5
TRAIN_SHARE = 0.8
FEATURES = [
    "user_lines",
    "user_reorder_rate",
    "product_lines",
    "product_reorder_rate",
    "user_product_lines",
    "days_since_prior",
    "cart_position",
]


def reorder_features(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Features of each line from earlier ``history``: counts and reorder rates per user, product, pair.

    History never contains the lines themselves, so no label leaks into its own
    features. Aggregates are keyed, combined map-side and joined back; lines of
    users or products without history get zeros.
    """
    flag = F.col("reordered").cast("double")
    user = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("_un"), F.sum(flag).alias("_us"))
    product = history.groupBy("product_id").agg(F.count(F.lit(1)).alias("_pn"), F.sum(flag).alias("_ps"))
    pair = history.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("_upn"))
    out = lines.join(user, "user_id", "left").join(product, "product_id", "left").join(pair, ["user_id", "product_id"], "left")

    def count(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    def rate(n, s):
        return F.when(count(n) > 0, F.col(s) / count(n)).otherwise(F.lit(0.0))

    return out.select(
        "user_id",
        "product_id",
        "order_id",
        "id",
        flag.alias("label"),
        count("_un").alias("user_lines"),
        rate("_un", "_us").alias("user_reorder_rate"),
        count("_pn").alias("product_lines"),
        rate("_pn", "_ps").alias("product_reorder_rate"),
        count("_upn").alias("user_product_lines"),
        F.coalesce(F.col("days_since_prior_order").cast("double"), F.lit(-1.0)).alias("days_since_prior"),
        F.coalesce(F.col("add_to_cart_order").cast("double"), F.lit(0.0)).alias("cart_position"),
    )


def reorder_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Train a logistic model on earlier lines, predict the reorder flag of later (held-out) lines.

    Lines split by date into history, training and held-out parts; every line's
    features come only from lines of earlier parts. Returns held-out lines with
    label, reorder probability and prediction.
    """
    lines = current_items(spark, tables).where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("reordered").isNotNull() & F.col("date").isNotNull()
    )
    day = F.unix_date("date")
    cuts = lines.agg(F.percentile_approx(day, [HISTORY_SHARE, TRAIN_SHARE])).first()[0]
    if cuts is None:
        schema = "user_id string, product_id string, order_id string, id string, label double, probability double, prediction double"
        return spark.createDataFrame([], schema)
    first, second = cuts
    checkpoint_root(spark)
    # Training iterates over its rows many times: features are computed once and
    # their lineage cut (a reliable checkpoint), not recomputed per iteration.
    train = reorder_features(lines.where((day > first) & (day <= second)), lines.where(day <= first)).checkpoint()
    test = reorder_features(lines.where(day > second), lines.where(day <= second))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    ).fit(train)
    scored = model.transform(test)
    return scored.select(
        "user_id", "product_id", "order_id", "id", "label",
        vector_to_array("probability")[1].alias("probability"), "prediction",
    )


# Robust outlier rule per user: |amount - median| > LIMIT * 1.4826 * MAD, over users
# with at least MIN_ORDERS orders; a zero MAD flags amounts off the median by more
# than FLAT_SHARE of it.
LIMIT = 3.5
MIN_ORDERS = 3
FLAT_SHARE = 0.5


def amount_outliers(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per order: the user's median amount, median absolute deviation, robust score and flag.

    Two keyed aggregates (median per user, then median deviation per user), each
    combined map-side, so a user with very many orders is summarized, not gathered.
    """
    amounts = orders.where(F.col("user_id").isNotNull() & F.col("total_amount").isNotNull())
    med = amounts.groupBy("user_id").agg(
        F.percentile_approx("total_amount", 0.5, accuracy).alias("user_median"), F.count(F.lit(1)).alias("user_orders")
    )
    dev = amounts.join(med, "user_id").withColumn("_dev", F.abs(F.col("total_amount") - F.col("user_median")))
    mad = dev.groupBy("user_id").agg(F.percentile_approx("_dev", 0.5, accuracy).alias("user_mad"))
    scored = dev.join(mad, "user_id").withColumn(
        "score", F.when(F.col("user_mad") > 0, F.col("_dev") / (1.4826 * F.col("user_mad")))
    )
    flagged = (F.col("user_orders") >= MIN_ORDERS) & F.when(
        F.col("user_mad") > 0, F.col("score") > LIMIT
    ).otherwise(F.col("_dev") > FLAT_SHARE * F.abs(F.col("user_median")))
    return scored.select(
        "order_id", "user_id", "total_amount", "user_orders", "user_median", "user_mad", "score",
        F.coalesce(flagged, F.lit(False)).alias("suspicious"),
    )


def amount_anomaly_model(spark: SparkSession, tables: str) -> DataFrame:
    """Current orders scored against their user's usual amounts; far-off ones flagged as suspicious."""
    return amount_outliers(current_orders(spark, tables))
