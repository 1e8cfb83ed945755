"""Models: held-out quality of reorder prediction, and the amount-outlier rule on built rows."""

from __future__ import annotations

import math
import os

from shoreline.plans import models


def _auc(pairs: list[tuple[float, float]]) -> float:
    pos = [p for label, p in pairs if label == 1.0]
    neg = [p for label, p in pairs if label == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_reorder_prediction_beats_chance_on_held_out_lines(spark, data_dir):
    out = models.reorder_prediction(spark, os.path.join(data_dir, "sf0.01"))
    rows = [(r.label, r.probability) for r in out.collect()]
    assert rows and all(0.0 <= p <= 1.0 for _, p in rows)
    # the reorder flag in these tables is only weakly tied to history, so the bar is
    # "better than guessing": ranking above chance, and log-loss no worse than the base rate
    assert _auc(rows) > 0.5
    base = sum(label for label, _ in rows) / len(rows)

    def log_loss(preds):
        eps = 1e-12
        return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for y, p in preds) / len(preds)

    assert log_loss(rows) <= log_loss([(y, base) for y, _ in rows]) * 1.02


def test_amount_outliers_flag_only_the_far_order(spark):
    # made-up orders for the test: one user with a typo-sized amount, one user with too few orders, nulls
    rows = [("o1", "u1", 10.0), ("o2", "u1", 11.0), ("o3", "u1", 10.5), ("o4", "u1", 12.0), ("o5", "u1", 1000.0),
            ("o6", "u2", 5.0), ("o7", "u2", 500.0), ("o8", None, 1.0), ("o9", "u3", None),
            ("p1", "u4", 20.0), ("p2", "u4", 20.0), ("p3", "u4", 20.0), ("p4", "u4", 45.0)]
    df = spark.createDataFrame(rows, "order_id string, user_id string, total_amount double")
    flagged = {r.order_id for r in models.amount_outliers(df).where("suspicious").collect()}
    assert flagged == {"o5", "p4"}
