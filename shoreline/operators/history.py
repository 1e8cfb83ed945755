"""Change history of keyed rows across landed files and load runs.

The unit of history is a key's row per file (see
:func:`shoreline.operators.versions.rows_per_file`). A key occurs in at most one
row per file, so the per-key windows below are bounded by the number of files that
carry the key, not by the number of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.functions.ordering import pick_greatest


def file_sequence(per_file: DataFrame, listing: DataFrame, key: str) -> DataFrame:
    """Attach landing time and the previous file's row (``_prev``) per key, in file order.

    File order is landing time then path, unlisted files first.
    """
    files = listing.select(F.col("path").alias("_path"), F.col("modified_at").alias("_modified_at"))
    timed = per_file.join(files, per_file["source_file"] == files["_path"], "left").drop("_path")
    w = Window.partitionBy(key).orderBy(F.col("_modified_at").asc_nulls_first(), F.col("source_file").asc())
    values = [c for c in per_file.columns if c not in (key, "source_file")]
    return timed.withColumn("_prev", F.lag(F.struct(*[F.col(c) for c in values])).over(w)).withColumn(
        "_seq", F.row_number().over(w)
    )


def change_feed(per_file: DataFrame, listing: DataFrame, key: str, compared: Sequence[str]) -> DataFrame:
    """One row per key and file: 'insert', 'update' or 'unchanged', with changed column names.

    Values are compared null-safely with the key's row in its previous file.
    """
    seq = file_sequence(per_file, listing, key)
    diffs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_prev").getField(c)), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_seq") == 1, F.lit("insert"))
        .when(F.size(diffs) > 0, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    changed = F.when(change == "update", diffs).otherwise(F.array().cast("array<string>"))
    return seq.withColumn("change", change).withColumn("changed_columns", changed)


def validity_intervals(feed: DataFrame, key: str) -> DataFrame:
    """Type-2 history: each insert or update from a listed file valid until the key's next one."""
    versions = feed.where(F.col("change").isin("insert", "update") & F.col("_modified_at").isNotNull())
    w = Window.partitionBy(key).orderBy(F.col("_modified_at").asc(), F.col("source_file").asc())
    return (
        versions.withColumn("valid_from", F.col("_modified_at"))
        .withColumn("valid_to", F.lead("_modified_at").over(w))
        .withColumn("current", F.col("valid_to").isNull())
    )


def apply_loads(rows: DataFrame, runs: DataFrame, key: str, columns: Sequence[str], file_suffix: str) -> DataFrame:
    """Replay successful loads: per key the row of the latest load (by ``load_id``) carrying it.

    ``runs`` holds the loads to apply (already limited to the wanted window); each
    applies the rows whose ``source_file`` is its ``source_prefix`` + ``file_suffix``.
    Within a load the greatest row by ``columns`` as text wins.
    """
    applied = runs.select("load_id", F.concat(F.col("source_prefix"), F.lit(file_suffix)).alias("_file"))
    joined = rows.join(applied, rows["source_file"] == applied["_file"])
    return pick_greatest(joined, [key], [F.col("load_id")], columns, [*columns, "load_id"])
