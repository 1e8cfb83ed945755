"""Data-quality checks: required columns, nulls, keys, references and counts.

Checks come in two shapes. A *guard* raises (as a load does before writing) and
otherwise returns its input, so it chains with ``df.transform``. A *report*
returns a DataFrame of violations and never raises. Every check over a whole
table is a single aggregate pass, never one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.functions.ordering import dealt_by


class CheckFailed(Exception):
    """A guard found a violation; the message says which."""


def missing_columns_message(missing: Sequence[str]) -> str:
    """'Missing columns: [...]' with the names quoted, in required order."""
    return f"Missing columns: {list(missing)}"


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Raise when ``df`` lacks a required column (exact, case-sensitive); else return it.

    Order and extra columns are ignored. Runs no Spark job.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise CheckFailed(missing_columns_message(missing))
    return df


def not_null_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``failed_column`` (first listed column holding a null, or null) and ``message``.

    All columns are counted in one aggregate; an empty table passes.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    failed = F.lit(None).cast("string")
    for c in reversed(columns):
        failed = F.when(F.col(c) > 0, F.lit(c)).otherwise(failed)
    return counts.select(
        failed.alias("failed_column"),
        F.when(failed.isNotNull(), F.concat(F.lit("Nulls found in column "), failed)).alias("message"),
    )


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Raise 'Nulls found in column <c>' for the first listed column with a null; else return ``df``."""
    row = not_null_report(df, columns).first()
    if row is not None and row["message"] is not None:
        raise CheckFailed(row["message"])
    return df


def null_profile(df: DataFrame) -> DataFrame:
    """One row holding each column's null count under the column's own name."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def null_profile_long(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: ``table_name``, ``column_name``, ``nulls`` and the table's ``rows``."""
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)])
    )
    return wide.select(F.lit(table_name).alias("table_name"), stacked.alias("_c"), "_rows").select(
        "table_name", "_c.column_name", "_c.nulls", F.col("_rows").alias("rows")
    )


def nullability_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per NOT NULL column: ``violations``, ``rows`` and ``passed``; never raises."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_v{i}") for i, c in enumerate(columns)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").alias("violations")) for i, c in enumerate(columns)])
    )
    return wide.select(stacked.alias("_c"), "_rows").select(
        "_c.column_name", "_c.violations", F.col("_rows").alias("rows"), (F.col("_c.violations") == 0).alias("passed")
    )


def primary_key_violations(df: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """Keys that are null or carried by two or more distinct rows (over ``compare``).

    Output: the key, ``rows`` (repeats counted), ``distinct_rows`` and ``problem``
    ('null key' or 'conflicting rows'). Counting distinct rows is a two-level
    aggregate (per key and row, then per key), combined map-side at both levels.
    """
    per_row = df.groupBy(key, F.struct(*[F.col(c) for c in compare]).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col(key).isNull() | (F.col("distinct_rows") >= 2)).select(
        key,
        "rows",
        "distinct_rows",
        F.when(F.col(key).isNull(), F.lit("null key")).otherwise(F.lit("conflicting rows")).alias("problem"),
    )


def orphans(child: DataFrame, parent_keys: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null key has no parent. A null key is not an orphan.

    The distinct child keys are compared first, so a key on very many rows meets the
    parents once; only rows of the few keys without a parent are then picked out.
    """
    keys = child.select(F.col(child_key).alias("_ck")).where(F.col("_ck").isNotNull()).distinct()
    missing = keys.join(parent_keys, keys["_ck"] == parent_keys[parent_key], "left_anti")
    return child.join(missing, F.col(child_key) == F.col("_ck"), "left_semi")


def exact_copies_per_file(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per file with repeated identical rows: ``rows``, ``distinct_rows``, ``extra_copies``.

    Nulls compare equal to nulls (rows are grouped as values). Most rows occur once, so
    they are dealt before they are counted: nothing would be gained by counting earlier.
    """
    per_row = dealt_by(df, df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_row.groupBy(file_col).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_file.where(F.col("rows") > F.col("distinct_rows")).select(
        file_col, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies")
    )
