"""Orderings that make "which row wins" repeatable.

Two rules recur across jobs:

* File order: files apply in order of their landing time, then path. A file missing
  from the landing listing has no landing time and sorts first.
* Among different rows of one file, the greatest by the columns in table order,
  each compared as text, nulls lowest.

Both are encoded as structs so that a single ``max`` aggregate picks the winner.
Spark compares structs field by field with nulls lowest. It sorts rows to find a
group's greatest struct, so rows are first dealt by key (``dealt_by``): each is then
sorted once, in partitions of the shuffle's size, and not also before the shuffle in
a task that holds a whole part of a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(columns: Sequence[str]) -> list[Column]:
    """Each column cast to its text form, for text-order comparison."""
    return [F.col(c).cast("string").alias(f"_t_{c}") for c in columns]


def text_order(columns: Sequence[str]) -> Column:
    """Struct of the columns as text, in the given order: greatest = winning row."""
    return F.struct(*as_text(columns))


def file_order(modified_at: Column, path: Column) -> Column:
    """Struct (landing time, path); an unlisted file has null time and sorts first."""
    return F.struct(modified_at.alias("modified_at"), path.alias("path"))


def with_landing_time(rows: DataFrame, listing: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Attach each row's file landing time (``modified_at``; null when unlisted).

    The listing has one row per object, far fewer than the data rows; the left join
    lets adaptive execution broadcast it when its measured size is small and fall
    back to a shuffle join when it is not.
    """
    files = listing.select(F.col("path").alias("_lf_path"), F.col("modified_at").alias("_lf_modified_at"))
    return rows.join(files, rows[path_col] == files["_lf_path"], "left").drop("_lf_path").withColumnRenamed(
        "_lf_modified_at", "_modified_at"
    )


def winner_struct(order: Sequence[Column], text_columns: Sequence[str], extra: Sequence[str] = ()) -> Column:
    """The struct whose ``max`` picks the winning row: order values, then ``text_columns`` as text.

    Text is both the tie-break and the payload: every supported type (strings,
    numbers, booleans, dates, timestamps) comes back exactly from its text form, so
    no column travels through the shuffle twice. ``extra`` columns that are not
    compared ride along at the end.
    """
    parts = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    parts.append(text_order(text_columns).alias("_text"))
    if extra:
        parts.append(F.struct(*[F.col(c) for c in extra]).alias("_extra"))
    return F.struct(*parts)


def winner_columns(df: DataFrame, best: str, text_columns: Sequence[str], extra: Sequence[str] = ()) -> list[Column]:
    """Columns of the winning row held in struct column ``best``, cast back to their types."""
    types = dict(df.dtypes)
    cols = [F.col(best).getField("_text").getField(f"_t_{c}").cast(types[c]).alias(c) for c in text_columns]
    cols += [F.col(best).getField("_extra").getField(c).alias(c) for c in extra]
    return cols


def dealt_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with all rows of a key in one partition, so that grouping by ``keys`` shuffles and sorts them once.

    The number of partitions is left to the session, and adaptive execution joins small ones.
    """
    return rows.repartition(*[F.col(k) for k in keys])


def pick_greatest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    text_columns: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """One row per key: the ``keep`` columns of the row with the greatest order.

    Rows are compared by the ``order`` columns in sequence, then by ``text_columns``
    as text (nulls lowest), so the survivor never depends on partitioning.
    Output columns: ``keys`` then ``keep`` (key columns are not repeated).
    """
    carried = [c for c in keep if c not in keys]
    shown = [c for c in text_columns if c not in keys]
    extra = [c for c in carried if c not in text_columns]
    best = dealt_by(df, keys).groupBy(*keys).agg(F.max(winner_struct(order, shown, extra)).alias("_best"))
    cols = dict(zip(shown + extra, winner_columns(df, "_best", shown, extra)))
    return best.select(*keys, *[cols[c] for c in carried])
