"""Current and historical versions of keyed rows spread across many landed files.

A sequence of per-file upserts by key (each file's rows replace stored rows with the
same key) leaves, for every key, the row of the last file that carried it. That is
one keyed aggregate over all files at once, so these operators never loop over
files on the driver and never hold one file's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.functions.ordering import dealt_by, file_order, pick_greatest, winner_columns, winner_struct, with_landing_time
from shoreline.spec import TableSpec


def keyed_rows(typed_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows whose key columns are all present."""
    cond = F.lit(True)
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return typed_rows.where(cond)


def rows_per_file(typed_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key and file: among the file's different rows, the greatest as text."""
    return pick_greatest(
        keyed_rows(typed_rows, spec),
        keys=[*spec.keys, "source_file"],
        order=[],
        text_columns=spec.names,
        keep=spec.names,
    )


def current_versions(
    typed_rows: DataFrame,
    listing: DataFrame,
    spec: TableSpec,
    with_versions: bool = False,
) -> DataFrame:
    """Per key, the row of the latest file carrying it.

    Files order by landing time then path, unlisted files first; among different rows
    of the winning file the greatest by the spec columns as text wins. Output:
    ``source_file``, the spec columns and, optionally, ``versions`` (distinct files
    carrying the key).
    """
    rows = with_landing_time(keyed_rows(typed_rows, spec), listing)
    shown = [c for c in spec.names if c not in spec.keys]
    ranked = winner_struct([file_order(F.col("_modified_at"), F.col("source_file"))], shown)
    aggs = [F.max(ranked).alias("_best")]
    if with_versions:
        aggs.append(F.count_distinct("source_file").alias("versions"))
    best = dealt_by(rows, spec.keys).groupBy(*spec.keys).agg(*aggs)
    values = dict(zip(shown, winner_columns(rows, "_best", shown)))
    cols = [F.col("_best._o0.path").alias("source_file")]
    cols += [F.col(c) if c in spec.keys else values[c] for c in spec.names]
    if with_versions:
        cols.append(F.col("versions"))
    return best.select(*cols)
