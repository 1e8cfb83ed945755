"""The landing zone: its object listing, drop folders and the CSV files they hold.

A listing has one row per object: ``path``, ``size_bytes``, ``modified_at`` and
``header`` (the first line of the object, null for folder markers and empty files).
In production the listing comes from an object-store inventory; here it is a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.spec import SPECS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drop_of(path: Column) -> Column:
    """Drop folder of an object: its path up to and including the last '/'."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def file_name_of(path: Column) -> Column:
    """Object name after the last '/'."""
    return F.substring_index(path, "/", -1)


def drop_stamp(path: Column) -> Column:
    """Drop stamp: the text after 'drop_' up to the next '_'."""
    return F.regexp_extract(path, r"drop_([^_/]*)", 1)


def header_names(header: Column) -> Column:
    """Header names split on ',' exactly (no trimming, case kept)."""
    return F.split(header, ",", -1)


def table_of_file(path: Column) -> Column:
    """Curated table a landed CSV feeds ('products', 'orders', 'order_items'), else null."""
    name = file_name_of(path)
    out = F.lit(None).cast("string")
    for spec in SPECS.values():
        out = F.when(name == spec.file_name, F.lit(spec.name)).otherwise(out)
    return out


def required_names(table: Column) -> Column:
    """Required header names of a table, in declared order, as an array column."""
    out = F.lit(None).cast("array<string>")
    for spec in SPECS.values():
        out = F.when(table == spec.name, F.array(*[F.lit(c) for c in spec.required])).otherwise(out)
    return out


def data_files(listing: DataFrame) -> DataFrame:
    """Listed CSV files that feed a curated table and have a header.

    Adds ``table_name``, ``names`` (header split on ',') and ``required``.
    """
    return (
        listing.where(F.col("header").isNotNull())
        .withColumn("table_name", table_of_file(F.col("path")))
        .where(F.col("table_name").isNotNull())
        .withColumn("names", header_names(F.col("header")))
        .withColumn("required", required_names(F.col("table_name")))
    )


def missing_names(names: Column, required: Column) -> Column:
    """Required names absent from ``names``, in required order."""
    return F.filter(required, lambda r: ~F.array_contains(names, r))


def extra_names(names: Column, required: Column) -> Column:
    """Names not required, in header order."""
    return F.filter(names, lambda n: ~F.array_contains(required, n))
