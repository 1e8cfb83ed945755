"""Audit copies of ingested raw files under a UTC stamp folder.

The manifest keeps every listed object except folder markers (zero-byte files
included) with its archive path: ``archive/<stamp>/`` plus the path below the
landing root. Contents go to an archive table partitioned by stamp, appended, so
each run adds one partition and source files stay where they are.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.sources.csv import relative_path

# Folder stamp of an archive run: UTC time as yyyy-MM-dd_HH-mm-ss.
STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"


def stamp_of(run_time: dt.datetime) -> str:
    """The archive folder stamp of a run time (converted to UTC)."""
    return run_time.astimezone(dt.timezone.utc).strftime(STAMP_FORMAT)


def manifest(listing: DataFrame, stamp: str, landing_root: str = "landing/", archive_root: str = "archive/") -> DataFrame:
    """One row per archived object: ``source_path``, ``archive_path``, ``size_bytes``."""
    objects = listing.where(~F.col("path").endswith("/"))
    below = F.when(
        F.col("path").startswith(landing_root), F.expr(f"substring(path, {len(landing_root) + 1})")
    ).otherwise(F.col("path"))
    return objects.select(
        F.col("path").alias("source_path"),
        F.concat(F.lit(f"{archive_root}{stamp}/"), below).alias("archive_path"),
        "size_bytes",
    )


def archive_rows(files: DataFrame, tables: list[DataFrame], stamp: str, table_path: str) -> None:
    """Append archived files with their raw rows to the archive table, partitioned by stamp.

    ``files`` is a manifest (``source_path``, ``archive_path``, ``size_bytes``); ``tables``
    hold raw rows with ``source_file``. Each row is kept as its JSON text. A file without
    rows, an empty or stray one, has an entry with a null row.
    """
    lines = [
        t.select("source_file", F.to_json(F.struct(*[c for c in t.columns if c != "source_file"]), {"ignoreNullFields": "false"}).alias("row_json"))
        for t in tables
    ]
    rows = reduce(DataFrame.union, lines)
    copied = files.join(rows, files["source_path"] == rows["source_file"], "left").select(
        "source_path", "archive_path", "size_bytes", "row_json", F.lit(stamp).alias("archived_at")
    )
    copied.write.mode("append").partitionBy("archived_at").parquet(table_path)


def archive_files(spark: SparkSession, files: DataFrame, landing_root: str, stamp: str, table_path: str) -> None:
    """Append the bytes of archived files, read from ``landing_root`` + path, with their SHA-256.

    ``files`` is a manifest. Spark reads the files in parallel, each whole in one row, so a file
    must be below 2 GB. An object that Spark takes for a marker (its name starts with ``_`` or
    ``.``) has no content here, unless it is empty. Source files stay where they are.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_root)
    found = found.select(relative_path(F.col("path"), landing_root).alias("source_path"), "content")
    content = F.coalesce("content", F.when(F.col("size_bytes") == 0, F.lit(b"")))
    copied = files.join(found, "source_path", "left").select(
        "source_path", "archive_path", "size_bytes", content.alias("content"), F.sha2(content, 256).alias("sha256"), F.lit(stamp).alias("archived_at")
    )
    copied.write.mode("append").partitionBy("archived_at").parquet(table_path)
