"""Stored curated tables: partitioned Parquet folders read with a declared schema.

Writes replace a whole table (``overwrite``) or only chosen partitions (dynamic
partition overwrite). A write whose input reads the target folder is staged first
in a sibling folder this run creates, because a static overwrite deletes its own
input before reading it; the staged copy is removed only after the replace.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoreline.session import work_folder
from shoreline.spec import TableSpec


def read_stored(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a stored table with its declared schema (no inference), columns in spec order.

    Partition values come back in the declared type, so '01' stays '01' and a date
    stays a date; an empty or missing table reads as empty with the same schema.
    """
    if not stored_exists(spark, path):
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(path).select(*spec.names)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in shared storage and read back.

    Later steps start from the files, so a lost executor costs none of what came before. Files
    have a known size as well: what is small is sent to the large side of a join.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_path(spark, path)
    return fs.exists(jpath)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder created earlier in this same run."""
    jpath, fs = _hadoop_path(spark, path)
    fs.delete(jpath, True)


def _reads_from(df: DataFrame, path: str) -> bool:
    """Whether any input file of ``df`` lies below ``path`` (URIs compared by host and path)."""
    root = urlparse(path)
    prefix = root.path.rstrip("/") + "/"
    for name in df.inputFiles():
        found = urlparse(name)
        if found.path.startswith(prefix) and (not root.netloc or found.netloc == root.netloc):
            return True
    return False


def _writer(df: DataFrame, partition_by: str | None):
    if partition_by:
        # Rebalance by the partition column: rows of one value go to few files, and
        # adaptive execution splits a value holding a large share of the rows.
        return df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    return df.write


def write_table(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the whole table at ``path`` by ``df`` (one folder per partition value when partitioned)."""
    if _reads_from(df, path):
        staged = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
        _writer(df, partition_by).mode("overwrite").parquet(staged)
        restaged = spark.read.schema(df.schema).parquet(staged).select(*df.columns)
        _writer(restaged, partition_by).mode("overwrite").parquet(path)
        _remove_own_folder(spark, staged)
        return
    _writer(df, partition_by).mode("overwrite").parquet(path)


def add_rows(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Add ``df`` to the table at ``path``, which need not exist yet; no stored row is read or written again."""
    _writer(df.select(*spec.names), spec.partition_by).mode("append").parquet(path)


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    spec: TableSpec,
    touched: Sequence[object] = (),
) -> None:
    """Rewrite the partitions present in ``df``; empty those in ``touched`` that ``df`` leaves without rows.

    ``df`` is computed once and staged (kept until the replace completes), so it may
    read the target itself. Partitions with rows are swapped in by dynamic partition
    overwrite; each touched partition absent from the staged output is overwritten
    with no rows through a temporary catalog entry over the folder, which removes
    its files. Staged partitions are found from the staged folder names, not a scan.
    After a stop in between, ``finish_replace`` does the rest.
    """
    staged = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    _writer(df.select(*spec.names), spec.partition_by).mode("overwrite").parquet(staged)
    # From here on the staged rows are whole; a stop leaves them to ``finish_replace``.
    _mark(spark, f"{staged}/{READY}", "\n".join(_partition_text(v, spec) for v in touched))
    _swap_in(spark, staged, path, spec)
    _remove_own_folder(spark, staged)


READY, DONE = "_READY", "_DONE"


def _mark(spark: SparkSession, file: str, text: str = "") -> None:
    jpath, fs = _hadoop_path(spark, file)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def _marked(spark: SparkSession, file: str) -> list[str]:
    jpath, fs = _hadoop_path(spark, file)
    size = fs.getFileStatus(jpath).getLen()
    stream = fs.open(jpath)
    text = bytes(stream.readNBytes(size)).decode()
    stream.close()
    return text.split("\n") if text else []


def _swap_in(spark: SparkSession, staged: str, path: str, spec: TableSpec) -> None:
    """Put the staged partitions in place, and empty those marked as touched but not staged. Doing it twice changes nothing."""
    restaged = spark.read.schema(spec.schema).parquet(staged).select(*spec.names)
    # Staged files hold one partition each, so they need no shuffle to stay few.
    writer = restaged.write.partitionBy(spec.partition_by) if spec.partition_by else restaged.write
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    present = _staged_values(spark, staged, spec)
    emptied = [v for v in _marked(spark, f"{staged}/{READY}") if v not in present]
    if emptied:
        _empty_partitions(spark, path, spec, [None if v == _NULL_PARTITION else v for v in emptied])


def finish_replace(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Complete a partition replace that a stop cut off, so that no rows are missing from the table at ``path``.

    Call it before the table is read for its next change. The staged copy stays, marked as done.
    """
    jpath, fs = _hadoop_path(spark, f"{path.rstrip('/')}_staging_*")
    for folder in fs.globStatus(jpath) or []:
        staged = folder.getPath().toString()
        if stored_exists(spark, f"{staged}/{READY}") and not stored_exists(spark, f"{staged}/{DONE}"):
            _swap_in(spark, staged, path, spec)
            _mark(spark, f"{staged}/{DONE}")


_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_text(value: object, spec: TableSpec) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _staged_values(spark: SparkSession, staged: str, spec: TableSpec) -> set[str]:
    """Partition values present in a staged folder, read from its ``col=value`` sub-folder names."""
    jpath, fs = _hadoop_path(spark, staged)
    prefix = f"{spec.partition_by}="
    out = set()
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.add(unquote(name[len(prefix):]))
    return out


def _sql_literal(value: object, type_name: str) -> str:
    if value is None:
        return "NULL"
    text = str(value).replace("'", "''")
    if type_name == "date":
        return f"DATE'{text}'"
    if type_name == "string":
        return f"'{text}'"
    return f"CAST('{text}' AS {type_name})"


def _empty_partitions(spark: SparkSession, path: str, spec: TableSpec, values: Sequence[object]) -> None:
    part = spec.partition_by
    name = f"shoreline_replace_{uuid.uuid4().hex[:12]}"
    data_cols = [c for c in spec.names if c != part]
    cols_sql = ", ".join(f"`{c}` {spec.type_of(c)}" for c in spec.names)
    spark.sql(f"CREATE TABLE {name} ({cols_sql}) USING parquet PARTITIONED BY (`{part}`) LOCATION '{path}'")
    try:
        empty_view = f"{name}_none"
        spark.createDataFrame([], T.StructType([spec.schema[c] for c in data_cols])).createOrReplaceTempView(empty_view)
        select = ", ".join(f"`{c}`" for c in data_cols)
        for v in values:
            literal = _sql_literal(v, spec.type_of(part))
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{part}` = {literal}) SELECT {select} FROM {empty_view}")
        spark.catalog.dropTempView(empty_view)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
