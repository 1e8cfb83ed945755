"""Registering stored tables in the session catalog so SQL can use them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoreline.spec import TableSpec


class CatalogConflict(Exception):
    """A managed table already holds the name; it is never dropped."""


def register_table(spark: SparkSession, name: str, path: str, spec: TableSpec) -> None:
    """(Re)register an external Parquet table over ``path`` and discover all its partitions.

    Re-registering an external table replaces only catalog metadata; its files and
    those of the old location are left alone. A managed table of the same name is
    refused rather than dropped.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise CatalogConflict(f"A managed table named {name} exists")
        spark.sql(f"DROP TABLE {name}")
    cols = ", ".join(f"`{c}` {t}" for c, t in spec.columns)
    parts = f" PARTITIONED BY (`{spec.partition_by}`)" if spec.partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{parts} LOCATION '{path}'")
    if spec.partition_by:
        spark.catalog.recoverPartitions(name)


def refresh(spark: SparkSession, name: str, spec: TableSpec) -> None:
    """Pick up partitions and files written since registration."""
    if spec.partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("is_partition", T.BooleanType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def describe_tables(spark: SparkSession, specs: dict[str, TableSpec]) -> DataFrame:
    """Columns of registered tables as the catalog reports them, positioned in spec order."""
    rows = []
    for name, spec in specs.items():
        order = {c: i + 1 for i, c in enumerate(spec.names)}
        for col in spark.catalog.listColumns(name):
            rows.append((name, col.name, col.dataType, bool(col.isPartition), order.get(col.name)))
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)
