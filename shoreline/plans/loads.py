"""Table loads: validate each landed file, clean and type it, deduplicate, upsert, store.

A load applies files one after another: a file is refused whole when it is not in
the landing listing, its header lacks a required column, or one of its rows has a
null key after cleaning; an accepted file keeps one row per key and upserts them.
Applied in order, those upserts leave each key with the row of the last accepted
file carrying it, which is what :func:`fold_batches` computes in one keyed
aggregate over all accepted files. No file is looped over on the driver, and rows
are dealt by key, so that a large file spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.functions.cleaning import cast_to_schema, trim_blanks
from shoreline.functions.ordering import dealt_by, winner_columns, winner_struct
from shoreline.operators.merge import upsert_table
from shoreline.operators.versions import keyed_rows
from shoreline.plans.sql_rules import text_sql, trim_sql, typed_select_sql
from shoreline.session import work_folder
from shoreline.sources.landing import data_files, missing_names, read_table
from shoreline.sources.tables import read_stored, write_table
from shoreline.spec import DROP_TABLES, ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec


def file_verdicts(typed_rows: DataFrame, listing: DataFrame, spec: TableSpec) -> DataFrame:
    """Per landed file of the table: ``path``, ``modified_at``, ``header_ok``, ``null_key``, ``accepted``.

    Files with rows but no listing entry are refused; so are listed files whose header
    lacks a required name or that hold a row with a null key after cleaning.
    """
    files = data_files(listing).where(F.col("table_name") == spec.name).select(
        "path", "modified_at", (F.size(missing_names(F.col("names"), F.col("required"))) == 0).alias("header_ok")
    )
    null_key = None
    for k in spec.keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    per_file = typed_rows.groupBy(F.col("source_file").alias("_file")).agg(F.max(null_key).alias("null_key"))
    joined = files.join(per_file, files["path"] == per_file["_file"], "left")
    return joined.select(
        "path",
        "modified_at",
        "header_ok",
        F.coalesce(F.col("null_key"), F.lit(False)).alias("null_key"),
        (F.col("header_ok") & ~F.coalesce(F.col("null_key"), F.lit(False))).alias("accepted"),
    )


def fold_batches(typed_rows: DataFrame, batch_order: DataFrame, spec: TableSpec, place: Sequence[Column] = ()) -> DataFrame:
    """Apply accepted batches in order: per key, the row of the last batch carrying it.

    ``batch_order`` has ``path`` and ``_order`` (a comparable column; greater applies
    later) for the accepted files only. Within a batch, the last row by ``place`` is the one
    kept by deduplication, then the greatest by the spec columns as text.
    """
    rows = keyed_rows(typed_rows, spec).join(batch_order, F.col("source_file") == F.col("path"))
    shown = [c for c in spec.names if c not in spec.keys]
    best = dealt_by(rows, spec.keys).groupBy(*spec.keys).agg(F.max(winner_struct([F.col("_order"), *place], shown)).alias("_best"))
    values = dict(zip(shown, winner_columns(rows, "_best", shown)))
    return best.select(*[F.col(c) if c in spec.keys else values[c] for c in spec.names])


def landing_order(verdicts: DataFrame) -> DataFrame:
    """Accepted files ordered by landing time, then path.

    Every row of a file carries its order. So a path stands in it as its place among the files of the same time.
    """
    place = F.row_number().over(Window.partitionBy("modified_at").orderBy("path"))
    return verdicts.where("accepted").select("path", F.struct("modified_at", place.alias("place")).alias("_order"))


def load_files(
    spark: SparkSession,
    raw_rows: DataFrame,
    listing: DataFrame,
    spec: TableSpec,
    path: str,
    batch_order: DataFrame | None = None,
) -> DataFrame:
    """Load landed files into the stored table at ``path`` and return the stored table.

    ``raw_rows`` are the files' rows as a header-driven CSV reader yields them (all
    strings plus ``source_file``). An existing table is upserted (only touched
    partitions are rewritten); a missing one is written whole, partitioned.
    """
    typed = cast_to_schema(raw_rows.select("source_file", *[c for c in spec.names if c in raw_rows.columns]), spec)
    order = batch_order if batch_order is not None else landing_order(file_verdicts(typed, listing, spec))
    current = fold_batches(typed, order, spec)
    if read_stored(spark, path, spec).limit(1).count():
        upsert_table(spark, path, current, spec)
    else:
        write_table(spark, current, path, spec.partition_by)
    return read_stored(spark, path, spec)


def _load(spark: SparkSession, tables: str, spec: TableSpec) -> DataFrame:
    path = f"{work_folder(spark, 'load_' + spec.name)}/{spec.name}"
    raw = read_table(spark, tables, DROP_TABLES[spec.name])
    return load_files(spark, raw, read_table(spark, tables, "landing_files"), spec, path)


def load_products(spark: SparkSession, tables: str) -> DataFrame:
    """Curated products: every accepted products file upserted by product_id, partitioned by department_id."""
    return _load(spark, tables, PRODUCTS)


def load_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Curated orders: every accepted orders file upserted by order_id, partitioned by date."""
    return _load(spark, tables, ORDERS)


def load_order_items(spark: SparkSession, tables: str) -> DataFrame:
    """Curated order items: every accepted order items file upserted by id, partitioned by date."""
    return _load(spark, tables, ORDER_ITEMS)


def overwrite_load(spark: SparkSession, raw_rows: DataFrame, listing: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Replace-then-merge-into-itself loading: the table ends as the last accepted file's rows.

    Each accepted file overwrites the whole table with its deduplicated rows and
    then merges the same rows again, which changes nothing; so only the last
    accepted file in landing order survives. That file is found with one aggregate
    over the per-file verdicts.
    """
    typed = cast_to_schema(raw_rows.select("source_file", *[c for c in spec.names if c in raw_rows.columns]), spec)
    verdicts = file_verdicts(typed, listing, spec).where("accepted")
    last = verdicts.agg(F.max(F.struct("modified_at", "path")).alias("_last")).select(
        F.col("_last.path").alias("path"), F.lit(0).alias("_order")
    )
    write_table(spark, fold_batches(typed, last, spec), path, spec.partition_by)
    return read_stored(spark, path, spec)


def overwrite_load_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Orders table as replace-then-merge loading leaves it: the last accepted orders file only."""
    path = f"{work_folder(spark, 'overwrite_load_orders')}/orders"
    raw = read_table(spark, tables, "order_drops")
    return overwrite_load(spark, raw, read_table(spark, tables, "landing_files"), ORDERS, path)


def write_partitioned(spark: SparkSession, tables: str) -> DataFrame:
    """Replace a stored orders table by all cleaned order rows, one folder per date, and read it back."""
    rows = cast_to_schema(read_table(spark, tables, "order_drops").select(*ORDERS.names), ORDERS)
    path = f"{work_folder(spark, 'write_partitioned')}/orders"
    write_table(spark, rows, path, ORDERS.partition_by)
    return read_stored(spark, path, ORDERS)


def _trimmed(c: str) -> Column:
    return trim_blanks(c).alias(c)


def write_unpartitioned(spark: SparkSession, tables: str) -> DataFrame:
    """Replace a stored, unpartitioned products table by the trimmed product rows, and read it back."""
    rows = read_table(spark, tables, "product_drops").select(*[_trimmed(c) for c in PRODUCTS.names])
    path = f"{work_folder(spark, 'write_unpartitioned')}/products"
    write_table(spark, rows, path)
    return spark.read.schema(PRODUCTS.string_schema).parquet(path)


# Partition filter of the table-scan job: the month of May 2025.
SCAN_FROM, SCAN_TO = "2025-05-01", "2025-05-31"


def scan_dates(spark: SparkSession, path: str, spec: TableSpec, start: str, end: str) -> DataFrame:
    """Rows of a stored date-partitioned table within [start, end]; other partitions are not read."""
    stored = read_stored(spark, path, spec)
    return stored.where(F.col(spec.partition_by).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The loaded orders of May 2025, read by partition filter with the declared schema."""
    path = f"{work_folder(spark, 'table_scan')}/orders"
    raw = read_table(spark, tables, "order_drops")
    load_files(spark, raw, read_table(spark, tables, "landing_files"), ORDERS, path)
    return scan_dates(spark, path, ORDERS, SCAN_FROM, SCAN_TO)


def _accepted_sql(spec: TableSpec, table: str) -> str:
    key = spec.keys[0]
    required = ", ".join(f"'{c}'" for c in spec.required)
    return f"""
t AS ({typed_select_sql(spec, table)}),
f AS (SELECT path, modified_at FROM landing_files
      WHERE header IS NOT NULL AND regexp_extract(path, '[^/]*$') = '{spec.file_name}'
        AND list_has_all(string_split(header, ','), [{required}])),
bad AS (SELECT DISTINCT source_file FROM t WHERE {key} IS NULL),
acc AS (SELECT * FROM f WHERE path NOT IN (SELECT source_file FROM bad)),
a AS (SELECT t.*, acc.modified_at FROM t JOIN acc ON acc.path = t.source_file)"""


def load_sql(spec: TableSpec, table: str) -> str:
    """Reference SQL of a load: per key the row of the last accepted file."""
    key = spec.keys[0]
    return f"""WITH {_accepted_sql(spec, table)},
x AS (SELECT a.*, row_number() OVER (PARTITION BY {key}
        ORDER BY modified_at DESC, source_file DESC, {text_sql(spec.names)}) AS rn FROM a)
SELECT {', '.join(spec.names)} FROM x WHERE rn = 1"""


LOAD_PRODUCTS_SQL = load_sql(PRODUCTS, "product_drops")
LOAD_ORDERS_SQL = load_sql(ORDERS, "order_drops")
LOAD_ORDER_ITEMS_SQL = load_sql(ORDER_ITEMS, "order_item_drops")

TABLE_SCAN_SQL = f"SELECT * FROM ({LOAD_ORDERS_SQL}) WHERE date BETWEEN DATE '{SCAN_FROM}' AND DATE '{SCAN_TO}'"

OVERWRITE_LOAD_ORDERS_SQL = f"""WITH {_accepted_sql(ORDERS, 'order_drops')},
last AS (SELECT path FROM acc ORDER BY modified_at DESC, path DESC LIMIT 1),
x AS (SELECT t.*, row_number() OVER (PARTITION BY order_id ORDER BY {text_sql(ORDERS.names)}) AS rn
      FROM t JOIN last ON last.path = t.source_file)
SELECT {', '.join(ORDERS.names)} FROM x WHERE rn = 1"""

WRITE_PARTITIONED_SQL = typed_select_sql(ORDERS, "order_drops", extra="")

WRITE_UNPARTITIONED_SQL = "SELECT " + ", ".join(f"{trim_sql(c)} AS {c}" for c in PRODUCTS.names) + " FROM product_drops"
