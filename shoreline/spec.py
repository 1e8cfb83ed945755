"""Declarative table specs: the one place that names columns, types, keys and layout.

The three curated tables replace three copies of the same load script. A spec says
which CSV file feeds the table, which columns that file must carry, how each column
is typed, which columns form the key and which column lays out the stored folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}


@dataclass(frozen=True)
class TableSpec:
    """Layout of one curated table.

    ``columns`` is an ordered tuple of ``(name, type_name)``; type names are Spark SQL
    names (``string``, ``int``, ``double``, ``boolean``, ``date``, ``timestamp_ntz``).
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    partition_by: str | None
    not_null: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        """Name of the landed CSV file that feeds this table."""
        return f"{self.name}.csv"

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def required(self) -> list[str]:
        """Header names a landed file must carry, in declared order."""
        return self.names

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def schema(self) -> T.StructType:
        """Typed schema of the curated table."""
        return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in self.columns])

    @property
    def string_schema(self) -> T.StructType:
        """All-string schema of the raw file, as a header-driven reader yields it."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.names])


PRODUCTS = TableSpec(
    name="products",
    columns=(
        ("product_id", "string"),
        ("department_id", "string"),
        ("department", "string"),
        ("product_name", "string"),
    ),
    keys=("product_id",),
    partition_by="department_id",
    not_null=("product_id",),
)

ORDERS = TableSpec(
    name="orders",
    columns=(
        ("order_num", "string"),
        ("order_id", "string"),
        ("user_id", "string"),
        ("order_timestamp", "timestamp_ntz"),
        ("total_amount", "double"),
        ("date", "date"),
    ),
    keys=("order_id",),
    partition_by="date",
    not_null=("order_id", "user_id", "order_timestamp", "date"),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    columns=(
        ("id", "string"),
        ("order_id", "string"),
        ("user_id", "string"),
        ("days_since_prior_order", "int"),
        ("product_id", "string"),
        ("add_to_cart_order", "int"),
        ("reordered", "boolean"),
        ("order_timestamp", "timestamp_ntz"),
        ("date", "date"),
    ),
    keys=("id",),
    partition_by="date",
    not_null=("id",),
)

# Load order of a drop: products first, then orders, then order items.
SPECS: dict[str, TableSpec] = {s.name: s for s in (PRODUCTS, ORDERS, ORDER_ITEMS)}

# Raw drop tables (rows of landed CSV files, all strings plus source_file) per curated table.
DROP_TABLES = {"products": "product_drops", "orders": "order_drops", "order_items": "order_item_drops"}
