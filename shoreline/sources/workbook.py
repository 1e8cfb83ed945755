"""Spreadsheet workbooks as rows of cells: align sheets by header and convert spreadsheet values.

A workbook arrives as rows ``(workbook, sheet, row_no, cells)``: row 0 of a sheet
holds the header names, later rows the data. Sheets of one workbook may order or
omit columns differently, so each data row is matched with its own sheet's header
(one equi-join per sheet key) and cells are picked by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.functions.cleaning import parse_timestamp
from shoreline.sources.landing import file_name_of

# Day zero of spreadsheet day serials (1900 date system).
SERIAL_EPOCH = "1899-12-30"
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
PLAIN_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def kind_of(workbook: Column) -> Column:
    """'orders' or 'order_items' from the workbook file name prefix, else null."""
    name = file_name_of(workbook)
    return F.when(name.startswith("order_items_"), F.lit("order_items")).when(name.startswith("orders_"), F.lit("orders"))


def align_sheets(rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Data rows placed under their sheet's header names: ``workbook``, ``sheet``, ``row_no``, ``keep``, ``columns``.

    A name the sheet lacks gives null, as does a cell past the end of a short row;
    cells beyond the header are ignored; rows whose cells are all null are dropped;
    header-only sheets give no rows.
    """
    headers = rows.where(F.col("row_no") == 0).select(
        F.col("workbook").alias("_wb"), F.col("sheet").alias("_sh"), F.col("cells").alias("_names")
    )
    data = rows.where((F.col("row_no") >= 1) & F.exists("cells", lambda c: c.isNotNull()))
    joined = data.join(headers, (data["workbook"] == headers["_wb"]) & (data["sheet"] == headers["_sh"]))
    picked = [
        F.when(F.array_position("_names", c) > 0, F.try_element_at("cells", F.array_position("_names", c).cast("int"))).alias(c)
        for c in columns
    ]
    return joined.select("workbook", "sheet", F.col("row_no").cast("int").alias("row_no"), *keep, *picked)


# Day serials of the years 1 to 9999; a number beyond them is no date.
FIRST_SERIAL, LAST_SERIAL = -693593, 2958465


def _serial(text: Column) -> Column:
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when((number >= FIRST_SERIAL) & (number < LAST_SERIAL + 1), number)


def serial_timestamp(text: Column) -> Column:
    """A day serial (number) as a timestamp rounded to the nearest second; else null."""
    seconds = F.round(_serial(text) * 86400.0).cast("long")
    return F.timestamp_add("SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))


def serial_date(text: Column) -> Column:
    """A day serial (number) as a date, by its whole part; else null."""
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(_serial(text)).cast("int"))


def sheet_timestamp(text: Column) -> Column:
    """Day serial or 'yyyy-MM-dd HH:mm:ss' text as a timestamp; else null."""
    return F.coalesce(
        serial_timestamp(text),
        F.when(text.rlike(PLAIN_TIMESTAMP_PATTERN), parse_timestamp(text)),
    )


def sheet_int(text: Column) -> Column:
    """A number with zero fraction as an integer; else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.0+)?$"), F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("int"))


def sheet_bool(text: Column) -> Column:
    """TRUE/FALSE in any case; else null."""
    up = F.upper(text)
    return F.when(up == "TRUE", F.lit(True)).when(up == "FALSE", F.lit(False))
