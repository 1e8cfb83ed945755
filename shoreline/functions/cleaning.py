"""Value rules for raw CSV text: trimming, null words and strict typed parsing.

Every rule is a built-in Column expression, so it runs inside whole-stage codegen and
pushes nothing through Python. A value that fails its rule becomes null; the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.spec import TableSpec

# Texts that mean "no value" after trimming, compared case-insensitively.
NULL_WORDS = ("", "NULL", "N/A")

# Shapes a value must have before it is converted. `\z` is the text's very end; `$` would allow a line break after it.
INT_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
DOUBLE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2})(:([0-9]{2}))?\z"
TRUE_WORDS = ("true", "1")
FALSE_WORDS = ("false", "0")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: str | Column) -> Column:
    """Strip ASCII spaces and tabs at both ends (not other whitespace)."""
    return F.btrim(_col(c), F.lit(" \t"))


def clean_text(c: str | Column) -> Column:
    """Trimmed text, or null for empty, 'NULL' and 'N/A' in any case."""
    t = trim_blanks(c)
    return F.when(~F.upper(t).isin(*NULL_WORDS), t)


def parse_int(text: Column) -> Column:
    """Sign and digits, optionally '.' and zeros ('7.0' is 7); else null."""
    whole = F.substring_index(text, ".", 1)
    return F.when(text.rlike(INT_PATTERN), whole.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Sign, digits, optional '.' and digits; else null ('$1', '1,5', 'NaN')."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def parse_bool(text: Column) -> Column:
    """true/false/1/0 in any case; else null."""
    low = F.lower(text)
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))


def parse_date(text: Column) -> Column:
    """'yyyy-MM-dd' naming a real calendar day; else null."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm[:ss]' with ' ' or 'T', a real calendar time; else null."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


_PARSERS = {
    "int": parse_int,
    "double": parse_double,
    "boolean": parse_bool,
    "date": parse_date,
    "timestamp_ntz": parse_timestamp,
}


def typed(text: Column, type_name: str) -> Column:
    """Convert cleaned text to a spec type; strings pass through."""
    return _PARSERS[type_name](text) if type_name in _PARSERS else text


def clean_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean the spec's columns as text (trim, null words), leaving other columns alone.

    A spec column absent from ``df`` appears as null, as a file lacking it yields.
    """
    cols = [
        clean_text(F.col(c)).alias(c) if c in df.columns else F.lit(None).cast("string").alias(c)
        for c in spec.names
    ]
    extra = [F.col(c) for c in df.columns if c not in spec.names]
    return df.select(*extra, *cols)


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean and type the spec's columns; one output row per input row.

    Columns not in the spec (such as ``source_file``) are kept in front, unchanged. Texts are
    cleaned in a projection of their own: a type's rule looks at its text several times.
    """
    extra = [F.col(c) for c in df.columns if c not in spec.names]
    cols = []
    for name, type_name in spec.columns:
        if name in df.columns:
            cols.append(typed(F.col(name), type_name).alias(name))
        else:
            cols.append(F.lit(None).cast(spec.schema[name].dataType).alias(name))
    return clean_columns(df, spec).select(*extra, *cols)


def failed_casts(df: DataFrame, spec: TableSpec) -> list[tuple[str, Column]]:
    """Per typed column, a flag for 'cleaned text present but its cast failed'."""
    out = []
    for name, type_name in spec.columns:
        if type_name == "string" or name not in df.columns:
            continue
        text = clean_text(F.col(name))
        out.append((name, text.isNotNull() & typed(text, type_name).isNull()))
    return out
