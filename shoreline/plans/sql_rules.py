"""DuckDB spellings of the value rules, used to state reference SQL for the jobs.

The jobs run on Spark; these fragments let a second engine recompute a job's
result from the same Parquet tables as an independent test. They mirror
:mod:`shoreline.functions.cleaning` rule for rule.
"""

from __future__ import annotations

from shoreline.spec import TableSpec


def trim_sql(c: str) -> str:
    """ASCII spaces and tabs stripped at both ends."""
    return f"regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g')"


def clean_sql(c: str) -> str:
    """Trimmed text, null for empty, 'NULL' or 'N/A' in any case."""
    t = trim_sql(c)
    return f"(CASE WHEN upper({t}) IN ('', 'NULL', 'N/A') THEN NULL ELSE {t} END)"


def typed_sql(c: str, type_name: str) -> str:
    """Clean then convert a raw column to a spec type, null on failure."""
    t = clean_sql(c)
    if type_name == "int":
        return (
            f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END)"
        )
    if type_name == "double":
        return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END)"
    if type_name == "boolean":
        return f"(CASE WHEN lower({t}) IN ('true', '1') THEN true WHEN lower({t}) IN ('false', '0') THEN false END)"
    if type_name == "date":
        return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)"
    if type_name == "timestamp_ntz":
        norm = f"replace({t}, 'T', ' ') || CASE WHEN length({t}) = 16 THEN ':00' ELSE '' END"
        return (
            f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?') "
            f"THEN try_strptime({norm}, '%Y-%m-%d %H:%M:%S') END)"
        )
    return t


def typed_select_sql(spec: TableSpec, table: str, extra: str = "source_file") -> str:
    """SELECT of a drop table with every spec column cleaned and typed."""
    cols = ", ".join(f"{typed_sql(c, t)} AS {c}" for c, t in spec.columns)
    lead = f"{extra}, " if extra else ""
    return f"SELECT {lead}{cols} FROM {table}"


def text_sql(cols: list[str]) -> str:
    """Comma-separated text casts, for 'greatest as text, nulls lowest' orderings."""
    return ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in cols)


def current_sql(spec: TableSpec, table: str, name: str = "cur") -> str:
    """CTEs ``typed_<name>`` and ``<name>``: per key the row of the latest file.

    Files order by landing time then path, unlisted first; within a file the
    greatest row by the spec columns as text wins. ``<name>`` keeps source_file and
    adds ``versions`` (distinct files carrying the key).
    """
    key = spec.keys[0]
    return f"""
typed_{name} AS ({typed_select_sql(spec, table)}),
ranked_{name} AS (
  SELECT t.*, count(DISTINCT t.source_file) OVER (PARTITION BY t.{key}) AS versions,
         row_number() OVER (PARTITION BY t.{key}
            ORDER BY lf.modified_at DESC NULLS LAST, t.source_file DESC, {text_sql(spec.names)}) AS rn
  FROM typed_{name} t LEFT JOIN landing_files lf ON lf.path = t.source_file
  WHERE t.{key} IS NOT NULL
),
{name} AS (SELECT * EXCLUDE (rn) FROM ranked_{name} WHERE rn = 1)
"""
