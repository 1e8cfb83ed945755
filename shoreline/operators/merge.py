"""Keyed merges: upsert a source batch into a target DataFrame or a stored table.

Semantics of ``MERGE ... WHEN MATCHED UPDATE * WHEN NOT MATCHED INSERT *`` with
plain equality on every key column: matched target rows take all source values
(a null in the source overwrites), new keys are inserted, other target rows stay,
nothing is deleted, and a null in any key column never matches. With unique
source keys this is ``source UNION (target LEFT ANTI JOIN source)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.session import checkpoint_root
from shoreline.sources.tables import finish_replace, read_stored, replace_partitions
from shoreline.spec import TableSpec


class MergeRefused(Exception):
    """The source batch cannot be merged: repeated keys, changed types or unexpected columns."""


def merged_columns(target: DataFrame, source: DataFrame, evolve: bool = False) -> list[str]:
    """Output columns of a merge: the target's, plus (only with ``evolve``) new source columns last.

    A source column whose type differs from the target's is always refused.
    """
    ttypes = dict(target.dtypes)
    changed = [c for c, t in source.dtypes if c in ttypes and ttypes[c] != t]
    if changed:
        raise MergeRefused(f"Changed column types: {changed}")
    added = [c for c in source.columns if c not in ttypes]
    if added and not evolve:
        raise MergeRefused(f"New columns need schema evolution: {added}")
    lacking = [c for c in target.columns if c not in source.columns]
    if lacking:
        raise MergeRefused(f"Source lacks target columns: {lacking}")
    return [*target.columns, *added]


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Refuse a source in which two rows share a fully non-null key."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    repeated = source.where(cond).groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise MergeRefused(f"Source repeats a key of {list(keys)}")


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    evolve: bool = False,
    check_unique: bool = True,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys`` (upsert, no deletes)."""
    cols = merged_columns(target, source, evolve)
    if check_unique:
        require_unique_keys(source, keys)
    src_keys = source.select(*[F.col(k).alias(f"_src_{k}") for k in keys])
    cond = None
    for k in keys:
        c = target[k] == src_keys[f"_src_{k}"]
        cond = c if cond is None else cond & c
    kept = target.join(src_keys, cond, "left_anti")
    stypes = dict(source.dtypes)
    kept = kept.select(*[F.col(c) if c in target.columns else F.lit(None).cast(stypes[c]).alias(c) for c in cols])
    return source.select(*cols).unionByName(kept)


def upsert_table(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    spec: TableSpec,
    evolve: bool = False,
) -> TableSpec:
    """Upsert ``source`` into the stored table at ``path``, rewriting only touched partitions.

    Touched partitions are those of the source rows and those holding target rows
    whose key the source carries (an update may move a row to another partition).
    They are recomputed as a merge, staged, swapped in, and any left without rows
    are emptied, so the stored table equals the merge result with no stale copy.
    Returns the table's spec after the merge (wider when ``evolve`` added columns).
    """
    part = spec.partition_by
    finish_replace(spark, path, spec)
    # The source feeds the key check, the touched partitions and the merge: compute
    # it once and cut its lineage (a reliable checkpoint in the shared folder).
    checkpoint_root(spark)
    source = source.checkpoint()
    require_unique_keys(source, spec.keys)
    target = read_stored(spark, path, spec)
    cols = merged_columns(target, source, evolve)
    if len(cols) > len(spec.names):
        # Evolution: the table gains the new columns last; files written before
        # they existed read back with nulls in them.
        types = dict(source.dtypes)
        spec = replace(spec, columns=(*spec.columns, *[(c, types[c]) for c in cols[len(spec.names):]]))
        target = read_stored(spark, path, spec)
    src = source.select(*spec.names)
    matched = target.join(src.select(*spec.keys), list(spec.keys), "left_semi")
    # Touched partition values number at most the table's partitions. As literals they prune the read.
    touched_values = [r[0] for r in src.select(part).union(matched.select(part)).distinct().collect()]
    old_rows = target.where(F.col(part).isin([v for v in touched_values if v is not None]) | (F.col(part).isNull() & F.lit(None in touched_values)))
    new_rows = merge_upsert(old_rows, src, spec.keys, check_unique=False)
    replace_partitions(spark, new_rows, path, spec, touched_values)
    return spec
