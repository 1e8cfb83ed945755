"""shoreline: turn raw e-commerce file drops into clean, keyed, partitioned tables on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from the public
DataFrame, SQL and Structured Streaming APIs, so it composes with ``df.transform`` and
lets Catalyst plan the work. Table layouts live in :mod:`shoreline.spec`; value rules
in :mod:`shoreline.functions`; readers and writers in :mod:`shoreline.sources`; checks,
merges and reports in :mod:`shoreline.operators`; whole jobs in :mod:`shoreline.plans`;
incremental ingestion in :mod:`shoreline.streaming`.
"""

from shoreline.spec import ORDER_ITEMS, ORDERS, PRODUCTS, SPECS, TableSpec

__all__ = ["ORDER_ITEMS", "ORDERS", "PRODUCTS", "SPECS", "TableSpec"]
