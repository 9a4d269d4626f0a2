"""Export published star tables to a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from caretrail.sources.store import TableStore

# Load order respecting foreign keys: dimensions before facts.
EXPORT_ORDER = [
    "dim_date", "dim_client", "dim_worker", "dim_funder", "dim_service",
    "fact_service_visit", "fact_claim", "fact_reconciliation_exception", "fact_funding_allocation",
]


def export_star_jdbc(store: TableStore, url: str, properties: Mapping[str, str],
                     tables: Sequence[str] = EXPORT_ORDER, mode: str = "append",
                     batch_size: int = 10000) -> list[str]:
    """Write the store's published star tables to a JDBC database, dimensions first.

    Each executor writes its partitions in batches; the driver needs only the
    JDBC driver class on the classpath. Errors propagate.
    """
    written = []
    for name in tables:
        df = store.read(name)
        if df is None:
            continue
        (df.write.mode(mode).option("batchsize", batch_size)
         .jdbc(url, name, properties=dict(properties)))
        written.append(name)
    return written
