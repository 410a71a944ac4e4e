"""Table contracts, catalog loading and table sinks."""

from fleetspark.sources.catalog import (
    CATALOG_KEYS,
    CONTRACTS,
    TableContract,
    load_catalog,
    load_dataset,
    table_path,
)
from fleetspark.sources.storage import (
    output_root,
    read_output,
    upsert_table,
    write_table,
)

__all__ = [
    "CATALOG_KEYS",
    "CONTRACTS",
    "TableContract",
    "load_dataset",
    "output_root",
    "read_output",
    "table_path",
    "upsert_table",
    "write_table",
]
