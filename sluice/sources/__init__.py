"""Table stores (Parquet folders, catalog namespaces, JDBC databases) and the catalogue reader."""

from sluice.sources.catalogue import (LANDED_TABLES, SOURCE_TABLES, TABLE_KEYS, TABLE_SCHEMAS, read_table, read_tables,
                                      register_views, table_path, table_schema)
from sluice.sources.stores import CatalogStore, JdbcStore, ParquetStore, quote_ident

__all__ = [
    "LANDED_TABLES", "SOURCE_TABLES", "TABLE_KEYS", "read_table", "read_tables", "register_views",
    "table_path", "table_schema", "TABLE_SCHEMAS", "CatalogStore", "JdbcStore", "ParquetStore", "quote_ident",
]
