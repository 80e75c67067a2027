"""Table sources and sinks: Parquet stores, versioned writes and joint commits."""

from keelson.sources.store import Store, checkpoint_root, commit_tables, materialize, new_work_dir
from keelson.sources.tables import Tables, read_table, table_path

__all__ = [
    "Store",
    "Tables",
    "checkpoint_root",
    "commit_tables",
    "materialize",
    "new_work_dir",
    "read_table",
    "table_path",
]
