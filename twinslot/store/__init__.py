"""Versioned storage for a set of Parquet tables, and the views that expose them."""

from twinslot.store.versions import CommitConflict, Part, Store, StoredTable, Version

__all__ = ["CommitConflict", "Part", "Store", "StoredTable", "Version"]
