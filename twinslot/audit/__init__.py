"""Read-only reports on run history, data volumes and the catalog."""
