"""Sources and sinks: table scans, checkpoints, SQL tables, topics, dashboards."""

from ecomlens.sources.tables import read_table, read_clickstream

__all__ = ["read_table", "read_clickstream"]
