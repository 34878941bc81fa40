"""Plan-level helpers (join strategy guards) and multi-table jobs that write snapshots."""
