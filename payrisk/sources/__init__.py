"""Readers and writers for raw files, tables with declared schemas, snapshots and incremental batch tables."""
