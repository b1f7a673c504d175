"""Output sinks: partitioned tables, JSON files and the storage service."""
