"""End-to-end batch jobs that connect sources, operators and sinks. All are safe to rerun."""
