"""Native column expressions: no Python runs per row."""
