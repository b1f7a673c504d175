"""Data sources: Parquet tables, the account database and the marketplace API."""
