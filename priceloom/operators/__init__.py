"""DataFrame transformations that turn accounts and feeds into price snapshots."""
