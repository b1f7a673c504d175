"""Reports over the feeds and the stored price history."""
