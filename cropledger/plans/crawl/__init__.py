"""The download, parse and comparison jobs chained into one restartable run."""
