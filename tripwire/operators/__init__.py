"""DataFrame operators: time windows, keyed state, joins, deduplication and
data-quality measures. Each is a lazy function from DataFrames to a DataFrame."""
