"""Reports on the keyed table: coverage, summaries, time series, outliers and trends."""
