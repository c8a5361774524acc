"""Models fitted to the readings by aggregation; only parameters are collected to the driver."""
