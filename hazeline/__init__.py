"""Spark pipelines to fetch, clean, load, audit and analyse air-quality readings."""

__version__ = "0.1.0"
