"""Spark jobs that build validated time series from solar, weather and wind datalogger files."""

__version__ = "0.1.0"
