"""Utilities that bound task size when data is skewed by station, file or timestamp."""
