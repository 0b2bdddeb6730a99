"""Readers that load stored tables and folders of files into DataFrames."""
