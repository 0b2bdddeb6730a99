"""Shared utilities for text, Arrow batches, checkpoints, hot keys and connected components."""
