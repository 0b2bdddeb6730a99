"""Detect passwords, keys and tokens in documents using regex rules and a trained classifier."""
