"""Restartable batch jobs that orchestrate operators and sinks and write reports."""
