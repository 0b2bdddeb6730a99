"""Structured Streaming jobs that incrementally update stored results as new files arrive.

Logger readings can arrive years late, so no job uses a watermark. Each job stores its checkpoint
and output in one folder, provides a ``start`` function and a reader, and resumes from its
checkpoint on restart.
"""
