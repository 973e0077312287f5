"""Streaming jobs that incrementally update tables from files in the landing zone.

Late data is always accepted, so a state store could never evict anything. State is kept in tables
instead, and each micro-batch appends only the keys it changes. Batch processing is idempotent, so
a job can be stopped at any point and resumed.
"""
