"""Jobs that load the lake. Each derives its pending work from the current table contents.

Progress is tracked per date rather than by a high-water mark, so jobs are idempotent, can be
restarted at any point, and still load late-arriving dates.
"""
