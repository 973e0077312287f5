"""Daily crypto market snapshots on Spark: bronze, silver and gold tables and downstream reports."""

__version__ = "0.1.0"
