"""orderlens: Spark-native reporting over raw sales order lines.

Reads raw order exports (CSV lines or Parquet), types, deduplicates and
validates them, derives discount and profit, builds six sales reports and the
dashboard views over them, stores the reports as tables, Parquet and JSON, and
keeps the cleaned lines current from an order-line feed in batch or streaming.
"""

__version__ = "0.1.0"
