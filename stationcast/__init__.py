"""Daily PM2.5 forecasting for a network of air-quality stations, built on Spark.

``sources`` parses raw files and API responses into typed rows, ``operators`` and ``forests`` transform
DataFrames, ``store`` persists tables, models and reports, and ``plans`` and ``streaming`` compose them
into scheduled jobs. ``queries`` runs any of these against a directory of input tables.
"""

__version__ = "0.1.0"
