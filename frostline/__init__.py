"""frostline: cold-chain telemetry analytics on Spark.

Reefer containers report temperature, humidity and position. This package lands those readings
from a topic, CSV exports or tables, checks their quality, summarises them by commodity and
container, estimates each load's shelf life and spoilage risk, and recommends the most profitable
market to divert a load to once distance, transport cost and spoilage in transit are counted.

Every job is a function from DataFrames to a DataFrame, so the same code runs on a laptop and on a
cluster; the scheduled jobs in :mod:`frostline.plans` store their results as Parquet tables.
:mod:`frostline.queries` names every job as a function of ``(spark, tables_dir)``, and
``python -m frostline`` runs any of them, or the nightly chain, from the command line.
"""

__version__ = "0.1.0"
