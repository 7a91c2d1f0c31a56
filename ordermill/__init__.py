"""Order analytics on PySpark.

Loads raw customer, employee, order, line-item and payment tables into typed, deduplicated processed tables,
builds curated marts and reports from them, turns late payments into reminder messages, keeps Type 2 customer
history, ingests late-landing CSV files in batch or as a stream, and reports on data quality.

Every operator is a function from DataFrames to a DataFrame built from Spark built-ins, so Catalyst plans the
whole job; only the jobs in :mod:`ordermill.plans` and :mod:`ordermill.streaming` touch storage.
"""

__version__ = "0.1.0"
