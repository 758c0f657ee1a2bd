"""sluice: incremental table ingestion and data-quality checking on Spark.

Copies new rows of source tables into landing tables by high watermark, in
batch or as a checkpointed stream; checks tables for duplicates, missing values,
broken references and rule violations; reconciles landed copies with their
sources; and publishes derived views and tables. Every operator takes and
returns DataFrames and runs on Spark's built-in operators.
"""

__version__ = "0.1.0"
