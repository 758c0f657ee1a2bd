"""Shared plumbing of the catalogue jobs: reading tables and making landing stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.session import run_dir, unique_name
from sluice.sources.catalogue import read_table
from sluice.sources.stores import CatalogStore


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def new_landing_store(spark: SparkSession, label: str = "landing") -> CatalogStore:
    """A landing namespace of its own, stored in a fresh folder of the shared folder."""
    name = unique_name(label)
    return CatalogStore(spark, name, location=run_dir(spark, name))


def landing_store_with(spark: SparkSession, base_dir: str, names) -> CatalogStore:
    """A new landing namespace holding copies of the given landing tables.

    The landing tables the jobs start from are read-only inputs; each job works
    on its own copy so that runs never disturb one another.
    """
    store = new_landing_store(spark)
    for name in names:
        store.append(name, read_table(spark, base_dir, name))
    return store
