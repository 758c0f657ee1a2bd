import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


@pytest.fixture()
def documents(spark):
    """Documents from (doc_id, text) pairs, with an extra column named like one that operators add."""
    def make(*rows, sources=("a", "b", None)):
        full = [(i, t, "en", sources[n % len(sources)], "old") for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, SCHEMA).repartition(2, F.col("doc_id"))
    return make
