"""Loads from a database, which reads a table's new rows as separate ranges of its key.

A database answers several bounded queries sooner than one over the whole table, and each executor can
fetch its own. The upper bound is fixed first, so rows that arrive during the load wait for the next one,
whichever range they would fall into.

A source is a store with ``bounds(name, column)`` and ``read_ranges(name, column, ranges, without_key)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sluice.operators.ingest import LoadLog, load_start, resume_load
from sluice.spec import JobSpec

RANGE_AUDIT_SCHEMA = "table_name STRING, range_no INT, above_key BIGINT, upto_key BIGINT, rows_loaded BIGINT"


def key_ranges(above: int, upto: int, count: int) -> dict[int, tuple[int, int]]:
    """Up to ``count`` numbered ranges of near-equal width, as (above, up to) pairs that join without a gap."""
    cuts = [above + k * (upto - above) // count for k in range(count + 1)] if upto > above else []
    return {k: r for k, r in enumerate(zip(cuts, cuts[1:]), 1) if r[0] < r[1]}


def load_in_ranges(source, name: str, store, table: str, key: str, log: LoadLog, ranges: int = 8) -> list[tuple]:
    """Append the source's rows above the landed watermark to ``table``, read as ``ranges`` ranges of an integer ``key``.

    Rows without a key are read only while no key has landed, as range 0. Returns rows of ``RANGE_AUDIT_SCHEMA``,
    one for each range that had rows. All ranges are one write. Should a database commit part of it, the load log keeps the
    watermark that it started from, and the next run first lands what is missing above that.
    """
    low, high = source.bounds(name, key)

    def ranges_above(landed) -> dict[int, tuple[int, int]]:
        return {} if high is None else key_ranges(int(low) - 1 if landed is None else int(landed), int(high), ranges)

    if log.unfinished(table) is not None:
        start = load_start(store, table, key, log)
        resume_load(source.read_ranges(name, key, list(ranges_above(start).values()), start is None), store, table, key, log)
    landed = load_start(store, table, key)
    wanted = ranges_above(landed)
    if not wanted and landed is not None:
        return []
    seen = Observation()
    counts = [F.count_if((F.col(key) > a) & (F.col(key) <= b)).alias(f"range_{k}") for k, (a, b) in wanted.items()]
    batch = source.read_ranges(name, key, list(wanted.values()), landed is None)
    run_id = log.start(table, None if landed is None else str(landed))
    store.append(table, batch.observe(seen, F.count_if(F.col(key).isNull()).alias("range_0"), *counts))
    log.commit(run_id, table, None if high is None else str(high))
    rows = [(name, k, *bounds, seen.get[f"range_{k}"]) for k, bounds in {0: (None, None), **wanted}.items()]
    return [r for r in rows if r[4]]


def load_job_in_ranges(source, store, job: JobSpec, log: LoadLog, ranges: int = 8) -> DataFrame:
    """Load every table of ``job`` from a database source; one audit row for each range that had rows."""
    rows = [row for spec in job.tables
            for row in load_in_ranges(source, spec.name, store, job.landing_name(spec.name), spec.cursor, log, ranges)]
    return store.spark.createDataFrame(rows, RANGE_AUDIT_SCHEMA)
