"""Operators over DataFrames: checks, loads, reconciliation, models and check suites."""

from sluice.operators.checks import (approx_distinct_keys, approx_distinct_keys_of, check_any_present, check_condition,
                                     check_consistency, check_foreign_key, check_max_length,
                                     check_missing_children, check_not_null, check_range, check_row_count,
                                     check_unique, check_unreferenced, duplicates_ignoring_case,
                                     find_duplicates, is_not_empty, missing_children_count, not_in,
                                     not_in_count, unmatched_keys, null_counts, reference_counts,
                                     repeated_rows, row_count, rows_matching, untrimmed_counts)
from sluice.operators.ingest import (LoadLog, LoadResult, backfill_hourly, cast_columns, full_refresh,
                                     high_watermark, incremental_extract, incremental_load, ordered_page,
                                     resume_load, stage_rows, watermark_value)
from sluice.operators.models import (filter_model, materialize_table, model_tests, null_row_like,
                                     publish_view, select_source, union_all)
from sluice.operators.reconcile import (missed_late_keys, reconcile_counts, reconcile_join,
                                        reconcile_rows, stale_keys, value_shared_by_rows)
from sluice.operators.suite import (CheckFailed, ingest_and_validate, ingest_tables, landed_checks,
                                    raise_on_failure, record_report, run_checks, with_status)

__all__ = [name for name in dir() if not name.startswith("_")]
