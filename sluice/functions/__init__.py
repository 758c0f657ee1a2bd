"""Column expressions and schema helpers used by the operators."""

from sluice.functions.predicates import (all_null, as_column, case_insensitive_key, in_range,
                                         is_not_true, is_true)
from sluice.functions.schema import (SchemaMismatchError, compare_schemas, schema_diff,
                                     schema_differences, sql_type_name)

__all__ = [
    "all_null", "as_column", "case_insensitive_key", "in_range", "is_not_true", "is_true",
    "SchemaMismatchError", "compare_schemas", "schema_diff", "schema_differences", "sql_type_name",
]
