"""General helpers for building expressions."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchvoice import schemas


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a nested literal of ``data_type``. It is sent as a single JSON string and parsed once, at planning time."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: schemas.Schema
) -> DataFrame:
    """Create a small DataFrame from in-memory records without using a Python worker."""
    records_array = nested_literal(records, f"array<struct<{schemas.to_ddl(schema)}>>")
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(records_array))
        .limit(len(records))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: func(acc))


def hash_key(*cols: Column | str) -> Column:
    """Hash ``cols`` into a compact, non-null SHA-256 key. Useful for keys that are long or nullable."""
    return F.unhex(
        F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "true"}), 256)
    )


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs, falling back to ``default``."""
    (condition, result), *remaining_cases = cases
    case_expr = F.when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def first_match_or_last(
    candidates: Column, predicate: Callable[[Column], Column], default: str
) -> Column:
    """Return the first array element matching ``predicate``, falling back to the last element, then ``default``."""
    first_match = F.get(F.filter(candidates, predicate), 0)
    return F.coalesce(
        first_match, F.try_element_at(candidates, F.lit(-1)), F.lit(default)
    )
