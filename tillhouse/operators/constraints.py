"""Validate rows against their table's declared constraints, which Parquet doesn't enforce."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.tables import Field, TableSpec
from tillhouse.operators.frames import union_all

_log = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of their target table."""


def _violation_struct(
    kind: str, columns: Sequence[str], violation_count: Column
) -> Column:
    column_names = F.lit(",".join(columns))
    return F.struct(
        F.lit(kind).alias("kind"),
        column_names.alias("columns"),
        violation_count.alias("violations"),
    )


def _violation_conditions(field: Field, actual_type: str) -> dict[str, Column]:
    value, conditions = F.col(field.name), {}
    if field.required:
        conditions["required"] = value.isNull()
    if field.max_length:
        conditions["max_length"] = F.length(value) > field.max_length
    if actual_type != field.type:
        conditions["type"] = value.isNotNull() & value.try_cast(field.type).isNull()
    return conditions


def _count_value_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    column_types = dict(rows.dtypes)
    violation_structs = [
        _violation_struct(kind, [field.name], F.count_if(condition))
        for field in spec.fields
        if field.name in column_types
        for kind, condition in _violation_conditions(
            field, column_types[field.name]
        ).items()
    ]
    return rows.agg(F.array(*violation_structs).alias("findings")).select(
        F.inline("findings")
    )


def _count_key_violations(
    rows: DataFrame, kind: str, columns: Sequence[str]
) -> DataFrame:
    key_counts_df = rows.groupBy(*columns).count()
    duplicate_count = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
    return key_counts_df.agg(
        _violation_struct(kind, columns, duplicate_count).alias("finding")
    ).select("finding.*")


def count_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``table_name``, ``kind``, ``columns`` and ``violations`` for each constraint on the columns of ``rows``.

    For ``required``, ``max_length`` and ``type``, ``violations`` counts invalid values. For ``primary_key``
    and ``business_key`` it counts duplicate rows beyond the first per key, treating nulls as equal.
    """
    keys = {"primary_key": (spec.primary_key,), "business_key": spec.business_key}
    key_checks = [
        _count_key_violations(rows, kind, key)
        for kind, key in keys.items()
        if key and set(key) <= set(rows.columns)
    ]
    return union_all([_count_value_violations(rows, spec), *key_checks]).select(
        F.lit(spec.name).alias("table_name"), "*"
    )


def enforce(rows: DataFrame, spec: TableSpec, tolerated: Collection[str] = ()) -> None:
    """Raise :class:`ConstraintError` if a constraint is violated. Kinds listed in ``tolerated`` only log a warning."""
    for violation in (
        count_violations(rows, spec).filter(F.col("violations") > 0).collect()
    ):
        message = f"{spec.name}: {violation.violations} rows break the {violation.kind} constraint on {violation.columns}"
        if violation.kind not in tolerated:
            raise ConstraintError(message)
        _log.warning(message)
