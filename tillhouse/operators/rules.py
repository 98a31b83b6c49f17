"""Apply data quality rules to staged rows: detect violations, build error log entries and repair values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of
from tillhouse.model.entities import Entity, Rule


def violates_any(*rules: Rule) -> Column:
    """Return a condition that is true when a row violates any of the rules."""
    return any_of(F.expr(rule.broken_when) for rule in rules)


def build_error_log_entries(staged: DataFrame, entity: Entity) -> DataFrame:
    """Build one error log entry, without an id, per staged row and violated rule. All rules share one scan."""
    violations = [
        F.when(
            violates_any(rule),
            F.struct(
                F.lit(rule.column).alias("ref_column"),
                F.lit(rule.message).alias("error"),
            ),
        )
        for rule in entity.rules
    ]
    entries = staged.filter(violates_any(*entity.rules)).select(
        F.lit(entity.log_label).alias("ref_table"),
        F.col("id").alias("ref_id"),
        F.col("row_batch_id").alias("ref_row_batch_id"),
        F.inline(F.array(*violations)),
    )
    return entries.filter(F.col("ref_column").isNotNull())


def repair(staged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Replace values that violate a rule with that rule's replacement value."""
    return staged.withColumns(
        {
            rule.column: F.when(violates_any(rule), rule.replacement).otherwise(
                F.col(rule.column)
            )
            for rule in rules
        }
    )
