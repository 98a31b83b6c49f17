"""Add placeholder dimension members for orphaned facts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import DIMENSIONS, FACTS, Dimension
from tillhouse.operators.frames import scalar, union_all
from tillhouse.plans.loading.clock import run_time_for
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse, open_target


def _add_placeholders(
    warehouse: Warehouse, entity: Dimension, run_time: datetime
) -> DataFrame:
    dimension = warehouse.table(entity.table)
    members = dimension.read()
    refs = union_all(
        warehouse.read(fact.table).selectExpr(f"{entity.name}_id AS id", "row_batch_id")
        for fact in FACTS
    )
    referenced_ids = refs.groupBy("id").agg(
        F.min("row_batch_id").alias("row_batch_id"), F.count("*").alias("fact_rows")
    )
    missing = materialize(referenced_ids.join(members, "id", "left_anti"))

    if (max_id := scalar(missing, F.max("id"))) is not None:
        defaults = {rule.column: F.lit(rule.replacement) for rule in entity.rules}
        defaults["row_key"] = F.concat(F.lit("placeholder:"), "id")
        timestamps = {"row_created": F.lit(run_time), "row_modified": F.lit(run_time)}
        all_members = members.unionByName(
            missing.withColumns({**defaults, **timestamps}), allowMissingColumns=True
        )
        dimension.overwrite(all_members, last_id=max(max_id, dimension.last_id()))
    return missing.select(F.lit(entity.name).alias("entity"), "*")


def add_placeholder_members(
    spark: SparkSession,
    location: str,
    *,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Insert an ``n/a`` product or store for each orphaned foreign key in the facts, and return the added ids.

    This stops reports from dropping those facts and prevents a future product or store from reusing the id.
    Each placeholder gets the batch id of its earliest fact and a business key that no staged fact can match.
    """
    warehouse = open_target(spark, location, target)
    run_time = run_time_for(target, run_time)
    tasks = [
        partial(_add_placeholders, warehouse, entity, run_time) for entity in DIMENSIONS
    ]
    return union_all(run_concurrently(spark, *tasks))
