"""Predict the probability of a stockout at the next inventory count."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.merge import last_per_key
from tillhouse.plans.star import STORE_PRODUCT_KEY, StarSchema
from tillhouse.sources.scratch import Scratch, materialize

_COUNT_ORDER = ["row_batch_id", "id"]
# Prior weight, in inventory counts, for shrinking small-sample rates toward the chain-wide rate.
_PRIOR_COUNTS = 5


def _is_out_of_stock() -> Column:
    return F.col("in_stock") <= 0


def _hold_out_latest(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a ``was_out`` label from each store-product pair's latest count, and the remaining counts."""
    latest = last_per_key(counts, STORE_PRODUCT_KEY, _COUNT_ORDER)
    return latest.select(
        *STORE_PRODUCT_KEY, _is_out_of_stock().alias("was_out")
    ), counts.join(latest, "id", "left_anti")


def _build_features(history: DataFrame, chain_rate: float) -> DataFrame:
    """Build store-product features: pair, store and product stockout rates, and mean and latest log stock levels."""
    rate = (F.count_if(_is_out_of_stock()) + _PRIOR_COUNTS * chain_rate) / (
        F.count("*") + _PRIOR_COUNTS
    )
    log_stock = F.log1p(F.greatest("in_stock", F.lit(0)))
    pairs = history.groupBy(STORE_PRODUCT_KEY).agg(
        F.count("*").alias("earlier_counts"),
        rate.alias("pair_rate"),
        F.avg(log_stock).alias("usual_level"),
        F.max_by(log_stock, F.struct(*_COUNT_ORDER)).alias("last_level"),
    )
    for key in STORE_PRODUCT_KEY:
        # Materialize for accurate size statistics, so Spark broadcasts the small store table instead of shuffling.
        pairs = pairs.join(
            materialize(history.groupBy(key).agg(rate.alias(f"{key}_rate"))), key
        )
    log_odds = [
        F.log(name) - F.log1p(-F.col(name))
        for name in ("pair_rate", "store_id_rate", "product_id_rate")
    ]
    return pairs.withColumn(
        "features", array_to_vector(F.array(*log_odds, "usual_level", "last_level"))
    )


def stockout_risk(spark: SparkSession, location: str) -> DataFrame:
    """Predict stockout risk at each store-product pair's latest count and return it with the actual outcome.

    A logistic regression is trained on the same task one count earlier, so the latest counts cannot leak
    into predictions. If there is too little history to train, the risk falls back to the pair's smoothed rate.
    """
    counts = StarSchema(spark, location).counts.select(
        *STORE_PRODUCT_KEY, *_COUNT_ORDER, "in_stock"
    )
    outcomes, history = _hold_out_latest(counts)
    history = materialize(history)
    stockout_count, row_count = history.agg(
        F.count_if(_is_out_of_stock()), F.count("*")
    ).first()
    chain_rate = (stockout_count + 1) / (row_count + 2)
    features = _build_features(history, chain_rate)

    with Scratch(spark) as scratch:
        labels, train_history = _hold_out_latest(history)
        train = _build_features(scratch.materialize(train_history), chain_rate).join(
            labels, STORE_PRODUCT_KEY
        )
        train = scratch.materialize(
            train.select("features", F.col("was_out").cast("double").alias("label"))
        )
        if train.select("label").distinct().count() == 2:
            model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-5).fit(train)
            # Round away floating-point noise that depends on task completion order.
            scored = model.transform(features).withColumn(
                "risk", F.round(vector_to_array("probability")[1], 6)
            )
        else:
            scored = features.withColumn("risk", F.col("pair_rate"))
    return scored.join(outcomes, STORE_PRODUCT_KEY).select(
        *STORE_PRODUCT_KEY, "earlier_counts", "was_out", "risk"
    )
