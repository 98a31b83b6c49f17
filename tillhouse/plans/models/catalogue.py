"""Predict product attributes that were defaulted to ``n/a`` or 0 during loading.

Every product gets a prediction and a ``split``. Products with a known value are ``train``, except for
one id in five, which is held out as ``test`` to measure out-of-sample error.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import trim_and_lower, is_informative
from tillhouse.operators.frames import scalar_aggregate
from tillhouse.operators.quantiles import with_percentiles
from tillhouse.operators.skew import skew_join
from tillhouse.plans.star import StarSchema

_TEST_SPLIT_MODULUS = 5
_PRIOR_WORDS = 1000
_COST_SHARE_STEP = 0.001


def _assign_split(has_label: Column, fallback: str) -> Column:
    return (
        F.when(~has_label, fallback)
        .when(F.col("product_id") % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )


def _log_cost_share() -> Column:
    return F.log("cost") - F.log("price")


def _product_tokens() -> Column:
    """Tokenize the product name and append tokens for the price and margin bins."""
    words = F.regexp_extract_all(
        trim_and_lower(F.coalesce("product_name", F.lit(""))),
        F.lit(r"[\p{L}\p{N}]+"),
        0,
    )
    bins = {
        "price": F.floor(2 * F.log("price")),
        "margin": F.floor(8 * _log_cost_share()),
    }
    return F.array_union(
        words,
        F.array(
            *(
                F.concat_ws(":", F.lit(f"#{name}"), index)
                for name, index in bins.items()
            )
        ),
    )


def predict_product_category(
    spark: SparkSession, location: str, *, hash_buckets: int = 2**16
) -> DataFrame:
    """Predict each product's category from its name, price and margin with naive Bayes.

    The ``unlabelled`` split marks products that need imputation. All tokens are hashed into ``hash_buckets`` features.
    """
    products = StarSchema(spark, location).products.withColumns(
        {
            "split": _assign_split(is_informative(F.col("category")), "unlabelled"),
            "tokens": _product_tokens(),
        }
    )
    train = products.filter(F.col("split") == "train")
    columns = ["product_id", "split", "category"]
    if train.isEmpty():
        return products.select(
            *columns, F.lit(None).cast("string").alias("predicted_category")
        )

    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train)
    stages = [
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=hash_buckets),
        NaiveBayes(smoothing=_PRIOR_WORDS / hash_buckets),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(indexer.transform(train))
        .transform(products)
        .select(*columns, "predicted_category")
    )


def estimate_missing_costs(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each priced product's cost as its price times its category's median cost-to-price ratio.

    The median is robust to outliers such as prices with a misplaced decimal point. Categories without
    training rows fall back to the global median. The ``missing`` split marks products that need imputation.
    """
    products = StarSchema(spark, location).products.filter(F.col("price") > 0)
    products = products.withColumn("split", _assign_split(F.col("cost") > 0, "missing"))
    train = products.filter(F.col("split") == "train").withColumn(
        "step", F.round(_log_cost_share() / _COST_SHARE_STEP)
    )
    histogram = train.groupingSets(
        [["category", "step"], ["step"]], "category", "step"
    ).agg(
        F.grouping("category").cast("boolean").alias("pooled"),
        F.count("*").alias("count"),
    )
    group_keys = ["pooled", "category"]
    medians = with_percentiles(histogram, group_keys, "step", {"median": 50}).filter(
        F.col("step") == F.col("median")
    )
    category_medians = medians.filter(~F.col("pooled")).select("category", "median")
    median = F.coalesce(
        "median", scalar_aggregate(medians.filter("pooled"), F.max("median"))
    )
    estimate = (F.col("price") * F.exp(median * _COST_SHARE_STEP)).alias(
        "estimated_cost"
    )
    return skew_join(products, category_medians, "category", "left").select(
        "product_id", "split", "cost", estimate
    )
