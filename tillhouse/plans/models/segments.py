"""Store segmentation with k-means clustering."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.clustering import k_means
from tillhouse.operators.numbering import assign_ids
from tillhouse.operators.skew import with_group_aggregates
from tillhouse.plans.star import StarSchema
from tillhouse.sources.scratch import materialize


def cluster_stores(
    line_counts: DataFrame, num_dimensions: int, num_clusters: int
) -> DataFrame:
    """Cluster stores by their share of ``lines`` per ``dimension`` index, which normalizes for store size."""
    shares = line_counts.withColumn(
        "value", F.col("lines") / F.sum("lines").over(Window.partitionBy("store_id"))
    )
    return k_means(shares, "store_id", num_dimensions, num_clusters)


def store_segments(
    spark: SparkSession, location: str, *, segments: int = 4
) -> DataFrame:
    """Cluster stores by the category mix of their sale lines.

    Each segment is identified by its lowest store id. ``distance`` measures how far a store's mix is
    from its segment's centroid.
    """
    star = StarSchema(spark, location)
    sales = star.attach(star.sales.filter(F.col("units_sold") > 0), "category")
    line_counts = sales.groupBy("store_id", "category").agg(F.count("*").alias("lines"))
    # Wrap the category in a struct to make the join null-safe.
    lines = materialize(line_counts).withColumn("kind", F.struct("category"))
    categories, num_categories = assign_ids(lines.select("kind").distinct(), "kind", 0)
    stores = cluster_stores(
        lines.join(categories.withColumnRenamed("id", "dimension"), "kind"),
        num_categories,
        segments,
    )
    segmented = with_group_aggregates(stores, "cluster", {"segment": F.min("store_id")})
    store_totals = lines.groupBy("store_id").agg(F.sum("lines").alias("lines"))
    return store_totals.join(segmented, "store_id").select(
        "store_id", "lines", "segment", "distance"
    )
