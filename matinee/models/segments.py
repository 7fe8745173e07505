"""Customer segmentation by category preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    zeroifnull,
)

from matinee.plans.campaign import Campaign
from matinee.sources.scratch import materialize
from matinee.sources.store import Store
from matinee.sources.tables import Sources

__all__ = ["customer_taste_segments"]

SEGMENTS = 8
MAX_CATEGORIES = 10_000
SEED = 7


def customer_taste_segments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into eight segments using k-means on their share of rentals per category.

    Publishes the segment assignments and, in `segment_profiles`, each segment's size and mean shares.
    """
    sources = Sources(spark, source)
    category_names = lit(_get_category_names(sources["category"])).cast("array<string>")
    counts = Campaign(sources).category_counts().filter("customer_id IS NOT NULL")
    customer_counts = counts.groupBy("customer_id").agg(
        F.sum("rental_count").alias("rental_count"),
        map_from_entries(collect_list(struct("category_name", "rental_count"))).alias(
            "mix"
        ),
    )
    shares = transform(
        category_names, lambda name: zeroifnull(col("mix")[name]) / col("rental_count")
    )
    assignments = _cluster(
        materialize(customer_counts.withColumn("shares", shares).drop("mix"), "tastes")
    )

    profiles = (
        assignments.select(
            "segment",
            explode(map_from_arrays(category_names, "shares")).alias(
                "category_name", "share"
            ),
        )
        .groupBy("segment", "category_name")
        .agg(count("*").alias("customers"), avg("share").alias("mean_share"))
    )
    segments, _ = Store(spark, output).publish(
        customer_segments=assignments.select("customer_id", "segment", "rental_count"),
        segment_profiles=profiles,
    )
    return segments


def _get_category_names(category: DataFrame) -> list[str]:
    """Return the sorted, distinct category names that define the feature vector's dimensions."""
    names = category.select("name").distinct().orderBy("name").take(MAX_CATEGORIES + 1)
    if len(names) > MAX_CATEGORIES:
        raise ValueError(f"taste vectors take at most {MAX_CATEGORIES} category names")
    return [name for (name,) in names]


def _cluster(category_shares: DataFrame) -> DataFrame:
    if category_shares.isEmpty():
        return category_shares.withColumn("segment", lit(0))
    vectors = category_shares.withColumn("features", array_to_vector("shares"))
    model = KMeans(
        k=SEGMENTS, maxIter=40, tol=1e-3, seed=SEED, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors)
