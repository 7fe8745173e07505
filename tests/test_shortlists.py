"""Test candidate scoring when the film catalogue is too large to broadcast."""

import re

from pyspark.sql.functions import array, col, lit, rand

from matinee.models import tastes
from matinee.operators.factors import RANK
from matinee.sources.scratch import materialize
from tests.compare import rows


def test_film_vectors_are_not_shuffled_with_candidate_pairs(
    spark, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    item_factors = array(col("id").cast("double"), *map(rand, range(RANK - 1))).alias(
        "factors"
    )
    films_df = spark.range(5000).select(
        col("id").alias("film_id"), item_factors, lit(2).alias("audience")
    )
    user_factors = lit([2.0] + [0.0] * (RANK - 1)).alias("factors")
    customers_df = spark.range(4).select(col("id").alias("customer_id"), user_factors)
    candidates_df = spark.range(24).selectExpr(
        "id % 4 AS customer_id", "id % 3 AS film_id"
    )
    scored_df = tastes._score_candidates(
        *(materialize(df, "given") for df in (candidates_df, customers_df, films_df))
    )
    written_plans()
    assert rows(materialize(scored_df, "scored")) == [
        (c, film, 2 * film + 0.5) for c in range(4) for film in range(3)
    ]
    assert not re.search(r"\) Exchange\nInput .*appeal", written_plans())
