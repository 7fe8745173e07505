"""Tests for campaign row assembly."""

from matinee.plans.dialects import POSTGRES
from matinee.plans.wording import assemble_campaign
from tests.compare import rows


def test_insight_text_is_rendered_after_final_shuffle(spark, shuffled_bytes):
    num_cols = (
        "rental_count",
        "average_comparison",
        "percentile",
        "total_percentage",
        "category_rank",
        "reco_rank",
    )
    str_cols = "category_name", "first_name", "last_name", "title"
    input_df = spark.range(100).selectExpr(
        "id AS customer_id",
        *(f"id % 2 + 1 AS {col}" for col in num_cols),
        *(f"hex(id) AS {col}" for col in str_cols),
    )
    brand = "Reel" * 2500
    campaign_df = assemble_campaign(*[input_df] * 5, POSTGRES, brand)
    assert shuffled_bytes(campaign_df) < 100 * len(brand) / 10
    assert [
        brand in sentence for (sentence,) in rows(campaign_df.select("insights_cat_1"))
    ] == [True] * 100
