"""Churn prediction: identify customers who are likely to stop renting."""

from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lit, timestamp_diff

from matinee.plans.history import DEFAULT_CUTOFF, timestamp_ntz_literal
from matinee.session import run_in_parallel
from matinee.sources.scratch import materialize
from matinee.sources.store import Store
from matinee.sources.tables import Sources

__all__ = ["customer_lapse_scores"]

HORIZON_DAYS = 90
RECENT_DAYS = (30, 90, 180)

# `missed_visits` is the expected number of visits since the last one, at the customer's usual rate.
_FEATURES = {
    "log_idle": "ln(1 + idle_days)",
    "root_idle": "sqrt(idle_days)",
    "log_tenure": "ln(1 + tenure_days)",
    "log_visits": "ln(visit_days)",
    "log_rentals": "ln(past_rentals)",
    "missed_visits": "ln(1 + idle_days * visit_days / (tenure_days - idle_days + 30))",
    **{f"log_visits_{days}": f"ln(1 + visits_{days})" for days in RECENT_DAYS},
}


def customer_lapse_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict each customer's probability of having no rentals in the 90 days from `cutoff`.

    The model is trained on a snapshot from 90 days earlier, whose labels are all known by the
    cutoff. It uses only rental dates, since return and update times could leak future data.
    Publishes the scores and `lapse_quality`, which also records the saved model's path.
    """
    rental = Sources(spark, source)["rental"]
    store = Store(spark, output)
    train_cutoff = (
        datetime.fromisoformat(cutoff) - timedelta(days=HORIZON_DAYS)
    ).isoformat()
    train_df, customers = run_in_parallel(
        spark,
        *(
            partial(materialize, _build_customer_features(rental, as_of), "habits")
            for as_of in (train_cutoff, cutoff)
        ),
    )

    num_examples, num_lapsed = train_df.agg(count("*"), count_if("lapsed")).first()
    if 0 < num_lapsed < num_examples:
        model = _train(train_df)
        model_path = (store.location / f"lapse_model/{uuid4().hex}").path
        model.save(model_path)
        customers = model.transform(customers)
        probability = vector_to_array("probability")[1]
    else:
        # A history that is too short has at most one class, so fall back to a smoothed base rate.
        model_path = None
        probability = lit((num_lapsed + 1) / (num_examples + 2))

    scores = store["lapse_scores"].replace(
        customers.select(
            "customer_id",
            "past_rentals",
            "lapsed",
            probability.alias("lapse_probability"),
        )
    )
    store["lapse_quality"].replace(
        _evaluate_scores(scores).withColumn("model", lit(model_path).cast("string"))
    )
    return scores


def _build_customer_features(rental: DataFrame, cutoff: str) -> DataFrame:
    """Build point-in-time features and the `lapsed` label for customers who rented before `cutoff`."""
    day_offset = floor(
        timestamp_diff("MICROSECOND", timestamp_ntz_literal(cutoff), "rental_date")
        / 86_400e6
    )
    return (
        rental.filter("customer_id IS NOT NULL")
        .filter(
            col("rental_date")
            < timestamp_ntz_literal(cutoff) + timedelta(days=HORIZON_DAYS)
        )
        .groupBy("customer_id", (-day_offset).alias("days_ago"))
        .agg(count("*").alias("rentals"))
        .groupBy("customer_id")
        .agg(
            expr("sum(rentals) FILTER (WHERE days_ago > 0) AS past_rentals"),
            expr("every(days_ago > 0) AS lapsed"),
            expr("count_if(days_ago > 0) AS visit_days"),
            expr("min(days_ago) FILTER (WHERE days_ago > 0) AS idle_days"),
            expr("max(days_ago) AS tenure_days"),
            *(
                expr(f"count_if(days_ago BETWEEN 1 AND {n}) AS visits_{n}")
                for n in RECENT_DAYS
            ),
        )
        .filter("visit_days > 0")
        .withColumns({name: expr(formula) for name, formula in _FEATURES.items()})
        .select("customer_id", "past_rentals", "lapsed", *_FEATURES)
    )


def _train(train_df: DataFrame) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.005, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", col("lapsed").cast("double"))
    )


def _evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute calibration metrics and ROC AUC from a 10,000-bin histogram of the scores."""
    bins = scores.groupBy(F.round("lapse_probability", 4).alias("score")).agg(
        count_if("lapsed").alias("lost"),
        expr("count_if(NOT lapsed)").alias("kept"),
        F.sum("lapse_probability").alias("expected"),
    )
    negatives_below = F.sum("kept").over(Window.orderBy("score")) - col("kept") / 2
    return bins.withColumn("kept_below", negatives_below).selectExpr(
        "coalesce(sum(lost + kept), 0) AS customers",
        "sum(lost) / sum(lost + kept) AS lapsed_share",
        "sum(expected) / sum(lost + kept) AS mean_probability",
        "try_divide(sum(lost * kept_below), double(sum(lost)) * sum(kept)) AS area_under_roc",
    )
