"""Jobs that answer the business questions, individually or together from one published build.

A single-question job reads the build that `final_data_asset` published at `source`, if one exists.
Otherwise it computes what it needs from the source tables at that path.
"""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.campaign import final_data_asset, load_published_campaign
from matinee.plans import questions
from matinee.plans.campaign import Campaign
from matinee.plans.dialects import POSTGRES, TSQL, Dialect
from matinee.sources.store import Store
from matinee.sources.tables import Sources

__all__ = [
    "campaign_questions_report",
    "campaign_questions_report_tsql",
    "answer_questions",
    "most_recommended_title",
    "campaign_customers",
    "catalogue_coverage",
    "most_common_first_category",
    "fourth_first_category",
    "average_percentile",
    "best_percentiles",
    "median_second_share",
    "favourite_actor_p80",
    "average_films_watched",
    "most_common_category_pair",
    "most_watched_favourite",
    "average_favourite_rentals",
    "most_common_mirrored_pair",
]


def campaign_questions_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dialect: Dialect = POSTGRES,
) -> DataFrame:
    """Publish a campaign build, then answer all fourteen questions from its stored tables."""
    output = Store(spark, output).location.path
    final_data_asset(spark, source, output, dialect=dialect)
    return answer_questions(spark, output, output)


def campaign_questions_report_tsql(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a campaign build and its fourteen answers using T-SQL semantics."""
    return campaign_questions_report(spark, source, output, dialect=TSQL)


def answer_questions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish all fourteen answers for the build that `final_data_asset` wrote to `source`."""
    answers_df = questions.answer_all_questions(
        load_published_campaign(Store(spark, source))
    )
    sorted_df = answers_df.repartition(1).sortWithinPartitions(
        "question", "answer", "label"
    )
    return Store(spark, output)["campaign_answers"].replace(sorted_df)


def most_recommended_title(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the most frequent title across category and actor recommendations."""
    return questions.most_recommended_title(_build_campaign(spark, source, dialect))


def campaign_customers(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Count the customers who receive an email."""
    return questions.campaign_customers(_build_campaign(spark, source, dialect))


def catalogue_coverage(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the percentage of the catalogue covered by the recommended titles."""
    return questions.catalogue_coverage(_build_campaign(spark, source, dialect))


def most_common_first_category(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the category that ranks first for the most customers."""
    return questions.most_common_first_category(_build_campaign(spark, source, dialect))


def fourth_first_category(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the fourth most common top-ranked category. Ties can produce several rows or none."""
    return questions.fourth_first_category(_build_campaign(spark, source, dialect))


def average_percentile(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the customers' mean percentile in their top-ranked category."""
    return questions.average_percentile(_build_campaign(spark, source, dialect))


def best_percentiles(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the frequency and cumulative distribution of the five best (lowest) percentiles."""
    return questions.best_percentiles(_build_campaign(spark, source, dialect))


def median_second_share(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the median share of a customer's rentals that fall in their second-ranked category."""
    return questions.median_second_share(_build_campaign(spark, source, dialect))


def favourite_actor_p80(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the 80th percentile of customers' rental counts for their favourite actor."""
    return questions.favourite_actor_p80(_build_campaign(spark, source, dialect))


def average_films_watched(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the average number of films watched per customer."""
    return questions.average_films_watched(_build_campaign(spark, source, dialect))


def most_common_category_pair(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the most common ordered pair of first and second categories across campaign rows."""
    return questions.most_common_category_pair(_build_campaign(spark, source, dialect))


def most_watched_favourite(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the actor with the most rentals as a customer's favourite. Actors sharing a name are combined."""
    return questions.most_watched_favourite(_build_campaign(spark, source, dialect))


def average_favourite_rentals(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the average of customers' rental counts for their favourite actor."""
    return questions.average_favourite_rentals(_build_campaign(spark, source, dialect))


def most_common_mirrored_pair(
    spark: SparkSession, source: str, *, dialect: Dialect | None = None
) -> DataFrame:
    """Return the most common pair of top two categories across campaign rows, counting both orders."""
    return questions.most_common_mirrored_pair(_build_campaign(spark, source, dialect))


def _build_campaign(
    spark: SparkSession, source: str, dialect: Dialect | None
) -> Campaign:
    store = Store(spark, source)
    if not store["final_data_asset"].exists():
        return Campaign(Sources(spark, source), dialect or POSTGRES)
    build = load_published_campaign(store)
    if dialect not in (None, build.dialect):
        raise ValueError(
            f"the campaign at {source} was built in the {build.dialect.name} dialect"
        )
    return build
