"""Rentals joined to films, categories and actors.

A *fact* is one combination of matching source rows: rental, inventory, film, and either
film_category and category or film_actor and actor. The sources have no primary keys, so duplicate
rows multiply the facts, and every count in the campaign is a count of facts.

Only `build_category_facts` and `build_actor_facts` emit one row per fact. Everything else uses narrow
tables with duplicates aggregated into a `weight`, so joins multiply weights instead of fanning out rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_max,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode_outer,
    expr,
    inline,
    isnull,
    size,
    struct,
    when,
    zeroifnull,
)

from matinee.operators.bloom import might_contain
from matinee.operators.joins import (
    join_aggregated,
    null_safe_semi_join,
    null_safe_anti_join,
    star_join,
)
from matinee.operators.ranking import top_n_per_group
from matinee.operators.skew import salt_skewed_keys
from matinee.session import estimate_num_partitions
from matinee.sources.tables import Sources

# Aggregate function used to merge partial results for each fact column.
FACT_AGGREGATIONS = {"rental_count": F.sum, "recent_rental_date": F.max}
# Maximum number of category and actor links embedded in a rental row.
CARRIED_LINKS = 256
# Maps each embedded link array to the struct field that identifies the link's target.
LINK_TARGET_COLUMNS = {"categories": "category_name", "credits": "actor_id"}


def copies(inventory: DataFrame, *extra_columns: str) -> DataFrame:
    """Map each inventory copy to its film, with the number of matching inventory rows as `weight`."""
    valid_inventory = inventory.filter(
        "inventory_id IS NOT NULL AND film_id IS NOT NULL"
    )
    return valid_inventory.groupBy("inventory_id", "film_id", *extra_columns).agg(
        count("*").alias("weight")
    )


def join_rentals_to_films(rental: DataFrame, film_copies: DataFrame) -> DataFrame:
    """Join each rental to the `film_id` and `weight` of its inventory copy."""
    rentals = rental.select("customer_id", "rental_id", "rental_date", "inventory_id")
    return rentals.join(film_copies, "inventory_id").drop("inventory_id")


def viewings(rentals: DataFrame, *film_columns: str) -> DataFrame:
    """Aggregate rentals per customer and film, with the total `weight` and the latest `rental_date`."""
    rental_aggs = F.sum("weight").alias("weight"), F.max("rental_date").alias(
        "rental_date"
    )
    film_aggs = (any_value(name).alias(name) for name in film_columns)
    return rentals.groupBy("customer_id", "film_id").agg(*rental_aggs, *film_aggs)


def get_viewed_pairs(rentals: DataFrame) -> DataFrame:
    """Return the distinct (customer, film) pairs for non-null customers."""
    return (
        rentals.filter("customer_id IS NOT NULL")
        .select("customer_id", "film_id")
        .distinct()
    )


def get_clustered_seen_pairs(
    histories: DataFrame, skewed_customers: DataFrame, row_count: int
) -> DataFrame:
    """Return the distinct (customer, film) pairs, clustered by customer for better compression."""
    pair_columns = "customer_id", "film_id"
    salted = salt_skewed_keys(
        histories.select(*pair_columns), skewed_customers, "customer_id", by="film_id"
    )
    repartitioned = salted.repartition(
        estimate_num_partitions(histories.sparkSession, row_count),
        "customer_id",
        "share",
    )
    return (
        repartitioned.distinct()
        .select(*pair_columns)
        .sortWithinPartitions(*pair_columns)
    )


def count_distinct_rentals(rentals: DataFrame, *key: str) -> DataFrame:
    """Count distinct rental ids per key as `rental_count`, so redelivered versions of a rental count once."""
    return rentals.groupBy(*key).agg(count_distinct("rental_id").alias("rental_count"))


def count_rentals_per_film(rentals: DataFrame, skewed_films: DataFrame) -> DataFrame:
    """Count each film's distinct rentals within a single task, unless it is in the materialized `skewed_films`.

    A plain distinct count spreads a film's rentals across partitions and, with many tasks, reshuffles nearly all of them.
    """
    salted = salt_skewed_keys(
        rentals.select("film_id", "rental_id"), skewed_films, "film_id", by="rental_id"
    )
    repartitioned = salted.repartition(
        estimate_num_partitions(rentals.sparkSession, rentals.count()),
        "film_id",
        "share",
    )
    partial_counts = count_distinct_rentals(repartitioned, "film_id", "share")
    return partial_counts.groupBy("film_id").agg(
        zeroifnull(F.sum("rental_count")).alias("rental_count")
    )


def get_film_titles(film: DataFrame) -> DataFrame:
    return film.select("film_id", "title").distinct()


def film_categories(
    film: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Return each catalogued film's category names, with the fact count per rental row as `facts_each`."""
    with_names = film_category.join(category, "category_id")
    links = with_names.groupBy("film_id", col("name").alias("category_name"))
    return _weight_by_film_row_count(links.agg(count("*").alias("facts_each")), film)


def actor_names(actor: DataFrame) -> DataFrame:
    """Select the canonical name for each actor id, with its row count as `name_rows`.

    Names that share an id share its rentals, so the most frequent one has the most facts and
    is the only one that can become a favourite. Ties are broken by ascending name.
    """
    name_counts = actor.groupBy("actor_id", "first_name", "last_name").agg(
        count("*").alias("name_rows")
    )
    order = [desc("name_rows"), "first_name", "last_name"]
    return top_n_per_group(name_counts, ["actor_id"], order, 1, "name_rank").drop(
        "name_rank"
    )


def film_credits(film: DataFrame, film_actor: DataFrame, names: DataFrame) -> DataFrame:
    """Return each catalogued film's known actors, with the fact count per rental row as `facts_each`."""
    with_names = join_aggregated(
        film_actor.select("film_id", "actor_id"), names, "actor_id"
    )
    links = _weight_by_film_row_count(
        with_names.selectExpr("film_id", "actor_id", "name_rows AS facts_each"), film
    )
    # Aggregate duplicates last, once the join has already co-located each film's credits.
    return links.groupBy("film_id", "actor_id").agg(
        F.sum("facts_each").alias("facts_each")
    )


def _weight_by_film_row_count(links: DataFrame, film: DataFrame) -> DataFrame:
    film_row_counts = film.groupBy("film_id").agg(count("*").alias("film_rows"))
    joined = join_aggregated(links, film_row_counts, "film_id")
    return joined.withColumn("facts_each", expr("facts_each * film_rows")).drop(
        "film_rows"
    )


def aggregate_facts(
    rentals: DataFrame, links: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute the fact count and latest rental date per key, over `film_categories` or `film_credits`."""
    return total_facts(build_linked_facts(rentals, links), key)


def build_linked_facts(rentals: DataFrame, links: DataFrame) -> DataFrame:
    """Join rentals to their film's links and add the fact count for each pair."""
    return _add_fact_columns(rentals.join(links, "film_id"))


def _add_fact_columns(joined: DataFrame) -> DataFrame:
    return joined.withColumns(
        {
            "rental_count": expr("weight * facts_each"),
            "recent_rental_date": col("rental_date"),
        }
    )


def crowded_films(categories: DataFrame, credits: DataFrame) -> DataFrame:
    """Find high-fanout films, which have too many `film_categories` and `film_credits` to embed in one row."""
    links = categories.select("film_id").union(credits.select("film_id"))
    return (
        links.groupBy("film_id")
        .count()
        .filter(col("count") > CARRIED_LINKS)
        .select("film_id")
    )


def linked_rentals(
    rental: DataFrame,
    film_copies: DataFrame,
    categories: DataFrame,
    credits: DataFrame,
    high_fanout_films: DataFrame,
) -> DataFrame:
    """Embed each film's `categories` and `credits` in its rentals; null for `high_fanout_films` or films with neither.

    The links are joined through the inventory copies, which avoids shuffling the rentals by film.
    """
    links = categories.select(
        "film_id", _build_link_struct(categories).alias("categories")
    ).unionByName(
        credits.select("film_id", _build_link_struct(credits).alias("credits")),
        allowMissingColumns=True,
    )
    links_by_film = links.join(high_fanout_films, "film_id", "left_anti").groupBy(
        "film_id"
    )
    packed_links = pack_links(
        links_by_film.agg(
            *(collect_set(name).alias(name) for name in LINK_TARGET_COLUMNS)
        ),
        **LINK_TARGET_COLUMNS,
    )
    # A sort-merge join keeps each copy's rentals adjacent, so their links compress well.
    rentals = join_rentals_to_films(
        rental,
        join_aggregated(film_copies, packed_links, "film_id", "left").hint("merge"),
    )
    return unpack_links(rentals, **LINK_TARGET_COLUMNS)


def pack_links(rows: DataFrame, **target_fields: str) -> DataFrame:
    """Reduce shuffle size by splitting link arrays into targets and `facts_each` counts (null if all are 1)."""
    for link_column, target_field in target_fields.items():
        counts = col(f"{link_column}.facts_each")
        rows = rows.withColumns(
            {
                f"{link_column}_each": when(array_max(counts) > 1, counts),
                link_column: col(link_column)[target_field],
            }
        )
    return rows


def unpack_links(rows: DataFrame, **target_fields: str) -> DataFrame:
    """Restore the link arrays packed by `pack_links`."""
    for link_column, target_field in target_fields.items():
        counts = coalesce(
            f"{link_column}_each", array_repeat(expr("1L"), size(link_column))
        )
        unpacked = arrays_zip(
            col(link_column).alias(target_field), counts.alias("facts_each")
        )
        rows = rows.withColumn(link_column, unpacked).drop(f"{link_column}_each")
    return rows


def preaggregate_skewed_customers(
    rentals: DataFrame, skewed_customers: DataFrame
) -> DataFrame:
    """Aggregate the linked rentals of the materialized `skewed_customers` into viewings; pass other rows through."""
    rows = rentals.drop("rental_id")
    skewed_ids = skewed_customers.selectExpr("large_key AS customer_id")
    if skewed_ids.isEmpty():
        return rows
    aggregated = viewings(
        null_safe_semi_join(rows, skewed_ids, ["customer_id"]), "categories", "credits"
    )
    return null_safe_anti_join(rows, skewed_ids, ["customer_id"]).unionByName(
        aggregated
    )


def filter_rentals_by_interests(
    rentals: DataFrame, link_column: str, interests: DataFrame
) -> DataFrame:
    """Bloom-filter linked rentals to those whose `link_column` may match the customer's materialized `interests`.

    Rentals with no links in that column are always kept, and the result may contain duplicates.
    """
    target_field = LINK_TARGET_COLUMNS[link_column]
    exploded = rentals.withColumn(
        target_field, explode_outer(col(link_column)[target_field])
    )
    return exploded.filter(
        isnull(target_field) | might_contain(interests, "customer_id", target_field)
    ).drop(target_field)


def attach_links(
    rentals: DataFrame, link_column: str, links: DataFrame, high_fanout_films: DataFrame
) -> DataFrame:
    """Return rentals with their `link_column` array as `links`. Viewings of `high_fanout_films` get one row per link."""
    columns = ["customer_id", "film_id", "rental_date", "weight"]
    rows = rentals.filter(size(link_column) > 0).select(
        *columns, col(link_column).alias("links")
    )
    if high_fanout_films.isEmpty():
        return rows
    joined = viewings(rentals.filter(isnull(link_column))).join(links, "film_id")
    return rows.union(joined.select(*columns, array(_build_link_struct(links))))


def explode_links_to_facts(rows: DataFrame) -> DataFrame:
    """Explode the output of `attach_links` into the same facts that `build_linked_facts` produces."""
    return _add_fact_columns(rows.select("*", inline("links")).drop("links"))


def _build_link_struct(links: DataFrame) -> Column:
    return struct(*links.drop("film_id").columns)


def total_facts(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    return counts.groupBy(*key).agg(
        *(agg_func(name).alias(name) for name, agg_func in FACT_AGGREGATIONS.items())
    )


def build_category_facts(sources: Sources, rentals: DataFrame) -> DataFrame:
    """Build the denormalized category table, with one row per fact."""
    catalogue = star_join(
        sources["film_category"],
        (sources["film"], "film_id"),
        (sources["category"], "category_id"),
    ).select("film_id", "title", col("name").alias("category_name"))
    return _denormalize_rentals(rentals, catalogue).select(
        "customer_id", "film_id", "title", "rental_date", "category_name"
    )


def build_actor_facts(sources: Sources, rentals: DataFrame) -> DataFrame:
    """Build the denormalized actor table, with one row per fact. Titles join last to avoid shuffling them by actor."""
    catalogue = star_join(
        sources["film_actor"],
        (sources["actor"], "actor_id"),
        (sources["film"].hint("merge"), "film_id"),
    ).select("film_id", "title", "actor_id", "first_name", "last_name")
    return _denormalize_rentals(rentals, catalogue).select(
        "customer_id", "rental_id", "rental_date", *catalogue.columns
    )


def _denormalize_rentals(rentals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Expand rentals by `weight` and join the complete catalogue last, so the join's fan-out is never shuffled.

    A sort-merge join keeps each film's facts adjacent, so its title and names compress well.
    """
    expanded = rentals.withColumn("copy_row", expr("explode(sequence(1, weight))"))
    return join_aggregated(expanded, catalogue.hint("merge"), "film_id")
