"""The stages of one campaign build, and which of them are worth computing only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, partial, wraps
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from matinee.operators.bloom import might_contain
from matinee.operators.joins import null_safe_semi_join, null_safe_anti_join
from matinee.operators.reshape import union_all
from matinee.operators.skew import find_skewed_keys
from matinee.plans import actors, categories, facts, wording
from matinee.plans.dialects import POSTGRES, TSQL, Dialect
from matinee.session import run_in_parallel, scale_up_shuffle_partitions
from matinee.sources.scratch import materialize, materialize_compact
from matinee.sources.tables import Sources

Stage = Callable[[], DataFrame]
StageWriter = Callable[[DataFrame, str], DataFrame]


def stage(plan: Callable[[Campaign], DataFrame]) -> Callable[[Campaign], DataFrame]:
    """Mark a method as a stage: once it has been kept, calling it returns the stored rows."""

    @wraps(plan)
    def rows(campaign: Campaign) -> DataFrame:
        kept = campaign.kept.get(plan.__name__)
        return plan(campaign) if kept is None else kept

    return rows


class Campaign:
    """One build of the campaign over one set of source tables.

    Each stage returns a lazy DataFrame, after keeping the inputs that more than one plan reads.
    `write` stores a kept stage under its name; `kept` holds stages that are stored already.
    """

    def __init__(
        self,
        sources: Sources,
        dialect: Dialect = POSTGRES,
        brand: str = wording.DEFAULT_BRAND,
        write: StageWriter = materialize_compact,
        kept: Mapping[str, DataFrame] | None = None,
    ):
        self.sources = sources
        self.dialect = dialect
        self.brand = brand
        self.kept = dict(kept or {})
        self._write = write
        self._locks: dict[str, Lock] = {}

    def keep(self, *stages: Stage) -> list[DataFrame]:
        """Store the stages side by side, each at most once, and return them as stored."""
        missing = [
            partial(self._keep_once, s) for s in stages if s.__name__ not in self.kept
        ]
        run_in_parallel(self.sources.spark, *missing)
        return [self.kept[s.__name__] for s in stages]

    def share(self, stages: Iterable[Stage]) -> dict[str, DataFrame]:
        """Keep the stages and name them, as `kept` for another build that they also hold for."""
        stages = list(stages)
        return dict(zip((s.__name__ for s in stages), self.keep(*stages)))

    def _keep_once(self, plan: Stage) -> None:
        name = plan.__name__
        with self._locks.setdefault(name, Lock()):
            if name not in self.kept:
                self.kept[name] = self._write(plan(), name)

    # Narrow, weighted inputs

    @stage
    def copies(self) -> DataFrame:
        return facts.copies(self.sources["inventory"])

    @stage
    def rented(self) -> DataFrame:
        if self._carries_links():
            return self.linked_rentals().drop("categories", "credits")
        return facts.join_rentals_to_films(self.sources["rental"], self.copies())

    @stage
    def viewings(self) -> DataFrame:
        return facts.viewings(self.rented())

    @stage
    def large_accounts(self) -> DataFrame:
        """The few accounts, such as a shared walk-in card, with too many rentals for one task."""
        return find_skewed_keys(self.sources["rental"], "customer_id")

    @stage
    def film_weights(self) -> DataFrame:
        """One rented row per film, with the whole `weight`."""
        return self.rented().groupBy("film_id").agg(F.sum("weight").alias("weight"))

    @stage
    def large_films(self) -> DataFrame:
        """The few films with too many rentals for one task."""
        return find_skewed_keys(
            *self.keep(self.film_weights), "film_id", weight="weight"
        )

    @stage
    def titles(self) -> DataFrame:
        return facts.get_film_titles(self.sources["film"])

    @stage
    def film_categories(self) -> DataFrame:
        tables = self.sources
        return facts.film_categories(
            tables["film"], tables["film_category"], tables["category"]
        )

    @stage
    def actor_names(self) -> DataFrame:
        return facts.actor_names(self.sources["actor"])

    @stage
    def film_credits(self) -> DataFrame:
        tables = self.sources
        return facts.film_credits(
            tables["film"], tables["film_actor"], self.actor_names()
        )

    @stage
    def crowded_films(self) -> DataFrame:
        return facts.crowded_films(*self.keep(self.film_categories, self.film_credits))

    @stage
    def linked_rentals(self) -> DataFrame:
        catalogue = self.keep(
            self.film_categories, self.film_credits, self.crowded_films
        )
        return facts.linked_rentals(self.sources["rental"], self.copies(), *catalogue)

    @stage
    def histories(self) -> DataFrame:
        """Viewings, except that an ordinary account may have a film in several rows where that saves a shuffle."""
        if self._carries_links():
            return facts.preaggregate_skewed_customers(
                *self.keep(self.linked_rentals, self.large_accounts)
            )
        return self.viewings()

    @stage
    def catalogue_size(self) -> DataFrame:
        return self.sources["film"].agg(count("*").alias("film_rows"))

    def catalogue_stages(self) -> list[Stage]:
        """The inputs that depend on neither the rentals nor the dialect."""
        return [self.titles, self.film_categories, self.actor_names, self.film_credits]

    def input_stages(self) -> list[Stage]:
        """The shared inputs of a build that goes on to both categories and actors."""
        return [
            self.linked_rentals,
            self.crowded_films,
            self.large_accounts,
            *self.catalogue_stages(),
        ]

    def keep_inputs(self) -> None:
        """Begin a whole build, whose shuffles all get more partitions as its tables grow."""
        scale_up_shuffle_partitions(self.sources.spark, self._most_source_rows)
        self.keep(*self.input_stages())

    @cached_property
    def _most_source_rows(self) -> int:
        return max(
            self.sources[name].count() for name in ("rental", "inventory", "film_actor")
        )

    def _carries_links(self) -> bool:
        """Linked rentals pay off in a build of both categories and actors. Either side alone joins its own."""
        return "linked_rentals" in self.kept

    def _categorised(self, linked: DataFrame) -> DataFrame:
        return facts.attach_links(
            linked, "categories", self.film_categories(), self.crowded_films()
        )

    def _fewest_rented_rows(self) -> DataFrame:
        """Viewings give the same totals as rented films, but are not worth making for one total."""
        return self.viewings() if "viewings" in self.kept else self.rented()

    # Category insights

    @stage
    def complete_joint_dataset(self) -> DataFrame:
        return facts.build_category_facts(self.sources, self.rented())

    @stage
    def category_counts(self) -> DataFrame:
        key = ["customer_id", "category_name"]
        if self._carries_links():
            return facts.total_facts(
                facts.explode_links_to_facts(self._categorised(self.linked_rentals())),
                key,
            )
        (links,) = self.keep(self.film_categories)
        return facts.aggregate_facts(self._fewest_rented_rows(), links, key)

    @stage
    def category_ranks(self) -> DataFrame:
        return categories.rank_categories(self.category_counts(), self.dialect)

    @stage
    def total_counts(self) -> DataFrame:
        (ranks,) = self.keep(self.category_ranks)
        return categories.total_counts(ranks)

    @stage
    def top_categories(self) -> DataFrame:
        (ranks,) = self.keep(self.category_ranks)
        return categories.top_categories(ranks)

    @stage
    def average_category_count(self) -> DataFrame:
        return categories.compute_category_averages(self.category_counts())

    @stage
    def top_category_percentile(self) -> DataFrame:
        firsts = self.first_category_insights().withColumn("category_rank", lit(1))
        return firsts.select(
            "customer_id",
            "category_name",
            "rental_count",
            "category_rank",
            "percentile",
        )

    @stage
    def first_category_insights(self) -> DataFrame:
        (ranks,) = self.keep(self.category_ranks)
        return categories.first_category_insights(ranks, self.dialect)

    @stage
    def second_category_insights(self) -> DataFrame:
        (ranks,) = self.keep(self.category_ranks)
        return categories.second_category_insights(ranks)

    @stage
    def category_insights(self) -> DataFrame:
        first = self.first_category_insights().withColumn("category_rank", lit(1))
        second = self.second_category_insights().withColumn("category_rank", lit(2))
        return first.unionByName(second, allowMissingColumns=True).select(
            "customer_id",
            "category_name",
            "category_rank",
            "rental_count",
            "average_comparison",
            "percentile",
            "total_percentage",
        )

    # Category recommendations

    @stage
    def film_counts(self) -> DataFrame:
        (rented,) = (
            self.keep(self.film_weights)
            if self._carries_links()
            else [self._fewest_rented_rows()]
        )
        return categories.film_counts(rented, self.film_categories(), self.titles())

    @stage
    def category_film_exclusions(self) -> DataFrame:
        if self._carries_links():
            return facts.get_clustered_seen_pairs(
                self._categorised(self.histories()),
                self.large_accounts(),
                self.rented().count(),
            )
        (links,) = self.keep(self.film_categories)
        return categories.get_seen_films(self.viewings(), links)

    @stage
    def category_recommendations(self) -> DataFrame:
        if not self._carries_links():
            self.keep(self.viewings, self.film_categories)
        self.keep(self.category_ranks, self.film_counts)
        top = self.top_categories()
        films = self.film_counts()
        if not self._carries_links():
            return categories.recommend_by_category(
                top, films, self.viewings(), self.kept.get("large_accounts")
            )
        # Only a rental in one of its customer's top categories can rule out a film of those.
        linked, large = self.keep(self.linked_rentals, self.large_accounts)
        seen = facts.preaggregate_skewed_customers(
            facts.filter_rentals_by_interests(linked, "categories", top), large
        )
        return categories.recommend_by_category(top, films, seen, large, linked.count())

    # Favourite actors and their films

    @stage
    def actor_joint_dataset(self) -> DataFrame:
        return facts.build_actor_facts(self.sources, self.rented())

    @stage
    def favourite_actors(self) -> DataFrame:
        large, credits, names = self.keep(
            self.large_accounts, self.film_credits, self.actor_names
        )
        fact_count = self.sources["rental"].count() * actors.estimate_mean_cast_size(
            credits
        )
        if self._carries_links():
            rows = facts.attach_links(
                self.histories(), "credits", credits, self.crowded_films()
            )
            leaders = actors.get_top_actors_from_links(
                rows, large, self.dialect, fact_count
            )
        else:
            leaders = actors.get_top_actors(
                self.viewings(), large, credits, self.dialect, fact_count
            )
        return actors.favourite_actors(leaders, names)

    @stage
    def top_actor_counts(self) -> DataFrame:
        return self.favourite_actors().drop("recent_rental_date")

    @stage
    def actor_film_counts(self) -> DataFrame:
        if self._carries_links():
            popularity = facts.count_rentals_per_film(
                self.rented(), *self.keep(self.large_films)
            )
        else:
            popularity = facts.count_distinct_rentals(self.rented(), "film_id")
        return actors.actor_film_counts(popularity, self.film_credits(), self.titles())

    @stage
    def actor_film_exclusions(self) -> DataFrame:
        """Only the unknown customer is ever offered a seen film, so all other histories need no shuffle."""
        offered = self.category_recommendations().select("customer_id", "film_id")
        seen = self.category_film_exclusions()
        added = seen.filter("customer_id IS NULL").unionByName(offered).distinct()
        return seen.filter("customer_id IS NOT NULL").unionByName(added)

    @stage
    def actor_recommendations(self) -> DataFrame:
        self.keep_inputs()
        favourites, films, offered = self.keep(
            self.top_actor_counts, self.actor_film_counts, self.category_recommendations
        )
        rentals = actors.filter_rentals_by_favourites(self.linked_rentals(), favourites)
        histories = facts.preaggregate_skewed_customers(rentals, self.large_accounts())
        seen = self._categorised(histories).select("customer_id", "film_id")
        excluded_count = self.rented().count() + offered.count()
        return actors.recommend_by_actor(
            favourites, films, seen, offered, self.large_accounts(), excluded_count
        )

    # The campaign as a whole

    @stage
    def offers(self) -> DataFrame:
        """Every recommendation to a known customer; `category_rank` is null if it is by actor."""
        by_actor = self.actor_recommendations()
        both = by_actor.unionByName(
            self.category_recommendations(), allowMissingColumns=True
        )
        known = both.filter("customer_id IS NOT NULL")
        return known.select("customer_id", "film_id", "category_rank", "reco_rank")

    @stage
    def final_data_asset(self) -> DataFrame:
        self.keep_inputs()
        parts = self.keep(
            self.first_category_insights,
            self.second_category_insights,
            self.top_actor_counts,
            self.category_recommendations,
            self.actor_recommendations,
        )
        return wording.assemble_campaign(*parts, self.dialect, self.brand)


def build_both_dialects(sources: Sources) -> tuple[Campaign, Campaign]:
    """A PostgreSQL and a T-SQL build, of which the second ranks only the customers it may rank otherwise.

    T-SQL moves undated categories and actors from first to last among equal counts. That changes
    nothing for a customer whose top categories and favourites in PostgreSQL all have a date.
    """
    postgres = Campaign(sources)
    customer = ["customer_id"]
    postgres.keep_inputs()
    ranks, favourites = postgres.keep(
        postgres.category_ranks, postgres.favourite_actors
    )
    leaders = (
        ranks.filter(col("category_rank") <= categories.TOP_CATEGORIES),
        favourites,
    )
    undated = union_all(
        rows.filter("recent_rental_date IS NULL").select(customer) for rows in leaders
    )
    undated = materialize(undated.distinct(), "undated_customers")
    doubtful = might_contain(undated, *customer)

    shared = postgres.share(
        [*postgres.input_stages(), postgres.film_counts, postgres.actor_film_counts]
    )
    rentals = null_safe_semi_join(
        postgres.linked_rentals().filter(doubtful), undated, customer
    )
    redone = Campaign(
        sources,
        TSQL,
        kept=shared
        | {"linked_rentals": materialize_compact(rentals, "linked_rentals")},
    )
    run_in_parallel(
        sources.spark,
        *(
            partial(build.keep, build.actor_recommendations)
            for build in (postgres, redone)
        ),
    )

    for name in (
        "category_ranks",
        "top_actor_counts",
        "category_recommendations",
        "actor_recommendations",
    ):
        rows = postgres.kept[name]
        dated = rows.filter(~doubtful), null_safe_anti_join(
            rows.filter(doubtful), undated, customer
        )
        shared[name] = union_all([*dated, redone.kept[name]])
    return postgres, Campaign(sources, TSQL, kept=shared)
