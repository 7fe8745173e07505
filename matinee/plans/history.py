"""Point-in-time filters and version ordering for the rental history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from matinee.sources.tables import Sources

# Date at which replays and models split the history into observed and holdout periods.
DEFAULT_CUTOFF = "2024-10-01"

# Columns that determine the latest version of a rental, in order of precedence.
RENTAL_RECENCY_COLUMNS = (
    "last_update",
    "return_date",
    "rental_date",
    "inventory_id",
    "customer_id",
    "staff_id",
)


def timestamp_ntz_literal(date: str) -> Column:
    """Convert an ISO date or timestamp to a `timestamp_ntz` literal, matching the rental columns."""
    return lit(date).cast("timestamp_ntz")


def filter_before_cutoff(rentals: DataFrame, cutoff: str) -> DataFrame:
    return rentals.filter(col("rental_date") < timestamp_ntz_literal(cutoff))


def filter_from_cutoff(rentals: DataFrame, cutoff: str) -> DataFrame:
    return rentals.filter(col("rental_date") >= timestamp_ntz_literal(cutoff))


def snapshot_as_of(sources: Sources, cutoff: str) -> Sources:
    """Return the sources with only the rentals dated before `cutoff`."""
    return sources.replacing(rental=filter_before_cutoff(sources["rental"], cutoff))
