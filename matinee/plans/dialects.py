"""SQL dialect rules for building a campaign.

The campaign produced slightly different emails on PostgreSQL and SQL Server. Each dialect
reproduces one of them, so migrating to Spark does not change customer-facing output.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import desc, desc_nulls_first, desc_nulls_last

from matinee.functions.numbers import round_half_even, round_half_up
from matinee.functions.text import (
    capitalize,
    capitalize_pieces,
    capitalize_words,
    prefix_through_first_space,
)


@dataclass(frozen=True)
class Dialect:
    """Behaviour that differs between PostgreSQL and T-SQL.

    `latest_first` sorts dates descending and sets the null ordering. `short_name` derives the actor
    name used in email text from the cased first name and full name. `keeps_repeats` controls
    whether duplicate campaign rows are retained.
    """

    name: str
    latest_first: Callable[[str], Column]
    round_percentile: Callable[[Column], Column]
    case_title: Callable[[Column], Column]
    case_name: Callable[[Column], Column]
    short_name: Callable[[Column, Column], Column]
    keeps_repeats: bool

    def most_rented_first(self) -> list[Column]:
        return [desc("rental_count"), self.latest_first("recent_rental_date")]


POSTGRES = Dialect(
    name="postgres",
    latest_first=desc_nulls_first,
    round_percentile=round_half_even,
    case_title=capitalize_words,
    case_name=capitalize_words,
    short_name=lambda first_name, full_name: first_name,
    keeps_repeats=False,
)

TSQL = Dialect(
    name="tsql",
    latest_first=desc_nulls_last,
    round_percentile=round_half_up,
    case_title=capitalize_pieces,
    case_name=capitalize,
    short_name=lambda first_name, full_name: prefix_through_first_space(full_name),
    keeps_repeats=True,
)

DIALECTS = {dialect.name: dialect for dialect in (POSTGRES, TSQL)}
