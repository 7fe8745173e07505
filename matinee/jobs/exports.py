"""Export published tables for tools that cannot read the versioned table layout."""

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.files import Location
from matinee.sources.store import Table

__all__ = ["export_table"]


def export_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export the current version of the published table at `source` as an unversioned dataset.

    The export uses the table's format: JSON for the outbox, CSV for the sales summaries and
    Parquet otherwise. `output` must not exist, so earlier exports are never appended to or
    overwritten.
    """
    table = Table(Location(spark, source))
    table.export(output)
    return table.read()
