"""Read source tables with their declared schemas and validate schema constraints."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, length, lit, when

from matinee.operators.reshape import union_all
from matinee.session import RECOMMENDED_SETTINGS, set_defaults
from matinee.sources.files import Location
from matinee.sources.layouts import READABLE_SCHEMAS, TableSchema
from matinee.sources.store import Table


class MissingValueError(ValueError):
    """Raised when a source table contains a null in a required column."""


class Sources:
    """The source tables under one input location.

    A table is either a `<name>.parquet` file or directory, or a published table of that name, so
    the output of a load can be the input of any other job. DataFrames passed as keyword arguments
    override the stored tables. Every job starts here, so this class also applies the recommended
    Spark settings that the user has not configured.
    """

    def __init__(self, spark: SparkSession, path: str, **overrides: DataFrame):
        set_defaults(spark, RECOMMENDED_SETTINGS)
        self.spark = spark
        self.location = Location(spark, path)
        self._tables = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables.setdefault(name, self._read(READABLE_SCHEMAS[name]))
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        return (
            name in self._tables
            or self.parquet(name).exists()
            or self._table(name).exists()
        )

    def parquet(self, name: str) -> Location:
        """Return the table's location when stored as plain Parquet."""
        return self.location / f"{name}.parquet"

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with some tables overridden, for example with rentals filtered by date."""
        return Sources(self.spark, self.location.path, **(self._tables | overrides))

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes with the names, count or total size of the table's files."""
        parquet = self.parquet(name)
        file_stats = (
            f"{parquet.size()} {parquet.modified()}" if parquet.exists() else ""
        )
        return " ".join([*sorted(self[name].inputFiles()), file_stats])

    def check_required(self, schemas: Iterable[TableSchema]) -> None:
        """Raise MissingValueError if a required column contains a null.

        Spark's readers do not enforce NOT NULL. The filter is pushed down to the Parquet scan, which
        skips row groups whose statistics report no nulls, so the check is very cheap for valid tables.
        """
        violation_dfs = []
        for schema in schemas:
            required_columns = [field.name for field in schema.fields if field.required]
            if required_columns:
                null_labels = [
                    when(isnull(name), f"{schema.name}.{name}")
                    for name in required_columns
                ]
                invalid_df = self[schema.name].filter(
                    reduce(or_, map(isnull, required_columns))
                )
                violation_dfs.append(
                    invalid_df.select(coalesce(*null_labels).alias("place"))
                )
        null_column = (
            union_all(violation_dfs).agg(F.min("place")).first()[0]
            if violation_dfs
            else None
        )
        if null_column:
            raise MissingValueError(f"required column {null_column} holds a null")

    def _read(self, table_schema: TableSchema) -> DataFrame:
        parquet = self.parquet(table_schema.name)
        if parquet.exists():
            return self.spark.read.schema(table_schema.schema).parquet(parquet.path)
        if not self._table(table_schema.name).exists():
            raise FileNotFoundError(
                f"found neither {parquet.path} nor a published table of that name"
            )
        return table_schema.conform(self._table(table_schema.name).read())

    def _table(self, name: str) -> Table:
        return Table(self.location / name)


def exceeds_width(schema: TableSchema) -> Column:
    """Return a non-null predicate that is true if any string exceeds its maximum length in `schema`."""
    too_long = [
        length(field.name) > field.width for field in schema.fields if field.width
    ]
    return reduce(or_, too_long, lit(False)).eqNullSafe(True)
