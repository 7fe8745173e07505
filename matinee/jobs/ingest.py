"""Jobs that ingest delivered files into typed tables and quarantine invalid records.

The input location holds either the raw files or their archive tables: `csv_line` with one row
per line, and `staff_json` with one row per file.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, posexplode, struct, transform

from matinee.functions.parsing import parse_utc_time
from matinee.plans.campaign import Campaign
from matinee.sources import layouts
from matinee.sources.csv_delivery import (
    ValidationResult,
    validate_files,
    validate_lines,
)
from matinee.sources.json_delivery import (
    parse_objects,
    read_json_files,
    cast_if_type_matches,
)
from matinee.sources.layouts import TableSchema
from matinee.sources.scratch import materialize
from matinee.sources.store import Store
from matinee.sources.tables import Sources, exceeds_width

__all__ = [
    "source_tables_load",
    "all_tables_load",
    "csv_rejected_lines",
    "film_csv_import",
    "staff_list_csv_import",
    "staff_json_import",
    "typed_stage_insert",
]

# Staff fields that are passed through unchanged, mapped to their expected types.
_STAFF_VALUES = {
    "staff_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "address_id": "bigint",
    "email": "string",
    "store_id": "bigint",
    "active": "boolean",
    "username": "string",
}


def source_tables_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a CSV delivery into the seven typed source tables and return a load report.

    All seven are published, even if empty, so the output can be the input of any other job.
    Rejected records go to `quarantine`. The report counts every record by table and error type.
    """
    return _load(spark, source, output, layouts.CAMPAIGN_SOURCES.values())


def all_tables_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a CSV delivery like `source_tables_load`, plus store, staff, location and sales tables."""
    return _load(spark, source, output, layouts.INGESTIBLE_SCHEMAS.values())


def csv_rejected_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List invalid source records with their rejection reasons and quarantine their raw text."""
    validation = read_delivery(
        Sources(spark, source), layouts.CAMPAIGN_SOURCES.values()
    )
    return (
        Store(spark, output)["quarantine"].replace(validation.rejected).drop("raw_text")
    )


def film_csv_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the CSV catalogue records as typed film rows, each with its source line ID."""
    return _import_table(spark, source, output, layouts.FILM)


def staff_list_csv_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the CSV staff address lists, with names trimmed and zip codes kept as strings."""
    return _import_table(spark, source, output, layouts.STAFF_LIST)


def staff_json_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish staff records from JSON exports, and the IDs and names of files that fail to parse.

    Values of the wrong type become null. Passwords are never decoded, and raw file contents
    are not persisted.
    """
    sources = Sources(spark, source)
    files_df = (
        sources["staff_json"]
        if "staff_json" in sources
        else read_json_files(spark, source)
    )
    raw_records = parse_objects(col("body"), [*_STAFF_VALUES, "last_update", "picture"])
    typed_records = transform(
        raw_records,
        lambda record: struct(
            *(
                cast_if_type_matches(record[key], data_type).alias(key)
                for key, data_type in _STAFF_VALUES.items()
            ),
            parse_utc_time(cast_if_type_matches(record["last_update"], "string")).alias(
                "last_update"
            ),
            cast_if_type_matches(record["picture"], "string")
            .isNotNull()
            .alias("has_picture"),
        ),
    )
    parsed_df = materialize(
        files_df.select("file_id", "file_name", typed_records.alias("people")),
        "staff_files",
    )
    exploded_df = parsed_df.select(
        "file_id", posexplode("people").alias("position", "person")
    )
    staff_df, _ = Store(spark, output).publish(
        seasonal_staff=exploded_df.selectExpr(
            "file_id", "position + 1 AS element_no", "person.*"
        ),
        unreadable_files=parsed_df.filter("people IS NULL").select(
            "file_id", "file_name"
        ),
    )
    return staff_df


def typed_stage_insert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish rental facts for a consumer with 50-character text columns and report rejected rows.

    Rows over the limit are quarantined, never truncated. Returns one row per rejected film and title.
    """
    layout = layouts.NARROW_RENTAL_FACTS
    facts_df = layout.conform(Campaign(Sources(spark, source)).complete_joint_dataset())
    _, rejected_df = Store(spark, output).publish(
        narrow_rental_facts=facts_df.filter(~exceeds_width(layout)),
        narrow_rental_facts_quarantine=facts_df.filter(exceeds_width(layout)),
    )
    rejected_by_film = rejected_df.groupBy(
        "film_id", "title", length("title").alias("title_length")
    )
    return rejected_by_film.agg(count("*").alias("refused_rows"))


def read_delivery(
    sources: Sources, tables: Collection[TableSchema]
) -> ValidationResult:
    """Read and validate the CSV records for `tables`, using the `csv_line` archive if it exists."""
    if "csv_line" in sources:
        return validate_lines(sources["csv_line"], tables)
    return validate_files(sources.spark, sources.location.path, tables)


def _load(
    spark: SparkSession,
    source: str,
    output: str | None,
    tables: Collection[TableSchema],
) -> DataFrame:
    validation = read_delivery(Sources(spark, source), tables)
    report_df, *_ = Store(spark, output).publish(
        load_report=validation.report(),
        quarantine=validation.rejected,
        **{layout.name: validation.rows(layout) for layout in tables},
    )
    return report_df


def _import_table(
    spark: SparkSession, source: str, output: str | None, layout: TableSchema
) -> DataFrame:
    validation = read_delivery(Sources(spark, source), [layout])
    valid_df, _ = Store(spark, output).publish(
        **{
            layout.name: validation.rows(layout, "line_id"),
            f"{layout.name}_quarantine": validation.rejected,
        }
    )
    return valid_df
