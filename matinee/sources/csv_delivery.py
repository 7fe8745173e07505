"""Parse incoming CSV records and validate them against their table schemas.

Spark's CSV reader repairs unescaped quotes, skips empty lines and does not report why or where a
record failed. A load must account for every record, so lines are read as text and validated with
column expressions in a single pass over all tables. Multiline records are not supported.

The `fault` column holds the first error type that applies, in this order:

- `shape`: a field is incorrectly quoted, or the field count is wrong;
- `type`: a value has an invalid format or is out of range for its column type;
- `missing`: a required column is null (encoded as an unquoted empty field);
- `length`: a string exceeds its column's maximum length.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    struct,
    substr,
    transform,
    when,
)

from matinee.functions.parsing import parse_as
from matinee.sources.files import Location
from matinee.sources.layouts import TEXT, TableSchema
from matinee.sources.scratch import materialize

ERROR_TYPES = ("shape", "type", "missing", "length")

_REJECTED_COLUMNS = (
    "line_id",
    "source_table",
    "file_name",
    "line_no",
    "fault",
    "column_name",
    "raw_text",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


class HeaderError(ValueError):
    """Raised when a file does not start with the expected header, so its columns cannot be trusted."""


@dataclass(frozen=True)
class ValidationResult:
    """The `accepted` records as string fields, and the `rejected` records with location and error type."""

    accepted: DataFrame
    rejected: DataFrame

    def rows(self, layout: TableSchema, *extra_cols: str) -> DataFrame:
        """Return one table's accepted records cast to its schema types, with `extra_cols` first."""
        columns = []
        for index, field in enumerate(layout.fields):
            if not field.secret:
                value = parse_as(col("fields")[index], field.type)
                columns.append(
                    (rtrim(value) if field.padded else value).alias(field.name)
                )
        return self.accepted.filter(col("source_table") == layout.name).select(
            *extra_cols, *columns
        )

    def report(self) -> DataFrame:
        """Return per-table counts of total records, loaded records and each error type."""
        records_df = self.rejected.select("source_table", "fault").unionByName(
            self.accepted.select("source_table"), allowMissingColumns=True
        )
        return records_df.groupBy("source_table").agg(
            count("*").alias("records"),
            count_if(isnull("fault")).alias("loaded"),
            *(
                count_if(col("fault") == error_type).alias(f"{error_type}_faults")
                for error_type in ERROR_TYPES
            ),
        )


def validate_lines(
    lines_df: DataFrame, schemas: Collection[TableSchema]
) -> ValidationResult:
    """Validate numbered CSV lines, skipping headers and lines for tables not in `schemas`."""
    parsed_df = _parse_and_validate(lines_df.filter("line_no > 1"), schemas)
    return ValidationResult(
        _select_valid_records(parsed_df),
        parsed_df.filter("fault IS NOT NULL").select(*_REJECTED_COLUMNS),
    )


def validate_files(
    spark: SparkSession, input_dir: str, schemas: Collection[TableSchema]
) -> ValidationResult:
    """Validate the CSV files under `input_dir`, each of which must start with its table's header.

    A file maps to the `rental` table if it is named `rental.csv` or `rental_<number>.csv`, or is in
    a `rental` or `source_table=rental` directory. Files for tables not in `schemas` are skipped.
    Large files are split across tasks like any text file.
    """
    # Headers fail type validation like malformed records, so only invalid lines need line numbers.
    parsed_df = _parse_and_validate(_read_lines(spark, input_dir, schemas), schemas)
    splits_df = materialize(_summarize_file_splits(parsed_df), "file_blocks")
    file_count, file_missing_header = (
        splits_df.filter("block = 0")
        .selectExpr("count(*)", "min(if(has_header, NULL, file_name))")
        .first()
    )
    if not file_count:
        raise FileNotFoundError(f"{input_dir} holds no CSV file for any of the tables")
    if file_missing_header:
        raise HeaderError(
            f"{file_missing_header} does not start with the header of its table"
        )

    invalid_df = parsed_df.filter("fault IS NOT NULL").join(
        splits_df, ["file_name", "block"]
    )
    numbered_df = invalid_df.withColumn(
        "line_no", expr("lines_before + line_id - first_line_id + 1")
    )
    return ValidationResult(
        _select_valid_records(parsed_df),
        numbered_df.filter("line_no > 1").select(*_REJECTED_COLUMNS),
    )


def _read_lines(
    spark: SparkSession, input_dir: str, schemas: Collection[TableSchema]
) -> DataFrame:
    """Read lines with their source table, file path relative to `input_dir` and split offset (`block`)."""
    dir_prefix_pattern = (
        rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{Location(spark, input_dir).depth()}}}/"
    )
    table_names = "|".join(schema.name for schema in schemas)
    table_pattern = (
        rf"\A(?:source_table=)?({table_names})(?:/|(?:_[0-9]+)?\.csv(?:\.gz|\.bz2)?\z)"
    )
    return (
        spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)
        .select(
            regexp_replace("_metadata.file_path", dir_prefix_pattern, "").alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("block"),
            col("value").alias("raw_text"),
        )
        .withColumn("source_table", regexp_extract("file_name", table_pattern, 1))
        .filter("source_table != ''")
        .withColumn("line_id", monotonically_increasing_id())
    )


def _summarize_file_splits(parsed_df: DataFrame) -> DataFrame:
    """Return one summary row per file split. Line IDs are consecutive within a split."""
    splits_df = parsed_df.groupBy("file_name", "block").agg(
        F.min("line_id").alias("first_line_id"),
        min_by("is_header", "line_id").alias("has_header"),
        count("*").alias("lines"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    return splits_df.withColumn("lines_before", cumulative_lines - col("lines"))


def _select_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("fault IS NULL").select("line_id", "source_table", "fields")


def _parse_and_validate(
    lines_df: DataFrame, schemas: Collection[TableSchema]
) -> DataFrame:
    """Materialize each line with its parsed fields if valid, or its error and raw text if invalid."""

    def case_by_table(build_expr) -> Column:
        case_expr = F
        for schema in schemas:
            case_expr = case_expr.when(
                col("source_table") == schema.name, build_expr(schema)
            )
        return case_expr

    tokens = regexp_extract_all(concat("record", lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    is_valid = isnull("verdict")
    parsed_df = (
        lines_df.filter(col("source_table").isin([schema.name for schema in schemas]))
        .withColumn("record", regexp_replace("raw_text", r"\r\z", ""))
        .withColumn("tokens", tokens)
        .withColumn("fields", transform("tokens", _unquote))
        .withColumn("verdict", case_by_table(_get_first_error))
        .withColumns(
            {
                "fault": col("verdict.fault"),
                "column_name": col("verdict.column_name"),
                "is_header": array_join("fields", ",")
                == case_by_table(lambda layout: layout.header),
                "fields": when(is_valid, case_by_table(_redact_fields)),
                "raw_text": when(~is_valid, case_by_table(_redact_raw_text)),
            }
        )
        .drop("record", "tokens", "verdict")
    )
    return materialize(parsed_df, "checked_lines", partition_by=["source_table"])


def _unquote(token: Column) -> Column:
    unquoted = replace(substr(token, lit(2), length(token) - 2), lit('""'), lit('"'))
    return when(token.startswith('"'), unquoted).when(token != "", token)


def _get_first_error(layout: TableSchema) -> Column:
    """Return the record's first error type and the first column with that error, or null if valid."""
    field_values = [
        (field, get("fields", index)) for index, field in enumerate(layout.fields)
    ]
    field_count_mismatch = size("tokens") != len(field_values)
    checks = [
        (
            "shape",
            None,
            field_count_mismatch | (array_join("tokens", ",") != col("record")),
        )
    ]
    checks += [
        ("type", field.name, value.isNotNull() & parse_as(value, field.type).isNull())
        for field, value in field_values
        if field.type != TEXT
    ]
    checks += [
        ("missing", field.name, value.isNull())
        for field, value in field_values
        if field.required
    ]
    checks += [
        ("length", field.name, length(value) > field.width)
        for field, value in field_values
        if field.width
    ]
    first_error = F
    for error_type, column_name, is_invalid in checks:
        error = struct(
            lit(error_type).alias("fault"),
            lit(column_name).cast(TEXT).alias("column_name"),
        )
        first_error = first_error.when(is_invalid, error)
    return first_error


def _redact_fields(layout: TableSchema) -> Column:
    secret_indices = [
        index for index, field in enumerate(layout.fields) if field.secret
    ]
    if not secret_indices:
        return col("fields")
    return transform(
        "fields", lambda value, index: when(~index.isin(secret_indices), value)
    )


def _redact_raw_text(layout: TableSchema) -> Column:
    """Return the raw text, or null if the table has a secret column.

    A secret could appear anywhere in a malformed line, so the line is identified by location only.
    """
    has_secret = any(field.secret for field in layout.fields)
    return lit(None).cast(TEXT) if has_secret else col("raw_text")
