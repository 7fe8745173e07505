"""DuckDB SQL equivalents of the file validation and ingestion jobs."""

from pyspark.sql.types import DecimalType, StringType, TimestampNTZType

from matinee.jobs.campaign_sql import with_campaign_ctes
from matinee.sources.layouts import (
    CAMPAIGN_SOURCES,
    FILM,
    STAFF_LIST,
    Field,
    TableSchema,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def _cast_field_sql(position: int, field: Field) -> str:
    cell = f"cells[{position}]"
    if isinstance(field.type, StringType):
        return f"rtrim({cell}, ' ')" if field.padded else cell
    if isinstance(field.type, TimestampNTZType):
        pattern = f"{_DATE_PATTERN} {_TIME_PATTERN}"
        sql_type = "TIMESTAMP"
    elif isinstance(field.type, DecimalType):
        pattern = r"-?\d+(\.\d+)?"
        sql_type = field.type.simpleString()
    else:
        pattern = r"-?\d+"
        sql_type = field.type.simpleString()
    return f"if(regexp_full_match({cell}, '{pattern}'), try_cast({cell} AS {sql_type}), NULL)"


def validate_records_sql(schema: TableSchema) -> str:
    """Build a query for each CSV record's location, validation error, failing column and typed values."""
    fields = list(enumerate(schema.fields, start=1))
    checks = [
        *(
            (f"cells[{n}] IS NOT NULL AND {_cast_field_sql(n, f)} IS NULL", "type", f)
            for n, f in fields
        ),
        *((f"cells[{n}] IS NULL", "missing", f) for n, f in fields if f.required),
        *(
            (f"length(cells[{n}]) > {f.width}", "length", f)
            for n, f in fields
            if f.width
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN ['{error}', '{f.name}']"
        for condition, error, f in checks
    )
    row_pattern = f"(?:(?:{_FIELD_PATTERN}),){{{len(fields)}}}"
    return rf"""
    SELECT line_id, source_table, file_name, line_no,
        verdict[1] AS fault, verdict[2] AS column_name,
        {", ".join(f'{_cast_field_sql(n, f)} AS "{f.name}"' for n, f in fields)}
    FROM (
        SELECT *, regexp_replace(raw_text, '\r$', '') || ',' AS line,
            [if(cell[1] = '"', replace(cell[2:-2], '""', '"'), nullif(cell, ''))
                FOR cell IN regexp_extract_all(line, '({_FIELD_PATTERN}),', 1)] AS cells,
            CASE WHEN NOT regexp_full_match(line, '{row_pattern}') THEN ['shape'] {when_clauses} END AS verdict
        FROM csv_line WHERE line_no > 1 AND source_table = '{schema.name}')"""


def valid_records_sql(schema: TableSchema) -> str:
    return f"""
    SELECT * EXCLUDE (source_table, file_name, line_no, fault, column_name)
    FROM ({validate_records_sql(schema)}) WHERE fault IS NULL"""


_VALIDATION_RESULTS = " UNION ALL ".join(
    "SELECT line_id, source_table, file_name, line_no, fault, column_name"
    f" FROM ({validate_records_sql(schema)})"
    for schema in CAMPAIGN_SOURCES.values()
)

SOURCE_TABLES_LOAD = f"""
    SELECT source_table, count(*) AS records, count(*) - count(fault) AS loaded,
        count(*) FILTER (fault = 'shape') AS shape_faults,
        count(*) FILTER (fault = 'type') AS type_faults,
        count(*) FILTER (fault = 'missing') AS missing_faults,
        count(*) FILTER (fault = 'length') AS length_faults
    FROM ({_VALIDATION_RESULTS}) GROUP BY source_table"""

CSV_REJECTED_LINES = f"FROM ({_VALIDATION_RESULTS}) WHERE fault IS NOT NULL"
FILM_CSV_IMPORT = valid_records_sql(FILM)
STAFF_LIST_CSV_IMPORT = valid_records_sql(STAFF_LIST)


def _json_value(key: str, json_types: str, sql_type: str) -> str:
    return f"if(json_type(person, '{key}') IN ({json_types}), try_cast(person ->> '{key}' AS {sql_type}), NULL)"


def _json_id(key: str) -> str:
    return _json_value(key, "'BIGINT', 'UBIGINT'", "BIGINT")


def _json_text(key: str) -> str:
    return _json_value(key, "'VARCHAR'", "TEXT")


STAFF_JSON_IMPORT = f"""
    WITH files AS (
        SELECT file_id, if(json_valid(body), body, 'null')::JSON -> '$[*]' AS people FROM staff_json),
    listed AS (
        SELECT file_id, generate_subscripts(people, 1)::INT AS element_no, unnest(people) AS person
        FROM files WHERE list_bool_and([json_type(p) = 'OBJECT' FOR p IN people]))
    SELECT file_id, element_no, {_json_id("staff_id")} AS staff_id,
        {_json_text("first_name")} AS first_name, {_json_text("last_name")} AS last_name,
        {_json_id("address_id")} AS address_id, {_json_text("email")} AS email,
        {_json_id("store_id")} AS store_id, {_json_value("active", "'BOOLEAN'", "BOOL")} AS active,
        {_json_text("username")} AS username,
        if(regexp_full_match(person ->> 'last_update', '{_DATE_PATTERN}T{_TIME_PATTERN}Z'),
            try_cast(person ->> 'last_update' AS TIMESTAMP), NULL) AS last_update,
        {_json_text("picture")} IS NOT NULL AS has_picture
    FROM listed"""

TYPED_STAGE_INSERT = with_campaign_ctes(
    """
    SELECT film_id, title, length(title)::INT AS title_length, count(*) AS refused_rows
    FROM facts WHERE greatest(length(title), length(category_name)) > 50 GROUP BY ALL"""
)
