"""Read and parse input files that each contain a single JSON array of objects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    from_json,
    get,
    json_array_length,
    lit,
    schema_of_variant,
    size,
    transform,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

# Valid JSON tokens (RFC 8259). Spark's parser also accepts single quotes, NaN and unescaped control
# characters, and returns partial results for malformed objects.
_JSON_TOKEN_PATTERNS = (
    r"[ \t\r\n\[\]{}:,]++",
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"',
    r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?",
    "true|false|null",
)
_VALID_TOKENS_PATTERN = rf"\A(?:{'|'.join(_JSON_TOKEN_PATTERNS)})*+\z"


def read_json_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each `.json` file under `input_dir` as one row with its ID (a path hash), name and body."""
    files_df = spark.read.text(
        input_dir, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("body"),
    )


def parse_objects(body: Column, keys: Sequence[str]) -> Column:
    """Parse `body` into structs with `keys` as variant fields, or null if it is not an array of objects.

    Other keys are never decoded. For duplicate keys, the last value is used.
    """
    array_schema = ArrayType(
        StructType([StructField(key, VariantType()) for key in keys])
    )
    # Spark ignores content after the first value. Wrap the body in an outer array, with and without
    # a trailing sentinel: both lengths are correct only if the body is exactly one JSON value.
    wrapped = from_json(concat(lit("["), body, lit("]")), ArrayType(array_schema))
    length_with_sentinel = json_array_length(concat(lit("["), body, lit(",0]")))
    objects = transform(array(wrapped), _extract_single_object_array)[0]
    return when(
        body.rlike(_VALID_TOKENS_PATTERN) & (length_with_sentinel == 2), objects
    )


def _extract_single_object_array(values: Column) -> Column:
    first = get(values, 0)
    return when(
        (size(values) == 1) & forall(first, lambda item: item.isNotNull()), first
    )


def cast_if_type_matches(value: Column, type_name: str) -> Column:
    """Cast a variant to `type_name` (bigint, string or boolean), returning null on a type mismatch."""
    return when(
        schema_of_variant(value) == type_name.upper(),
        variant_get(value, "$", type_name),
    )
