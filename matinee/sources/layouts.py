"""Schemas for source tables, input files and typed outputs.

Schemas define types, required columns and maximum string lengths, but no key constraints:
duplicate IDs, duplicate rows and orphaned foreign keys are all allowed.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
SMALLINT = ShortType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)


@dataclass(frozen=True)
class Field:
    """A column definition.

    `width` is the maximum string length in code points. `header` is the column's name in input
    files, if different. `padded` columns have trailing spaces trimmed on ingestion. `secret`
    columns are excluded from all results.
    """

    name: str
    type: DataType
    required: bool = False
    width: int | None = None
    header: str | None = None
    padded: bool = False
    secret: bool = False


class TableSchema:
    """The ordered column definitions of a table."""

    def __init__(self, name: str, *fields: Field):
        self.name = name
        self.fields = fields

    @property
    def schema(self) -> StructType:
        public_fields = [field for field in self.fields if not field.secret]
        return StructType(
            [StructField(f.name, f.type, not f.required) for f in public_fields]
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def header(self) -> str:
        """The expected header line of an input CSV file."""
        return ",".join(field.header or field.name for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns from `df` in order and cast them to their declared types."""
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )


def _index_by_name(schemas: Iterable[TableSchema]) -> dict[str, TableSchema]:
    return {schema.name: schema for schema in schemas}


RENTAL = TableSchema(
    "rental",
    Field("rental_id", ID),
    Field("rental_date", TIME),
    Field("inventory_id", ID),
    Field("customer_id", ID),
    Field("return_date", TIME),
    Field("staff_id", ID),
    Field("last_update", TIME),
)
INVENTORY = TableSchema(
    "inventory",
    Field("inventory_id", ID),
    Field("film_id", ID),
    Field("store_id", ID),
    Field("last_update", TIME),
)
FILM = TableSchema(
    "film",
    Field("film_id", ID, required=True),
    Field("title", TEXT, required=True, width=255),
    Field("description", TEXT),
    Field("release_year", TEXT),
    Field("language_id", ID, required=True),
    Field("original_language_id", ID),
    Field("rental_duration", SMALLINT, required=True),
    Field("rental_rate", DecimalType(4, 2), required=True),
    Field("length", SMALLINT),
    Field("replacement_cost", DecimalType(5, 2)),
    Field("rating", TEXT, width=5),
    Field("last_update", TIME, required=True),
    Field("special_feature", TEXT),
    Field("fulltext", TEXT, required=True),
)
FILM_CATEGORY = TableSchema(
    "film_category",
    Field("film_id", ID, required=True),
    Field("category_id", ID, required=True),
    Field("last_update", TIME, required=True),
)
CATEGORY = TableSchema(
    "category",
    Field("category_id", ID, required=True),
    Field("name", TEXT, required=True, width=25),
    Field("last_update", TIME, required=True),
)
FILM_ACTOR = TableSchema(
    "film_actor",
    Field("actor_id", ID, required=True),
    Field("film_id", ID, required=True),
    Field("last_update", TIME, required=True),
)
ACTOR = TableSchema(
    "actor",
    Field("actor_id", ID, required=True),
    Field("first_name", TEXT, required=True, width=45),
    Field("last_name", TEXT, required=True, width=45),
    Field("last_update", TIME, required=True),
)

STORE = TableSchema(
    "store",
    Field("store_id", ID, required=True),
    Field("manager_staff_id", ID),
    Field("address_id", ID),
    Field("last_update", TIME),
)
STAFF = TableSchema(
    "staff",
    Field("staff_id", ID, required=True),
    Field("first_name", TEXT),
    Field("last_name", TEXT),
    Field("address_id", ID),
    Field("email", TEXT),
    Field("store_id", ID),
    Field("active", BooleanType()),
    Field("username", TEXT),
    Field("password", TEXT, secret=True),
    Field("last_update", TIME),
    Field("picture", BinaryType()),
)
STAFF_LIST = TableSchema(
    "staff_list",
    Field("id", ID),
    Field("name", TEXT, padded=True),
    Field("address", TEXT),
    Field("zip_code", TEXT, header="zip code"),
    Field("phone", TEXT),
    Field("city", TEXT),
    Field("country", TEXT),
    Field("sid", ID),
)
LANGUAGE = TableSchema(
    "language",
    Field("language_id", ID, required=True),
    Field("name", TEXT, padded=True),
    Field("last_update", TIME),
)
CITY = TableSchema(
    "city",
    Field("city_id", ID, required=True),
    Field("city", TEXT),
    Field("country_id", ID),
    Field("last_update", TIME),
)
COUNTRY = TableSchema(
    "country",
    Field("country_id", ID, required=True),
    Field("country", TEXT),
    Field("last_update", TIME),
)
CATEGORY_SALES = TableSchema(
    "sales_by_film_category",
    Field("category", TEXT),
    Field("total_sales", MONEY),
)
STORE_SALES = TableSchema(
    "sales_by_store",
    Field("store", TEXT),
    Field("manager", TEXT),
    Field("total_sales", MONEY),
)

CSV_LINE = TableSchema(
    "csv_line",
    Field("line_id", ID, required=True),
    Field("source_table", TEXT, required=True),
    Field("file_name", TEXT, required=True),
    Field("line_no", IntegerType(), required=True),
    Field("raw_text", TEXT, required=True),
)
STAFF_JSON = TableSchema(
    "staff_json",
    Field("file_id", ID, required=True),
    Field("file_name", TEXT, required=True),
    Field("body", TEXT),
)

ORDERS = TableSchema(
    "orders",
    Field("o_orderkey", ID, required=True),
    Field("o_custkey", ID),
    Field("o_orderdate", TIME),
)
LINEITEM = TableSchema(
    "lineitem", Field("l_orderkey", ID, required=True), Field("l_partkey", ID)
)
PART = TableSchema(
    "part",
    Field("p_partkey", ID, required=True),
    Field("p_name", TEXT),
    Field("p_brand", TEXT),
)

NARROW_RENTAL_FACTS = TableSchema(
    "narrow_rental_facts",
    Field("customer_id", ID),
    Field("film_id", ID),
    Field("title", TEXT, width=50),
    Field("rental_date", TIME),
    Field("category_name", TEXT, width=50),
)
CAMPAIGN = TableSchema(
    "final_data_asset",
    Field("customer_id", ID, required=True),
    *(
        Field(section + suffix, TEXT)
        for section in ("cat_1", "cat_2", "actor")
        for suffix in ("", "_reco_1", "_reco_2", "_reco_3")
    ),
    *(Field(f"insights_{section}", TEXT) for section in ("cat_1", "cat_2", "actor")),
)

CAMPAIGN_SOURCES = _index_by_name(
    [RENTAL, INVENTORY, FILM, FILM_CATEGORY, CATEGORY, FILM_ACTOR, ACTOR]
)
INGESTIBLE_SCHEMAS = CAMPAIGN_SOURCES | _index_by_name(
    [STORE, STAFF, STAFF_LIST, LANGUAGE, CITY, COUNTRY, CATEGORY_SALES, STORE_SALES]
)
READABLE_SCHEMAS = INGESTIBLE_SCHEMAS | _index_by_name(
    [CSV_LINE, STAFF_JSON, ORDERS, LINEITEM, PART]
)
