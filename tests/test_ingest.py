"""Tests for CSV and JSON ingestion. All malformed records and passwords here are synthetic test data."""

import gzip
import json
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from matinee.jobs import ingest, stages
from matinee.sources.csv_delivery import HeaderError
from matinee.sources.layouts import CAMPAIGN_SOURCES, INGESTIBLE_SCHEMAS
from matinee.sources.store import Store
from tests.compare import assert_matches_sql, rows
from tests.shop import Shop

TIMESTAMP_TEXT = "2025-01-03 03:10:11.000"
PARSED_TIMESTAMP = datetime(2025, 1, 3, 3, 10, 11)


def write_csv(input_dir: Path, table: str, *records: str, name: str = "") -> None:
    path = input_dir / (name or f"{table}.csv")
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "\r\n".join([INGESTIBLE_SCHEMAS[table].header, *records]).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def read_published_text(output: str) -> str:
    return " ".join(
        str(pq.read_table(file).to_pylist()) for file in Path(output).rglob("*.parquet")
    )


def test_rejected_records_report_first_validation_error(spark, tmp_path, output):
    long_name = "N" * 46
    expected_errors = {
        "": ("shape", None),
        "\r": ("shape", None),
        "1,A,B": ("shape", None),
        f"1,A,B,{TIMESTAMP_TEXT},": ("shape", None),
        f'1,"A,B,{TIMESTAMP_TEXT}': ("shape", None),
        f'1,A"A,B,{TIMESTAMP_TEXT}': ("shape", None),
        f'1,"A" ,B,{TIMESTAMP_TEXT}': ("shape", None),
        f'1,A,B,{TIMESTAMP_TEXT},"': ("shape", None),
        f'"",A,B,{TIMESTAMP_TEXT}': ("type", "actor_id"),
        f"1,A,B,{TIMESTAMP_TEXT}\r\r": ("type", "last_update"),
        f",{long_name},B,yesterday": ("type", "last_update"),
        "actor_id,first_name,last_name,last_update": ("type", "actor_id"),
        f"1,{long_name},,{TIMESTAMP_TEXT}": ("missing", "last_name"),
        f"1,{long_name},{long_name},{TIMESTAMP_TEXT}": ("length", "first_name"),
    }
    shop = Shop()
    shop.deliver("actor", *expected_errors, f'"1","",{"𐐀" * 45},"{TIMESTAMP_TEXT}"\r')
    shop.deliver("staff_list", "not one of the seven tables")
    rejected = rows(ingest.csv_rejected_lines(spark, shop.write(tmp_path), output))
    assert [row[3:] for row in rejected] == [
        (n, *error) for n, error in enumerate(expected_errors.values(), start=2)
    ]
    assert [row[-1] for row in rows(Store(spark, output)["quarantine"].read())] == list(
        expected_errors
    )


def test_film_import_preserves_text_and_prices(spark, tmp_path):
    description = 'a "long", long tale ' * 20_000
    escaped = description.replace('"', '""')
    shop = Shop()
    shop.deliver(
        "film",
        f'{2**62}," ÉTÉ, 霧 ","{escaped}",MMV,1,,3,2.495,,10,"",{TIMESTAMP_TEXT},a\\b,""',
    )
    (film,) = rows(ingest.film_csv_import(spark, shop.write(tmp_path)))
    assert film[1:8] == (2**62, " ÉTÉ, 霧 ", description, "MMV", 1, None, 3)
    assert film[8:] == (
        Decimal("2.50"),
        None,
        Decimal("10.00"),
        "",
        PARSED_TIMESTAMP,
        "a\\b",
        "",
    )


def test_staff_list_import_trims_only_trailing_spaces_in_names(spark, tmp_path, output):
    shop = Shop()
    shop.deliver(
        "staff_list", '1," Jo\t  ","1 Row ",00123," ",X,Y,2', ",,,,,,,", "1,,,,,,,two"
    )
    assert rows(ingest.staff_list_csv_import(spark, shop.write(tmp_path), output)) == [
        (1, 1, " Jo\t", "1 Row ", "00123", " ", "X", "Y", 2),
        (2, *[None] * 8),
    ]
    assert (
        Store(spark, output)["staff_list_quarantine"].read().first().column_name
        == "sid"
    )


def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, output, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    input_dir = tmp_path / "week one"
    records = [f"{n},{n},{TIMESTAMP_TEXT}" if n % 97 else "" for n in range(2, 1000)]
    write_csv(input_dir, "film_actor", *records, name="film_actor_001.csv")
    write_csv(
        input_dir,
        "film_actor",
        "x,1,",
        f"1,1,{TIMESTAMP_TEXT}",
        name="film_actor/late.csv.gz",
    )
    (input_dir / "notes.txt").write_text("not a table")

    assert rows(ingest.source_tables_load(spark, str(input_dir), output)) == [
        ("film_actor", 1000, 989, 10, 1, 0, 0)
    ]
    error_locations = rows(
        Store(spark, output)["quarantine"].read().select("file_name", "line_no")
    )
    empty_lines = [("film_actor_001.csv", n) for n in range(97, 1000, 97)]
    assert error_locations == [("film_actor/late.csv.gz", 2), *empty_lines]


def test_header_mismatch_fails_load(spark, tmp_path, output):
    (tmp_path / "film_actor.csv").write_text(
        f"film_id,actor_id,last_update\n1,2,{TIMESTAMP_TEXT}\n"
    )
    with pytest.raises(HeaderError, match="film_actor.csv"):
        ingest.source_tables_load(spark, str(tmp_path), output)
    assert not Path(output).exists()


def test_directory_without_csv_files_does_not_truncate_tables(spark, tmp_path, output):
    write_csv(tmp_path, "actor", name="actor.csv.bak")
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        ingest.source_tables_load(spark, str(tmp_path), output)
    assert not Path(output).exists()


def test_csv_round_trip_preserves_tables(spark, untidy, tmp_path, output):
    for name in CAMPAIGN_SOURCES:
        duckdb.read_parquet(f"{untidy}/{name}.parquet").write_csv(
            str(tmp_path / f"{name}.csv")
        )
    ingest.source_tables_load(spark, str(tmp_path), output)
    for name in CAMPAIGN_SOURCES:
        assert_matches_sql(Store(spark, output)[name].read(), untidy, f"FROM {name}")


def test_load_is_idempotent_and_feeds_downstream_jobs(spark, tmp_path, output):
    input_dir = tmp_path / "delivery"
    write_csv(input_dir, "rental", f"1,{TIMESTAMP_TEXT},5,9,,,")
    write_csv(input_dir, "inventory", "5,3,,")
    write_csv(input_dir, "film", f'3,FOG,,,1,,3,1,,,,{TIMESTAMP_TEXT},,""')
    write_csv(input_dir, "film_category", f"3,2,{TIMESTAMP_TEXT}")
    write_csv(input_dir, "category", f"2,Noir,{TIMESTAMP_TEXT}")
    for _ in range(2):
        ingest.source_tables_load(spark, str(input_dir), output)
    assert rows(stages.category_counts(spark, output)) == [
        (9, "Noir", 1, PARSED_TIMESTAMP)
    ]
    for name, layout in CAMPAIGN_SOURCES.items():
        assert Store(spark, output)[name].read().schema == layout.schema.toNullable()


def test_all_tables_load_excludes_passwords(spark, tmp_path, output):
    input_dir = tmp_path / "delivery"
    write_csv(input_dir, "language", f'1,"Quelish     ",{TIMESTAMP_TEXT}')
    write_csv(input_dir, "sales_by_store", '"Rulsko,Quelithia",Jo Vale,1234.5')
    write_csv(
        input_dir,
        "staff",
        f"1,Jo,Vale,3,,1,true,jo,made-up-1,{TIMESTAMP_TEXT},",
        "2,made-up-2",
    )
    ingest.all_tables_load(spark, str(input_dir), output)

    store = Store(spark, output)
    assert rows(store["language"].read()) == [(1, "Quelish", PARSED_TIMESTAMP)]
    assert rows(store["sales_by_store"].read()) == [
        ("Rulsko,Quelithia", "Jo Vale", Decimal("1234.50"))
    ]
    assert rows(store["staff"].read()) == [
        (1, "Jo", "Vale", 3, None, 1, True, "jo", PARSED_TIMESTAMP, None)
    ]
    assert rows(store["quarantine"].read().select("file_name", "line_no")) == [
        ("staff.csv", 3)
    ]
    assert "made-up" not in read_published_text(output)


def import_staff_json(spark, input_dir: Path, bodies: list, output: str) -> list[tuple]:
    shop = Shop()
    for file_id, body in enumerate(bodies):
        shop.add("staff_json", file_id=file_id, file_name=f"{file_id}.json", body=body)
    return rows(ingest.staff_json_import(spark, shop.write(input_dir), output))


def test_json_values_must_match_column_types(spark, tmp_path, output):
    body = f"""[
        {{"staff_id": 1, "staff_id": {2**63 - 1}, "first_name": "Zo\\u00eb \\"Z\\"", "active": false,
          "last_update": "2024-09-29T02:30:00.25Z", "picture": "", "password": "made-up"}},
        {{"staff_id": {2**63}, "address_id": 1.0, "store_id": "2", "first_name": 3, "Email": "x",
          "last_name": {{"a": 1, "a": 2}}, "active": "true", "username": "kim", "picture": [],
          "last_update": "2024-02-30T00:00:00Z"}},
        {{"email": "a@b.invalid", "email": null, "store_id": 1e2, "last_update": "2024-01-01T00:00:00"}}
    ]"""
    last_update = datetime(2024, 9, 29, 2, 30, 0, 250_000)
    assert import_staff_json(spark, tmp_path, [body, body[:200]], output) == [
        (
            0,
            1,
            2**63 - 1,
            'Zoë "Z"',
            None,
            None,
            None,
            None,
            False,
            None,
            last_update,
            True,
        ),
        (0, 2, *[None] * 7, "kim", None, False),
        (0, 3, *[None] * 9, False),
    ]
    assert "made-up" not in read_published_text(output)


def test_json_validation_matches_strict_parser(spark, tmp_path, output):
    rng = random.Random(2)
    valid_json = '[{"staff_id":10,"email":"a\\n","shift":{"days":[1,true]}}, {"username":{"b":null}}]'
    bodies = [
        None,
        "",
        " ",
        "[]",
        " [ {} ]\n",
        "{}",
        "null",
        "[null]",
        "[{},1]",
        "[[{}]]",
        '[""]',
    ]
    bodies += [
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{}],0]",
        "[{},]",
        "[{'a':1}]",
        '[{"a":NaN}]',
        '""',
    ]
    for _ in range(2500):
        pos = rng.randrange(len(valid_json))
        num_deleted = rng.randrange(3)
        bodies.append(
            valid_json[:pos]
            + rng.choice(["", *"[]{}\",:\\0-.e \n'"])
            + valid_json[pos + num_deleted :]
        )

    def count_objects(body) -> int | None:
        try:
            value = json.loads(body, parse_constant=int)
        except (TypeError, ValueError):
            return None
        is_object_array = isinstance(value, list) and all(
            isinstance(item, dict) for item in value
        )
        return len(value) if is_object_array else None

    imported = import_staff_json(spark, tmp_path, bodies, output)
    unreadable = [
        bodies[n] for n, _ in rows(Store(spark, output)["unreadable_files"].read())
    ]
    assert unreadable == [body for body in bodies if count_objects(body) is None]
    assert len(imported) == sum(count_objects(body) or 0 for body in bodies)


def test_json_files_are_read_from_directory(spark, tmp_path):
    (tmp_path / "staff.json").write_text(
        '[\n  {"staff_id": 4},\n  {"staff_id": 5}\n]\n'
    )
    staff = ingest.staff_json_import(spark, str(tmp_path))
    assert rows(staff.select("element_no", "staff_id")) == [(1, 4), (2, 5)]


def test_long_titles_are_rejected_instead_of_truncated(spark, tmp_path, output):
    shop = Shop()
    valid_title = "𐐀" * 50
    long_title = "A" * 50 + " "
    shop.film(1, valid_title, ["Noir"])
    shop.film(2, long_title, ["Noir", "Heist"])
    shop.rent(None, 1, 1, 2)
    assert rows(ingest.typed_stage_insert(spark, shop.write(tmp_path), output)) == [
        (2, long_title, 51, 2)
    ]
    stored = Store(spark, output)["narrow_rental_facts"].read()
    assert rows(stored.select("title")) == [(valid_title,), (valid_title,)]
