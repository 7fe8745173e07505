"""Build small synthetic film rental datasets and write them as Parquet input tables for the jobs."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DecimalType, StringType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_type

from matinee.sources.layouts import READABLE_SCHEMAS

NOON = datetime(2024, 3, 1, 12)

_DEFAULTS_BY_TYPE = {
    StringType: "",
    TimestampNTZType: NOON,
    DecimalType: Decimal("1.99"),
}


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    schema = pa.schema(
        [
            (field.name, to_arrow_type(field.type))
            for field in READABLE_SCHEMAS[table].fields
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class Shop:
    """Accumulate test rows by table, using defaults for any required columns that are omitted."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = defaultdict(list)

    def add(self, table: str, **values) -> dict:
        required_fields = [
            field for field in READABLE_SCHEMAS[table].fields if field.required
        ]
        row = {
            field.name: _DEFAULTS_BY_TYPE.get(type(field.type), 1)
            for field in required_fields
        } | values
        self.rows[table].append(row)
        return row

    def film(
        self, film_id: int, title: str = "", categories=(), cast=(), **values
    ) -> None:
        """Add a film and one inventory row whose inventory_id equals film_id."""
        self.add(
            "film", film_id=film_id, title=title or f"FILM {film_id:04d}", **values
        )
        self.add("inventory", inventory_id=film_id, film_id=film_id, store_id=1)
        for name in categories:
            existing_names = [row["name"] for row in self.rows["category"]]
            if name not in existing_names:
                self.add("category", category_id=len(existing_names), name=name)
            self.add(
                "film_category",
                film_id=film_id,
                category_id=[*existing_names, name].index(name),
            )
        for actor_id in cast:
            self.add("film_actor", film_id=film_id, actor_id=actor_id)

    def actor(
        self, actor_id: int, first_name: str = "ADA", last_name: str = ""
    ) -> None:
        self.add(
            "actor",
            actor_id=actor_id,
            first_name=first_name,
            last_name=last_name or f"{actor_id}",
        )

    def rent(
        self, customer_id: int | None, *copies: int | None, at=NOON, **values
    ) -> None:
        for inventory_id in copies:
            rental = {
                "rental_id": len(self.rows["rental"]),
                "rental_date": at,
                "last_update": at,
            }
            self.add(
                "rental",
                customer_id=customer_id,
                inventory_id=inventory_id,
                **(rental | values),
            )

    def deliver(self, table: str, *records: str) -> None:
        """Add a CSV file with a header and the given records to the csv_line table."""
        lines = self.rows["csv_line"]
        file_metadata = {
            "source_table": table,
            "file_name": f"{table}_{len(lines)}.csv",
        }
        for line_no, text in enumerate(
            [READABLE_SCHEMAS[table].header, *records], start=1
        ):
            self.add(
                "csv_line",
                line_id=len(lines),
                line_no=line_no,
                raw_text=text,
                **file_metadata,
            )

    def write(self, output_dir: Path) -> str:
        for table in READABLE_SCHEMAS:
            write_rows(table, self.rows[table], Path(output_dir) / f"{table}.parquet")
        return str(output_dir)


def make_dirty_shop(seed: int = 1) -> Shop:
    """Build a small dataset with frequent ties, duplicates, nulls and orphaned foreign keys."""
    rng, shop = random.Random(seed), Shop()
    large_id = 2**60

    def maybe_null(value, null_rate=0.05):
        return None if rng.random() < null_rate else value

    categories = {
        1: "Noir",
        2: "noir",
        3: "Épopée",
        4: "Noir",
        5: "Heist ",
        6: "Satire",
        7: "Unused",
    }
    for category_id, name in [*categories.items(), (6, "Farce")]:
        shop.add("category", category_id=category_id, name=name)

    actor_names = [
        ("MARY ANN", "O'DAY-LEE"),
        ("ÉMILE", "roux"),
        ("AL", "BO"),
        ("al", "bo"),
        ("", " X"),
    ]
    for id_offset in [*range(14), 2, 3, 3]:
        shop.actor(large_id + id_offset, *rng.choice(actor_names))
    shop.actor(large_id + 20, "TWIN", "STAR")
    shop.actor(large_id + 21, "TWIN", "STAR")

    titles = [
        "HALF-PALE ZORV'S 4TH",
        " two  spaces ",
        "ЖУРВЕЛЬ 霧",
        "<A & B>",
        "",
        "LONG " * 11,
    ]
    for film_id in [*range(60), 0, 1, 2, 2]:
        title = rng.choice(titles) + rng.choice(["", "", f"{rng.randrange(9)}"])
        rate = Decimal(rng.choice(["0.99", "2.49", "99.99"]))
        description = maybe_null(
            rng.choice(["", "a vault, a getaway", "fog and fedoras"])
        )
        shop.add(
            "film",
            film_id=film_id,
            title=title,
            rental_rate=rate,
            description=description,
        )
    for film_id in range(63):
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            shop.add(
                "film_category",
                film_id=film_id,
                category_id=rng.choice([1, 1, 2, 3, 4, 5, 6, 9]),
            )
        for id_offset in rng.sample(range(16), rng.randrange(4)) + [20, 21] * (
            film_id % 6 == 0
        ):
            shop.add("film_actor", film_id=film_id, actor_id=large_id + id_offset)
    for inventory_id in [*range(110), 0, 1, 2, None, None]:
        film_id = maybe_null(rng.randrange(62))
        store_id = maybe_null(rng.randrange(1, 5))
        shop.add(
            "inventory", inventory_id=inventory_id, film_id=film_id, store_id=store_id
        )

    dates = [datetime(2024, 10, 1) + timedelta(days=23 * step) for step in range(-9, 4)]
    for customer_id in [*range(70), None, None, large_id]:
        date_null_rate = 0.8 if customer_id in (3, 4, 5, 6) else 0.05
        for _ in range(120 if customer_id == large_id else rng.choice([1, 1, 2, 4, 8])):
            timestamp = maybe_null(rng.choice(dates), date_null_rate)
            for _ in range(rng.randint(1, 3)):
                rental_id = maybe_null(large_id + rng.randrange(1500))
                inventory_id = maybe_null(int(114 * rng.random() ** 1.5))
                overrides = {
                    name: maybe_null(rng.choice(dates), 0.2)
                    for name in ("return_date", "last_update")
                }
                shop.rent(
                    customer_id,
                    inventory_id,
                    at=timestamp,
                    rental_id=rental_id,
                    **overrides,
                )

    for rows in shop.rows.values():
        rows.extend(rng.sample(rows, len(rows) // 8))

    for store_id, manager_id in {1: 1, 2: 2, 3: None, 8: 9}.items():
        shop.add("store", store_id=store_id, manager_staff_id=manager_id)
    shop.add("staff", staff_id=1, first_name='Jo "J"', last_name="Vale, Jr. ")
    shop.add("staff", staff_id=2, first_name="Kim")
    shop.deliver(
        "rental",
        *(
            f"{maybe_null(large_id + rng.randrange(1600)) or ''},,1,2,,3,{rng.choice(dates)}\r"
            for _ in range(200)
        ),
        "1,2",
    )

    for part_id in range(25):
        name, brand = maybe_null(rng.choice("abc"), 0.3), maybe_null(rng.choice("XYZW"))
        shop.add("part", p_partkey=part_id, p_name=name, p_brand=brand)
    for order_id in range(50):
        customer_id = maybe_null(rng.randrange(20))
        timestamp = maybe_null(rng.choice(dates), 0.3)
        shop.add(
            "orders", o_orderkey=order_id, o_custkey=customer_id, o_orderdate=timestamp
        )
    for _ in range(160):
        shop.add(
            "lineitem",
            l_orderkey=rng.randrange(53),
            l_partkey=maybe_null(rng.randrange(27)),
        )
    return shop
