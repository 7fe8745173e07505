"""Tests for per-task data volume in the column profiling job."""

import re

from matinee.jobs.profiling import source_column_profile
from tests.shop import Shop


def test_each_task_aggregates_bounded_partition_of_one_column(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr("matinee.session.ROWS_PER_PARTITION", 10, raising=False)
    shop = Shop()
    shop.rent(7, *range(60), *[0] * 10)
    profile = source_column_profile(spark, shop.write(tmp_path))
    assert profile.filter(
        "table_name = 'rental' AND column_name = 'inventory_id'"
    ).first()[2:] == (70, 0, 60, 11)
    plans = written_plans()
    assert set(re.findall(r"hashpartitioning\(\w+#\w+, (\d+)\)", plans)) == {"7"}
    assert {schema.count(":") for schema in re.findall("ReadSchema: (.*)", plans)} == {
        1
    }
