"""Tests for versioned table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from matinee.session import run_in_parallel
from matinee.sources.files import Location
from matinee.sources.scratch import (
    IterationCheckpointer,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from matinee.sources.store import RETAINED_VERSIONS, MAX_FOLDERS, MAX_PATCHES, Store
from tests.compare import rows


@pytest.fixture
def table(spark, output):
    return Store(spark, output)["scores"]


@pytest.fixture
def scores(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key bigint, score bigint"
    )


def test_reading_unpublished_table_raises(table):
    assert not table.exists() and table.tags() == {}
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_snapshot_for_existing_readers(table, scores):
    first_df = table.replace(scores((1, 1)), tags={"batch": 1})
    first_folders = table.folders()
    table.replace(scores((2, 2)))
    assert rows(first_df) == [(1, 1)]
    assert rows(table.read()) == [(2, 2)]
    assert table.tags() == {}
    assert table.stale_folders() == first_folders


def test_failed_write_leaves_table_unchanged(table, scores):
    table.replace(scores((1, 1)), tags={"batch": 1})
    failing_df = scores((1, 5), (2, 0)).withColumn("score", expr("10 DIV score"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df, ["key"], tags={"batch": 2})
    assert rows(table.read()) == [(1, 1)]
    assert table.tags() == {"batch": 1}


def test_upsert_replaces_all_rows_per_key_including_null_keys(table, scores):
    table.upsert(scores((1, 1), (1, 2), (2, 1), (3, 1), (0, 1), (None, 1)), ["key"])
    table.upsert(scores((1, 9), (None, 9), (4, 9)), ["key"], also_remove=scores((3, 0)))
    assert rows(table.read()) == [(None, 9), (0, 1), (1, 9), (2, 1), (4, 9)]


def test_upserts_are_compacted_when_patch_limit_is_exceeded(table, scores):
    expected = {}
    for i in range(MAX_PATCHES + 2):
        table.upsert(scores((i % 3, i)), ["key"])
        expected[i % 3] = i
    assert len(table.folders()) == 1
    assert rows(table.read()) == sorted(expected.items())


def test_small_upserts_do_not_rewrite_large_table(spark, table, scores):
    expected = dict(
        rows(table.replace(spark.range(50_000).selectExpr("id AS key", "id AS score")))
    )
    (base_folder,) = table.folders()
    for i in range(MAX_PATCHES + 1):
        table.upsert(scores((i % 3, -i)), ["key"], also_remove=scores((i + 1, 0)))
        expected[i % 3] = -i
        del expected[i + 1]
    assert base_folder in table.folders() and len(table.folders()) == 3
    assert rows(table.read()) == sorted(expected.items())
    with pytest.raises(ValueError, match="upserted by"):
        table.upsert(scores((1, 1)), ["score"])


def test_patches_add_no_extra_joins_and_export_as_plain_parquet(
    spark, table, scores, tmp_path
):
    for i in range(MAX_PATCHES + 1):
        current_df = table.upsert(scores((i % 2, i)), ["key"])
    assert (
        current_df._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
    )
    table.export(str(tmp_path / "plain"))
    assert rows(spark.read.parquet(str(tmp_path / "plain"))) == [
        (0, MAX_PATCHES),
        (1, MAX_PATCHES - 1),
    ]


def test_key_lookup_avoids_full_table_scan(spark, table, scores, configure):
    table.upsert(
        spark.range(1_000_000).selectExpr(
            "nullif(id * 7 % 1000003, 0) AS key", "id AS score"
        ),
        ["key"],
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    matched_df = table.matching(
        scores((7, 0), (700_000, 0), (None, 0), (-5, 0)), ["key"]
    )
    assert rows(matched_df) == [(None, 0), (7, 1), (700_000, 100_000)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000


def test_appended_folders_are_compacted(table, scores):
    for i in range(MAX_FOLDERS + 2):
        table.append(scores((i, 0)))
    assert len(table.folders()) == 2
    assert rows(table.read()) == [(i, 0) for i in range(MAX_FOLDERS + 2)]


def test_cleanup_deletes_only_stale_folders_from_current_run(
    spark, output, table, scores
):
    Store(spark, output)["scores"].replace(scores((0, 0)))
    (previous_run_folder,) = table.folders()
    for i in range(RETAINED_VERSIONS + 2):
        table.replace(scores((i, 0)))
    assert (
        previous_run_folder in table.stale_folders()
        and len(table.stale_folders()) == RETAINED_VERSIONS
    )


def test_append_keeps_duplicates_and_is_rejected_after_upsert(table, scores):
    table.append(scores((1, 1)))
    table.append(scores((1, 1)))
    assert rows(table.read()) == [(1, 1), (1, 1)]
    table.upsert(scores((1, 2)), ["key"])
    with pytest.raises(ValueError, match="takes upserts"):
        table.append(scores((1, 3)))


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_special_characters_round_trip_in_each_format(spark, table, file_format):
    values = list(
        enumerate([" padded ", 'a, "b"', "two\nlines", "back\\slash", "霧", None])
    )
    input_df = spark.createDataFrame(values, "key bigint, label string")
    assert rows(table.replace(input_df, file_format=file_format)) == values


def test_empty_partitioned_table_preserves_schema(table, scores):
    stored_df = table.replace(scores(), partition_by=["key"])
    assert stored_df.dtypes == scores().dtypes and stored_df.isEmpty()


def test_create_text_does_not_overwrite_existing_file(spark, output):
    file = Location(spark, output) / "note"
    file.create_text("första")
    with pytest.raises(FileExistsError):
        file.create_text("second")
    assert file.read_text() == "första"


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file() -> Path:
        return Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = run_in_parallel(spark, write_scratch_file, write_scratch_file)
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark, "numbers")
    first_df = checkpointer.store(spark.range(3))
    second_df = checkpointer.store(first_df.selectExpr("id + 1 AS id"))
    assert (
        rows(second_df) == [(1,), (2,), (3,)]
        and not Path(urlparse(first_df.inputFiles()[0]).path).exists()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "numbers")
