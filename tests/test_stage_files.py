"""Test that stage output files are sorted and compressed to reduce storage size."""

from pathlib import Path

import pyarrow.parquet as pq

from matinee.jobs.campaign import campaign_build
from matinee.sources.store import Store


def test_fact_files_are_sorted_by_film_id_and_zstd_compressed(spark, untidy, output):
    campaign_build(spark, untidy, output, stop_after=1)
    (folder,) = Store(spark, output)["complete_joint_dataset"].folders()
    files = [pq.ParquetFile(path) for path in Path(folder).glob("*.parquet")]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }
    for file in files:
        film_ids = file.read()["film_id"].to_pylist()
        assert film_ids == sorted(film_ids)
