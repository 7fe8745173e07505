import os
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matinee.session import build_session, get_local_settings, using_settings
from matinee.sources.files import Location
from tests.shop import Shop, make_dirty_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        get_local_settings(cores=min(8, os.cpu_count() or 2), memory="6g")
        | {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large UTC offset and daylight saving time expose unintended time zone conversions.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(using_settings(spark, settings))


@pytest.fixture
def written_plans(spark, monkeypatch, capsys):
    """Provide a function that returns the query plans of all DataFrames written since its last call."""
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget

    def explain_and_get_writer(df):
        df.explain("formatted")
        return get_writer(df)

    monkeypatch.setattr(dataframe_cls, "write", property(explain_and_get_writer))
    return lambda: capsys.readouterr().out


@pytest.fixture
def shuffled_bytes(configure, capsys):
    """Disable automatic broadcast joins and provide a function that runs a query and returns its shuffle bytes."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def measure_shuffle(df) -> float:
        df.collect()
        df.explain("formatted")
        sizes = re.findall(
            r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", capsys.readouterr().out
        )
        assert sizes
        return sum(
            float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit)
            for size, unit in sizes
        )

    return measure_shuffle


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject a failure between writing a version's data and committing it, and assert that the job fails."""

    @contextmanager
    def inject_commit_failure(
        table_name: str, version: int | None = None
    ) -> Iterator[None]:
        original_create_text = Location.create_text
        failing_path = f"/{table_name}/_versions/" + (
            f"{version:08d}" if version else ""
        )

        def create_text_or_fail(location: Location, text: str) -> None:
            if failing_path in location.path:
                raise OSError("stopped by the test")
            original_create_text(location, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "create_text", create_text_or_fail)
            yield

    return inject_commit_failure


def get_sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small() -> str:
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def untidy(tmp_path_factory) -> str:
    return make_dirty_shop().write(tmp_path_factory.mktemp("untidy"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return Shop().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
