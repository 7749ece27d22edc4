from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import combinations, product

import hypothesis
import pytest
from pyspark.sql import DataFrame, SparkSession

from gaugespark import Telemetry, create_session
from gaugespark.sources.schemas import SCHEMAS
from tests import awkward

pytest.register_assert_rewrite("tests.comparison")

# Each example is a Spark job over many generated rows, so a few are enough and shrinking would take minutes.
hypothesis.settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving, to expose unintended shifts of wall-clock times."""
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "3",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_input_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables()
    )


@pytest.fixture(scope="session")
def awkward_telemetry(spark: SparkSession, awkward_dir: str) -> Telemetry:
    return Telemetry.from_folder(spark, awkward_dir)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds an input table DataFrame from rows."""

    def create_df(name: str, rows: list[tuple]) -> DataFrame:
        return spark.createDataFrame(
            awkward.to_arrow_table(name, rows).select(SCHEMAS[name].names),
            SCHEMAS[name],
        )

    return create_df


@pytest.fixture(scope="session")
def dated_requests(table: Callable[[str, list[tuple]], DataFrame]) -> DataFrame:
    """Build read requests for the whole edge-case network at various intervals, bounded by dates with midnight readings."""
    bounds = [None, "2023-07-01", "2023-07-02", "2023-09-24", "2024-01-01", None]
    date_ranges = [*combinations(bounds, 2), ("2023-07-02", "2023-07-02")]
    intervals = [("T", 45), ("H", 1), ("H", 6), ("D", 1), ("W", 2), ("Q", 1)]
    requests = [
        (*dates, *interval) for dates, interval in product(date_ranges, intervals)
    ]
    return table(
        "read_requests",
        [
            (n, None, None, *request, 9, n % 5 or None, False)
            for n, request in enumerate(requests)
        ],
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that sets Spark config values, which are unset when the test ends."""
    changed_keys = set()

    def set_conf(overrides: dict) -> None:
        changed_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def at_scale(configure: Callable[[dict], None]) -> None:
    """Lower every size threshold so that small inputs exercise the hot-key and large-table code paths."""
    configure(awkward.TINY_LIMITS)
