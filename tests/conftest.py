import os
from functools import partial
from pathlib import Path

import pytest

from tests.odd_rows import generate_edge_case_rows
from tests.support import read_tables, settings, write_tables
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "50",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def chain(test_data) -> str:
    """Path to the sf0.01 dataset, which has enough sales to test the accuracy of models and sketches."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def odd(test_data, tmp_path_factory) -> str:
    """Path to a copy of the smallest dataset with edge-case rows appended."""
    base_rows = read_tables(test_data / "sf0.001")
    edge_case_rows = generate_edge_case_rows(seed=1)
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        **{name: base_rows[name] + edge_case_rows[name] for name in base_rows}
    )


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes the given rows as a plain-file warehouse and returns its path."""
    return partial(write_tables, tmp_path / "tables")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins so that jobs use their large-table code paths."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
