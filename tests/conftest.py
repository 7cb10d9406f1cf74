"""Shared fixtures for the Spark session, source table directories and thread pool."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from kudoscope import build_session
from tests.samples import generate_messy_tables
from tests.support import write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Neither UTC nor the reporting time zone, to expose any dependence on this setting.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def pool() -> Iterator[ThreadPoolExecutor]:
    """Yield a thread pool to run independent Spark jobs, since planning dominates small jobs."""
    executor = ThreadPoolExecutor(max_workers=6)
    yield executor
    executor.shutdown(cancel_futures=True)
