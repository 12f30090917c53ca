"""Shared fixtures for the Spark session and test data directories."""

import os
import shutil
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from staffmart.plans.star_etl import store_star
from staffmart.session import build_session
from staffmart.sources.star_store import StarStore
from tests.awkward import generate_edge_case_tables
from tests.support import EDGE_RECORDS, make_df, write_tables

# Tests run many tiny queries, so the optimizing JIT and a parallel GC are not worth their overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=256m",
    "-XX:+UseSerialGC",
    "-Xms1g",
    # Without its native library, Hadoop spawns a process for every local file that it creates.
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else "",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "staffmart tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable auto-broadcast joins and partition coalescing to exercise large-input code paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def edge_records(spark) -> DataFrame:
    return make_df(spark, EDGE_RECORDS)


@pytest.fixture(scope="session")
def edge_star_folder(spark, edge_records, tmp_path_factory) -> Path:
    star_dir = tmp_path_factory.mktemp("star")
    store_star(edge_records, StarStore(spark, str(star_dir)))
    return star_dir


@pytest.fixture
def edge_store(spark, edge_star_folder, tmp_path) -> StarStore:
    """Return a per-test copy of the edge-case star schema that is safe to modify."""
    return StarStore(spark, str(shutil.copytree(edge_star_folder, tmp_path / "star")))
