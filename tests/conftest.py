from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from chicane.session import build_session
from chicane.sources.store import Store
from tests.odd_exports import write_edge_case_exports
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
        # Use a time zone with a half-hour offset and daylight saving to catch time-zone-dependent results.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_exports(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample", "odd"])
def folder(request: pytest.FixtureRequest, odd_folder: str) -> str:
    """Return an exports folder, parametrized over the sample data and the synthetic edge-case dataset."""
    return get_data_folder("sf0.01") if request.param == "sample" else odd_folder


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
