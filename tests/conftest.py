import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter

from starloom.session import session_builder
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse
from tests.comparing import assert_scalable, physical_plan

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

TEST_SPARK_CONF = {
    # Use a time zone with DST; results must not depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Test tables are tiny, so task startup and plan rendering dominate the run time.
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    session = session_builder(local_cores=8).config(map=TEST_SPARK_CONF).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def plans_of_writes():
    """Capture the physical plan of every Parquet write, failing any that would not scale."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(plan := physical_plan(writer._df))
        assert_scalable(plan)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield plans


@pytest.fixture
def written_plans(plans_of_writes) -> list[str]:
    """Return `plans_of_writes`, cleared for the current test."""
    plans_of_writes.clear()
    return plans_of_writes


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space
