from __future__ import annotations

import os
from functools import partial

import pytest

from forecourt.plans.searches import TuningMode
from forecourt.plans.training import train_models
from forecourt.runtime import local_table
from forecourt.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a list of tuples and a schema."""
    return partial(local_table, spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr("forecourt.operators.lookup.MAX_BROADCAST_ROWS", 0)


@pytest.fixture(scope="session")
def history(data_dir) -> str:
    return f"{data_dir}/observations.parquet"


@pytest.fixture(scope="session")
def trained(spark, history, tmp_path_factory) -> tuple[str, dict]:
    """Run a quick training job and return the model directory and summary rows keyed by model."""
    model_dir = str(tmp_path_factory.mktemp("models"))
    summary_df = train_models(
        spark, history, model_dir, tuning=TuningMode.QUICK
    ).summary
    return model_dir, {
        row.model: row for row in summary_df.orderBy("model_order").collect()
    }
