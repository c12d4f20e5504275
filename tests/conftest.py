import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from corkboard.operators.narrowing import BROADCAST_KEYS_SETTING
from corkboard.operators.skew import HOT_KEY_SETTING
from corkboard.session import default_settings, get_or_create_session
from tests.awkward import write_edge_case_tables

# Each Hypothesis example runs a full Spark job, so deadlines would only measure machine speed.
settings.register_profile(
    "spark", deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with a DST transition in the data's date range, to expose time zone bugs."""
    session = get_or_create_session(
        "corkboard tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory):
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return output_dir


@pytest.fixture
def as_if_huge(spark):
    """Force small data through the large-scale code paths: salting, blocking and shuffle joins."""
    settings = {
        HOT_KEY_SETTING: "20",
        BROADCAST_KEYS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        yield
