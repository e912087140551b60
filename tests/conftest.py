import os
from pathlib import Path

import pytest

from payrisk.operators.joins import BROADCAST_LIMIT_SETTING
from payrisk.runtime import build_session
from tests.awkward import write_warehouse
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a non-UTC time zone to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Jobs on small tables finish before the optimising JIT compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "3",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_warehouse(spark, folder)
    return str(folder)


@pytest.fixture(params=["broadcast", "shuffled"])
def join_mode(request, spark):
    """Run a test twice: with broadcast joins enabled, and with them disabled to force shuffle joins."""
    no_broadcast_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf if request.param == "shuffled" else {}):
        yield request.param
