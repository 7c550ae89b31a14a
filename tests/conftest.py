import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from squadstats.session import create_session

    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = create_session(
        "local[4]", shuffle_partitions=8, app_name="squadstats-tests",
        settings={"spark.sql.warehouse.dir": warehouse},
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


def rows(df):
    return [tuple(r) for r in df.collect()]
