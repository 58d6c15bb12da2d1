import os
from pathlib import Path

import pytest

from tests import datasets
from wagebasket import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def worked(tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("worked"), **datasets.make_example_tables()
    )


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("messy"), **datasets.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def sparse(tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("sparse"), **datasets.make_sparse_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return datasets.write(tmp_path_factory.mktemp("empty"))
