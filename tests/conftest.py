import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from taxolink.plans.catalogue import all_plans
from taxolink.runtime import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder of the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sf0.01", "hand-made"])
def tables_dir(request, data_root, odd_dir) -> Path:
    """Parametrize tests over realistic sample tables and small handwritten edge-case tables."""
    return odd_dir if request.param == "hand-made" else data_root / request.param


def _get_plan_name(item: pytest.Function) -> str:
    return item.callspec.params.get(
        "plan_name", item.originalname.removeprefix("test_")
    )


@pytest.fixture(scope="module")
def plan_results(request, spark, tables_dir):
    """Yield a future for the rows of each plan in the test module, keyed by plan name.

    Plans run concurrently because a single plan leaves most cores idle.
    """

    def run_plan(name):
        return records(all_plans()[name](spark, str(tables_dir)))

    module_items = (item for item in request.session.items if item.path == request.path)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_plan, name)
        for name in dict.fromkeys(map(_get_plan_name, module_items))
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def plan_rows(request, plan_results) -> list[dict]:
    """Return the rows of the plan given by the test's ``plan_name`` parameter, or else its name."""
    return plan_results[_get_plan_name(request.node)].result()
