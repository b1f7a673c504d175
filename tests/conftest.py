import inspect
import os
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import run_concurrently, settings, write_tables

_OUTCOME_KEY = pytest.StashKey()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session with one task retry, two buckets per table and a non-UTC, non-Moscow zone."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.priceloom.buckets", "2")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(autouse=True)
def started_together(request, tmp_path_factory):
    """Run all of a module's tests marked ``together`` concurrently when the first one is set up.

    Each test gets its own temporary directories. Any other fixtures it uses must have module scope
    or wider.
    """

    def bind_test_args(item):
        tmp_dir = tmp_path_factory.mktemp("together")
        overrides = {"tmp_path": tmp_dir, "output_dir": str(tmp_dir / "output")}
        overrides |= item.callspec.params if hasattr(item, "callspec") else {}
        param_names = inspect.signature(item.function).parameters
        args = (
            overrides[name] if name in overrides else request.getfixturevalue(name)
            for name in param_names
        )
        return partial(item.function, *args)

    if (
        request.node.get_closest_marker("together")
        and _OUTCOME_KEY not in request.node.stash
    ):
        module_items = (
            item for item in request.session.items if item.module is request.module
        )
        marked_items = {
            item.name: item
            for item in module_items
            if item.get_closest_marker("together")
        }
        tests = {name: bind_test_args(item) for name, item in marked_items.items()}
        session = request.getfixturevalue("spark")
        # Restore this setting afterwards: operators toggling it concurrently could leave it on.
        with settings(
            session, {_SHUFFLE_CLEANUP_CONF: session.conf.get(_SHUFFLE_CLEANUP_CONF)}
        ):
            for name, outcome in run_concurrently(session, **tests).items():
                marked_items[name].stash[_OUTCOME_KEY] = outcome


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the stashed outcome of a test that already ran concurrently instead of rerunning it."""
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True
