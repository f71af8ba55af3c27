import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from changeledger.operators.skew import HEAVY_KEY_ROWS
from changeledger.runtime import build_session
from changeledger.sources.store import Store
from tests.samples import make_edge_case_tables, write_tables

_OUTCOME = pytest.StashKey[Future]()

# Test time is dominated by planning small jobs, which creates many classes and short-lived objects.
_JAVA_OPTIONS = (
    "-XX:+UseParallelGC",
    "-Xms6g",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
)


def _is_concurrent(item) -> bool:
    return item.get_closest_marker("concurrent") is not None


def pytest_collection_modifyitems(items):
    items.sort(key=_is_concurrent)


def pytest_pyfunc_call(pyfuncitem):
    if _OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def start_concurrent_tests(request):
    """Run tests marked `concurrent` in background threads, as one Spark test leaves cores idle."""
    pool = ThreadPoolExecutor(6)
    path_factory = request.getfixturevalue("tmp_path_factory")
    for item in filter(_is_concurrent, request.session.items):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        tmp_dir = path_factory.mktemp("concurrent")
        store = Store(request.getfixturevalue("spark"), str(tmp_dir / "store"))
        params = {**params, "tmp_path": tmp_dir, "store": store}
        kwargs = {
            name: params[name] if name in params else request.getfixturevalue(name)
            for name in inspect.signature(item.function).parameters
        }
        item.stash[_OUTCOME] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "512k",
        "spark.driver.extraJavaOptions": " ".join(_JAVA_OPTIONS),
        # Cost tests read their stage metrics after background tests have run many more stages.
        "spark.ui.retainedJobs": "10000",
        "spark.ui.retainedStages": "10000",
        # A time zone with daylight saving time exposes results that depend on the time zone.
        "spark.sql.session.timeZone": "Europe/London",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Return a session with the skewed-key threshold lowered to 30 rows."""
    session = spark.newSession()
    session.conf.set(HEAVY_KEY_ROWS, "30")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def hostile() -> dict[str, list[dict]]:
    return make_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def hostile_dir(hostile, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("hostile"), hostile)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def inputs(spark, slicing_spark, data_root, hostile_dir, empty_dir):
    """Map each test dataset name to its Spark session and data directory."""
    return {
        "sample": (spark, f"{data_root}/sf0.001"),
        "hostile": (slicing_spark, hostile_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
