import os
from contextlib import ExitStack

import pytest

from tests.datasets import make_edge_case_tables, write_tables
from tests.planted import make_synthetic_df
from tests.settings import LARGE_TABLE_CONF, configured
from tillcast.models import binned, training_set
from tillcast.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Far from UTC, so that any accidental time zone shift changes a result.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def planted(spark):
    return make_synthetic_df(spark)


@pytest.fixture
def without_vectors(monkeypatch):
    """Fail if a fit shuffles and caches its rows as MLlib vectors."""
    monkeypatch.delattr(training_set.TrainingSet, "vectors")


@pytest.fixture
def always_binned(monkeypatch, without_vectors):
    """Force the binned tree training used for large tables, split across several tasks."""
    monkeypatch.setattr(training_set, "MLLIB_ROWS", 0)
    monkeypatch.setattr(binned, "LEAST_TASK_ROWS", 200)


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def nothing_is_small(configure):
    configure(LARGE_TABLE_CONF)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
