"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

import itertools
import os

import pytest

from riskloom.models.features import get_valid_rows
from riskloom.models.fitting import MODEL_SPECS, Hyperparameters
from riskloom.models.registry import ModelRegistry
from riskloom.models.training import deploy_missing
from riskloom.operators import joins, ordering, sizing
from riskloom.session import build_session
from riskloom.sources.tables import read_table
from riskloom.sources.warehouse import Warehouse
from tests.edge_cases import EDGE_CASES
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with DST and a large UTC offset; results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def small_sample_dir(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def edge_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edge"), **EDGE_CASES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def usable(spark, sample_dir):
    return get_valid_rows(read_table(spark, sample_dir, "frais_medicaux"))


@pytest.fixture(scope="session")
def registry_dir(spark, usable, tmp_path_factory):
    """Return the path to a registry with both models deployed, each trained with a few trees."""
    registry = ModelRegistry(spark, str(tmp_path_factory.mktemp("registry")))
    fast_params = Hyperparameters(trees=4, depth=3, learning_rate=0.4)
    deploy_missing(
        registry, usable, [spec._replace(settings=fast_params) for spec in MODEL_SPECS]
    )
    return registry.root


@pytest.fixture
def two_trees(monkeypatch):
    """Limit boosted models to two trees, for tests that do not check accuracy."""
    original_as_parameters = Hyperparameters.as_parameters
    monkeypatch.setattr(
        Hyperparameters,
        "as_parameters",
        lambda self: original_as_parameters(self._replace(trees=2)),
    )


@pytest.fixture
def jobs_started(spark, request):
    """Yield a function that counts the Spark jobs the test has started so far."""
    sc = spark.sparkContext
    job_group = request.node.nodeid
    sc.setLocalProperty("spark.jobGroup.id", job_group)

    def probe_job_id():
        spark.range(1).collect()
        return (
            max(sc.statusTracker().getJobIdsForGroup(job_group), default=0)
            or probe_job_id()
        )

    first_job_id = probe_job_id()
    yield lambda: probe_job_id() - first_job_id
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes rows by table name to a new directory and returns its path."""
    counter = itertools.count()
    return lambda **rows: write_tables(tmp_path / f"tables{next(counter)}", **rows)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths on small tables: slicing, salting and shuffle joins."""
    monkeypatch.setattr(sizing, "TINY_BYTES", -1)
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(joins, "MIN_HOT_KEY_ROWS", 2)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that fails the nth subsequent write to a table, simulating a killed job."""

    def inject_failure(table, nth=1):
        original_new_path = Warehouse._new_path
        attempts = itertools.count(1)

        def failing_new_path(self, name):
            if name == table and next(attempts) == nth:
                raise OSError(f"injected failure while writing {table}")
            return original_new_path(self, name)

        monkeypatch.setattr(Warehouse, "_new_path", failing_new_path)

    return inject_failure
