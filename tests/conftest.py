from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from marketstrata.session import DEFAULT_SETTINGS, build_session
from marketstrata.sources.lake import Lake
from marketstrata.sources.tables import Version
from tests.awkward import generate_edge_case_tables
from tests.support import sample_folder, write_inputs


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Provide a shared session in a time zone with daylight saving, to catch code that assumes UTC."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def plain_session(spark):
    """Provide a session with Spark's default SQL settings instead of the library's."""
    session = spark.newSession()
    for name in filter(session.conf.isModifiable, DEFAULT_SETTINGS):
        session.conf.unset(name)
    yield session
    # Constructing a SparkSession makes it active, so this reactivates the shared session.
    SparkSession(spark.sparkContext, spark._jsparkSession)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def any_folder(request, awkward_folder):
    """Parametrize a test over the medium-sized sample dataset and the edge-case dataset."""
    return awkward_folder if request.param == "awkward" else sample_folder("sf0.01")


@pytest.fixture
def settings(spark):
    """Provide a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def writes(monkeypatch):
    """Capture the optimized plan of the latest write to each table, keyed by table name."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **options):
        plans[path.split("/")[-3]] = (
            writer._df._jdf.queryExecution().optimizedPlan().toString()
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.fixture
def lose_executors(spark):
    """Provide a function that simulates executor loss by dropping all shuffle outputs and cached blocks."""

    def simulate_executor_loss():
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Provide a context manager that injects and expects a crash just before the named table is published."""
    original_publish = Version.publish

    @contextmanager
    def inject_crash(table):
        def publish_or_raise(version):
            if version.table.path.endswith(f"/{table}"):
                raise InterruptedError("planned crash")
            return original_publish(version)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="planned crash"
        ):
            patch.setattr(Version, "publish", publish_or_raise)
            yield

    return inject_crash
