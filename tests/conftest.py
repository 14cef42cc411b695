"""Shared fixtures for the Spark session and input directories."""

from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from moodtide.operators import joins
from moodtide.operators.watchlist import INLINE_LIMIT_SETTING
from moodtide.sources.files import Folder
from moodtide.sources.session import settings
from moodtide.sources.sizing import BROADCAST_LIMIT_SETTING
from tests import awkward_tables
from tests.support import sample_dir

# Tests run many tiny jobs, so favour fast JIT compilation. Use vfork because Hadoop spawns a process to chmod each local file.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone far from UTC, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def nothing_fits(spark, monkeypatch):
    """Disable broadcasting and watchlist inlining, and treat any key with three or more rows as skewed."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    limits = {
        BROADCAST_LIMIT_SETTING: 0,
        INLINE_LIMIT_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture
def stopped(monkeypatch):
    """Return a context manager that injects and expects a failure just before or after a write to a table is published."""

    @contextmanager
    def inject_failure(table_name: str, after_publishing: bool = False):
        original_touch = Folder.touch

        def failing_touch(folder: Folder, name: str) -> None:
            is_target = folder.path.endswith(f"/{table_name}")
            if after_publishing or not is_target:
                original_touch(folder, name)
            if is_target:
                raise OSError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "touch", failing_touch)
            yield

    return inject_failure
