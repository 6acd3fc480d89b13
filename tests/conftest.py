import contextlib
import os

import pytest
from pyspark.sql import SparkSession

from starsift.operators.joins import HOT_KEY_SETTING
from starsift.sources.literals import literal_frame
from starsift.sources.schemas import Entity
from starsift.sources.sizing import SMALL_INPUT_SETTING
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A time zone with DST exposes any timestamp that is not handled as timezone-naive.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a DDL string or an entity."""

    def create_df(rows, schema):
        ddl = schema.schema.toDDL() if isinstance(schema, Entity) else schema
        return literal_frame(spark, rows, ddl)

    return create_df


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with contextlib.ExitStack() as stack:

        def override_conf(settings):
            for key, value in settings.items():
                if (previous_value := spark.conf.get(key, None)) is None:
                    stack.callback(spark.conf.unset, key)
                else:
                    stack.callback(spark.conf.set, key, previous_value)
                spark.conf.set(key, value)

        yield override_conf


@pytest.fixture
def at_scale(configure):
    """Force large-input query plans: salted joins, no broadcasts and no partition coalescing."""
    configure(
        {
            SMALL_INPUT_SETTING: "-1",
            HOT_KEY_SETTING: "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
