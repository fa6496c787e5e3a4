import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.awkward_study import write_edge_case_study
from tests.plain.study import Study


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def study(data_folder, tmp_path_factory):
    """Return the smallest sample study, extended with edge-case rows."""
    output_dir = tmp_path_factory.mktemp("awkward-study")
    write_edge_case_study(f"{data_folder}/sf0.001", output_dir)
    return Study(str(output_dir))


@pytest.fixture(scope="session")
def learnable_study(data_folder):
    """Return a sample study with enough subjects to train a model."""
    return Study(f"{data_folder}/sf0.01")


@pytest.fixture(scope="session")
def run_all(spark):
    """Run queries concurrently and return their completed futures. Each query alone is too small to use all cores."""

    def run_queries(queries, study):
        with ThreadPoolExecutor(4) as pool:
            return {
                query: pool.submit(lambda fn: fn(spark, study.folder).toArrow(), query)
                for query in queries
            }

    return run_queries


@pytest.fixture(scope="module")
def selected_queries(request):
    """Return the ``query`` parameters of the module's tests that are selected for this run."""
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    return [case.callspec.params["query"] for case in cases]


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
