"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import contextlib
import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests.hospital import Hospital, make_edge_case_hospital
from wardcast.models.ensembles import Boosting, TreeLearner
from wardcast.models.presets import Lineup, standard_lineup
from wardcast.models.training import Learner
from wardcast.plans.study import Study


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--all-trees",
        action="store_true",
        help="fit ensembles at their full size, which takes hours",
    )


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession configured to expose time zone and packaging bugs.

    The session time zone observes daylight saving time. The session starts outside the repository so that
    Python workers cannot import the package, as on a cluster.
    """
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
    }
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = (
            SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return make_edge_case_hospital().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return Hospital().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_study(spark: SparkSession, odd_dir: str) -> Study:
    return Study(spark, odd_dir)


@pytest.fixture(scope="session")
def large_study(spark: SparkSession, large_dir: str) -> Study:
    """Return a study with enough stays for meaningful holdout metrics."""
    return Study(spark, large_dir)


@pytest.fixture(scope="session")
def lineup(pytestconfig: pytest.Config) -> Callable[..., Lineup]:
    """Return a factory for the standard model suite with ``trees`` trees per ensemble.

    ``stride`` multiplies the boosting learning rate. Both overrides are ignored with ``--all-trees``.
    """

    def make_suite(trees: int, *suite_args: int, stride: int = 1) -> Lineup:
        def resize_learner(learner: Learner) -> Learner:
            if isinstance(learner, Boosting):
                learner = replace(learner, learning_rate=stride * learner.learning_rate)
            return (
                replace(learner, trees=trees)
                if isinstance(learner, TreeLearner)
                else learner
            )

        def resize_all(learners: Mapping) -> dict:
            return {key: resize_learner(learner) for key, learner in learners.items()}

        full = standard_lineup(*suite_args)
        return (
            full
            if pytestconfig.getoption("--all-trees")
            else Lineup(resize_all(full.learners), resize_all(full.search))
        )

    return make_suite


@pytest.fixture
def few_trees(lineup: Callable[..., Lineup], monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch queries and CLI commands to use the model suite with smaller ensembles."""
    for module in ("wardcast.plans.study", "wardcast.cli"):
        monkeypatch.setattr(f"{module}.standard_lineup", partial(lineup, 6))
