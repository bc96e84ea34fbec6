"""Shared fixtures: the Spark session and the datasets that queries are tested against."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shardwright import scratch
from shardwright.operators import joins, sampling
from shardwright.scratch import scratch_scope
from shardwright.session import build_session
from tests import samples
from tests.model import Tables

# Queries run on the hand-built tables, and on any folders of TEST_DATA_DIR named in TEST_TABLES.
TABLE_SETS = os.environ.get("TEST_TABLES", "awkward").split(",")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    return build_session("local[4,2]", settings)


@pytest.fixture(autouse=True)
def own_scratch_tables():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    folder = tmp_path_factory.mktemp("awkward")
    samples.write_tables(folder)
    return Tables(folder)


@pytest.fixture(scope="session", params=TABLE_SETS)
def data(request, tmp_path_factory) -> Tables:
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    if request.param == "empty":
        folder = tmp_path_factory.mktemp("empty")
        samples.write_tables(folder, empty=True)
        return Tables(folder)
    return Tables(request.getfixturevalue("data_dir") / request.param)


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "out [1] %20"


@pytest.fixture
def separate_tasks(spark):
    """Disable AQE partition coalescing, so small shuffles stay partitioned as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-data code paths: no broadcasts, salted joins, sampling split across tasks."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(sampling, "DRAWS_PER_TASK", 7)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans(monkeypatch, plan_of):
    """Capture the physical plan of every materialized step, including sinks."""
    captured_plans = []
    save_table = scratch.save_table

    def explain_and_save(df, *args):
        captured_plans.append(plan_of(df))
        return save_table(df, *args)

    monkeypatch.setattr(scratch, "save_table", explain_and_save)
    return captured_plans
