"""Spark session and input directory fixtures shared by all tests."""

from __future__ import annotations

import pytest

from tests import made_up
from tests.support import get_sample_path
from tillhouse.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    IDS_PER_RANGE,
    SHORT_HISTORY_VERSIONS,
    build_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark):
    """Session with low size thresholds, so that small inputs use the cluster-scale query plans."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.name, 2)
    session.conf.set(IDS_PER_RANGE.name, 12)
    session.conf.set(BROADCAST_BYTES.name, 0)
    session.conf.set(SHORT_HISTORY_VERSIONS.name, 12)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "large"])
def either(request):
    """Parametrize a test over the ``spark`` and ``large`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the smallest sample dataset."""
    return get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Path to a sample dataset large enough for training and estimation."""
    return get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory) -> str:
    """Path to fuzzed inputs with nulls, ties, duplicates, hot keys and out-of-order changes."""
    return made_up.write_fuzz_inputs(tmp_path_factory.mktemp("hostile"), seed=7)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to empty input tables."""
    return made_up.write_inputs(tmp_path_factory.mktemp("empty"), {})
