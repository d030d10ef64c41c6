"""Fixtures shared by all tests."""

import pytest
from tests.support import hot_key_settings
from tidemark.session import apply_job_defaults, build_session


@pytest.fixture(scope="session")
def standard_session(tmp_path_factory):
    """Session with cluster-like query planning. Uses a non-UTC time zone, since results must not depend on it."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark(standard_session):
    """Session for tiny inputs. Disables AQE and whole-stage codegen, whose overhead would dominate the runtime."""
    session = standard_session.newSession()
    apply_job_defaults(session)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture(params=["ordinary", "hot"])
def key_size(request, spark):
    """Run a test twice: with default settings, and with every key of more than five rows treated as a hot key."""
    settings = hot_key_settings(5) if request.param == "hot" else {}
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield request.param
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
