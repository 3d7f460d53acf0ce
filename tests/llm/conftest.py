"""Fixtures for the corpus tests."""

import pytest

from patronage.session import session_setting


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(spark, request, monkeypatch):
    """Run a test twice: with default join settings and with broadcast joins disabled."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr("patronage.frames.BROADCAST_BYTES", -1)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
