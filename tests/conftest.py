"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import pytest

from liftboard.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8, app="liftboard-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
