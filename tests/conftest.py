"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tenderscope.session import local_session

    scratch = tempfile.mkdtemp(prefix="tenderscope-test-")
    session = local_session(cores=8, shuffle_partitions=8, app="tenderscope-tests", checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()
