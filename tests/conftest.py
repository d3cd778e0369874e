"""Shared fixtures: one local Spark session and a scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelhouse.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelhouse-tests-")
    session = local_session(
        cores=8, shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "checkpoints")
    )
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="reelhouse-out-")
