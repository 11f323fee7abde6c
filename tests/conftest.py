import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))

from loom.session import build_session
from oracle import duck_for, scale_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "loom-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return scale_dir("odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
