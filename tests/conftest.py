import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from rinkframe.session import local_session  # the package under test


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="rinkframe-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return str(data_dir / "odd")


@pytest.fixture(scope="session")
def sf_large(data_dir) -> str:
    return str(data_dir / "sf0.1")
