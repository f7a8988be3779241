import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from popframe.session import local_session

    scratch = tempfile.mkdtemp(prefix="popframe-tests-")
    session = local_session("popframe-tests", checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="popframe-out-")


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd-rows tables")
    return str(path)
