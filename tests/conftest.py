import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

# Folder holding the sf0.001, sf0.01 and sf0.1 table folders.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from chronoledger.session import build_session

    session = build_session("local[4]", shuffle_partitions=8, app="chronoledger-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
