import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tidewater.session import local_session

    return local_session(cores=4, shuffle_partitions=8, app="tidewater-tests")



def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


