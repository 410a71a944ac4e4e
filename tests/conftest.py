import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from fleetspark.session import build_session

    scratch = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", app_name="fleetspark-tests", shuffle_partitions=4,
                            checkpoint_dir=str(scratch / "checkpoints"))
    session.conf.set("fleetspark.output.dir", str(scratch / "out"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")
