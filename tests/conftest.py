import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from kosha.session import get_session
    out = tempfile.mkdtemp(prefix="kosha-test-", dir="/tmp")
    s = get_session("local[*]", 8, "kosha-tests", {
        "spark.kosha.output.dir": out,
        "spark.sql.warehouse.dir": out + "/warehouse",
        "spark.ui.showConsoleProgress": "false",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(out + "/checkpoints")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return DATA
