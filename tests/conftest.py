import os
import tempfile

import duckdb
import pytest

from strata.session import build_session

RAW_TABLES = ["sales_orders_raw", "customers", "mdm_vendor", "ubs_landing", "wbs_landing",
              "ubs_orders", "gold_manifest"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="strata-tests-")
    session = build_session("local[4]", app_name="strata-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["sf0.001", "odd"])
def raw_dir(request, data_root):
    return os.path.join(data_root, request.param)


def duck(raw_dir):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{raw_dir}/{t}.parquet'")
    return con


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="strata-case-")
