import os

import duckdb
import pytest

from labsieve.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "labsieve-tests", shuffle_partitions=8,
                      extra={"spark.ui.enabled": "false"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_over(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("sheet_rows", "intake_files", "patients", "analyses", "events", "customer"):
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con
