import os

import duckdb
import pytest

from rollbook.session import build_session

TABLES = ("attendance", "gradebook", "isat", "api_pages")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[4]", shuffle_partitions=8, app="rollbook-tests")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(data_root(), "sf0.001")


def duck_connection(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_for():
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = duck_connection(folder)
        return cache[folder]

    return get
