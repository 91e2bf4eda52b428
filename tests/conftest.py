import os
import tempfile

import duckdb
import pytest

from salesmart.session import build_session

TABLES = ["product_classes", "products", "offers", "people", "order_headers", "order_lines",
          "purchase_lines", "titles", "title_patches", "stores", "book_sales", "store_stock",
          "incomes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salesmart-tests-")
    session = build_session("local[4]", shuffle_partitions=4, conf={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="salesmart-run-")


def duck_views(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con
