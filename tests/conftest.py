import os
import tempfile

import duckdb
import pytest

from tenurelens.session import build_session

TABLES = ("issues", "worklogs", "priorities", "dump_lines", "served_cells", "cell_puts", "cell_gets")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tenurelens-tests-")
    session = build_session("local[4]", "tenurelens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch + "/shared",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": scratch + "/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    """The middle-size data folder."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """The small folder with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duck_for(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalise(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, list):
            return tuple(cell(x) for x in v)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, con, sql):
    got = normalise(df.collect())
    rel = con.sql(sql)
    expected = normalise(rel.fetchall())
    assert df.columns == rel.columns
    assert len(got) == len(expected)
    assert got == expected
