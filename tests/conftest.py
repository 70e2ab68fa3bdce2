import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from tavola.session import build_session

DUCK_TABLES = ["till_feed", "receipt_lines", "stores", "menu_dishes", "dish_notes", "post_templates",
               "model_replies", "export_files", "workbook_files"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tavola-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir):
    return f"{data_dir}/odd"


def duck_for(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in DUCK_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{base}/{name}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if type(v).__name__ == "NaTType":
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (AttributeError, ValueError):
            pass
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_frames_match(spark_df, duck_rel, key, columns=None, tol=1e-6):
    """Compare a Spark result with a DuckDB result on ``columns``, matched by ``key``."""
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    want_df = duck_rel.df()
    want = rows_of(want_df.to_dict("records"), columns)
    kidx = [columns.index(k) for k in key]
    srt = lambda rows: sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in kidx)))
    got, want = srt(got), srt(want)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(a - b) <= tol * max(1.0, abs(b)), (c, g, w)
            else:
                assert a == b, (c, g, w)
