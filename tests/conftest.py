import datetime as dt
import math
import os
import tempfile
import time
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[4]").appName("tessera-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tiny():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_DIR, "odd")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return Counter(norm(tuple(r)) for r in df.collect())


def duck_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(norm(tuple(r)) for r in rel.fetchall())


def assert_matches_sql(df, root, sql):
    """The query's rows equal the SQL's rows as multisets; DuckDB compares both sides.

    The Spark result is written to Parquet and both sides are compared with
    EXCEPT ALL, doubles rounded to 6 places.
    """
    cols, _ = duck_rows(root, f"SELECT * FROM ({sql}) LIMIT 0")
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    out = tempfile.mkdtemp(prefix="tessera-result-")
    df.write.mode("overwrite").parquet(out)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    con.execute(f"CREATE TEMP TABLE want AS {sql}")
    con.execute(f"CREATE TEMP TABLE got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    types = [r[1] for r in con.execute("DESCRIBE want").fetchall()]

    def norm_sql(table):
        exprs = []
        for i, t in enumerate(types):
            c = f'"{cols[i]}"' if table == "want" else f'"{df.columns[i]}"'
            if t in ("DOUBLE", "FLOAT") or t.startswith("DECIMAL"):
                exprs.append(f"round(CAST({c} AS DOUBLE), 6)")
            elif t.startswith("TIMESTAMP"):
                exprs.append(f"CAST({c} AS TIMESTAMPTZ)")
            else:
                exprs.append(c)
        return f"SELECT {', '.join(exprs)} FROM {table}"

    extra = con.execute(f"SELECT count(*) FROM ({norm_sql('got')} EXCEPT ALL {norm_sql('want')})").fetchone()[0]
    missing = con.execute(f"SELECT count(*) FROM ({norm_sql('want')} EXCEPT ALL {norm_sql('got')})").fetchone()[0]
    sample = con.execute(f"{norm_sql('got')} EXCEPT ALL {norm_sql('want')} LIMIT 3").fetchall() if extra else []
    assert (extra, missing) == (0, 0), f"extra={extra} missing={missing} e.g. {sample}"
