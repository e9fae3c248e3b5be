"""Report jobs with a SQL statement beside them agree with it, run by DuckDB over the same tables."""

import datetime as dt
from pathlib import Path

import duckdb
import pytest

from snapsift.jobs import reports

JOBS = Path(reports.__file__).parent
TABLES = ["work_lines", "entity_lines", "article_lines", "snapshot_manifest", "part_arrivals", "indexed_docs", "part_listings"]
NAMES = sorted(p.stem for p in JOBS.glob("*.sql"))


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    df = getattr(reports, name)(spark, base)
    sql = (JOBS / f"{name}.sql").read_text()
    want = con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    assert _rows(df.collect()) == _rows(want)


def test_every_statement_has_its_job():
    assert len(NAMES) >= 8 and all(callable(getattr(reports, n, None)) for n in NAMES)
