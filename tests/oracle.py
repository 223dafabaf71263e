"""Compare a DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["topic_records", "game_facts", "courses", "gateway_requests", "consumer_offsets", "replay_commits", "window_updates"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1000)))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    return v


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, data_dir: str, sql: str):
    rows = df.collect()
    got = Counter(tuple(norm(r[c]) for c in df.columns) for r in rows)
    cols, exp_rows = duck_rows(data_dir, sql)
    exp = Counter(tuple(norm(v) for v in r) for r in exp_rows)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    missing, extra = exp - got, got - exp
    assert not missing and not extra, (
        f"{len(rows)} rows vs {len(exp_rows)}; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}")
