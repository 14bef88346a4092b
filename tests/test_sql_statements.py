"""Queries compared with their DuckDB SQL statements, on the small and the odd tables."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import duckdb
import pytest

from logwarden.operators import normalize, rules
from logwarden.sources import store
from logwarden.sources.feeds import read_table

def _fresh_folder() -> str:
    return tempfile.mkdtemp(prefix="rules-")


CASES = [
    ("win_events", normalize.WINDOWS_EVENTS_SQL,
     lambda spark, d: normalize.normalize_windows(read_table(spark, d, "win_events"))),
    ("detection_rules", rules.registered_rules_sql(),
     lambda spark, d: store.register_rules(
         store.Store(spark, _fresh_folder()), read_table(spark, d, "detection_rules"),
         [(n, s, q_desc, q) for n, s, q_desc, q in rules.BUILTIN_RULES])),
    ("legacy_anomalies", store.UPGRADED_ANOMALIES_SQL,
     lambda spark, d: store.upgrade_legacy_anomalies(read_table(spark, d, "legacy_anomalies"))),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,sql,query", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder, table, sql, query):
    d = f"{data_root}/{folder}"
    got_df = query(spark, d)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{d}/{table}.parquet')")
    result = con.execute(sql)
    names = [c[0] for c in result.description]
    want = sorted((tuple(_norm(v) for v in r) for r in result.fetchall()), key=_key)
    got = sorted((tuple(_norm(r[c]) for c in names) for r in got_df.collect()), key=_key)
    assert len(got) == len(want)
    assert got == want


def test_missing_builtin_rules_are_added_with_next_priorities(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    catalogue = read_table(spark, d, "detection_rules").filter(
        "name NOT IN ('rule_c2_beacon', 'rule_audit_log_cleared')")
    out = store.register_rules(store.Store(spark, str(tmp_path / "s")), catalogue,
                               [(n, s, x, q) for n, s, x, q in rules.BUILTIN_RULES])
    con = duckdb.connect()
    con.register("detection_rules", catalogue.toPandas())
    want = {r[1]: r[:6] for r in con.execute(rules.registered_rules_sql()).fetchall()}
    got = {r["name"]: tuple(r)[:6] for r in out.collect()}
    assert got == want
    assert (got["rule_audit_log_cleared"][0], got["rule_c2_beacon"][0]) == (13, 14)
    assert got["rule_c2_beacon"][5] == 1
