"""Reading and loading raw log files."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from logwarden.operators import normalize
from logwarden.plans import etl
from logwarden.sources import store as st
from logwarden.sources.feeds import read_auth_text

# Made-up auth-log text for the tests.
HOT = "Mar  1 10:00:00 h sshd[1]: Failed password for root from 192.0.2.1 port 22 ssh2"


def test_repeated_lines_get_distinct_stable_ids(spark, tmp_path):
    lines = [HOT] * 500 + [f"Mar  1 10:00:{i % 60:02d} h sshd[1]: Invalid user u{i} from 192.0.2.2" for i in range(300)] + ["", "\xff broken"]
    (tmp_path / "auth.log").write_text("\n".join(lines) + "\n")
    rows = sorted(read_auth_text(spark, str(tmp_path / "auth.log"), str(tmp_path / "first")).collect(), key=lambda r: r.nth)
    assert [r.line for r in rows] == lines and [r.nth for r in rows] == list(range(len(lines)))
    assert len({r.id for r in rows}) == len(lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(str(tmp_path / "auth.log")).rdd.getNumPartitions() > 1
        again = read_auth_text(spark, str(tmp_path / "auth.log"), str(tmp_path / "second")).collect()
        assert sorted(again) == sorted(rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_records_of_files_are_numbered_without_a_shuffle_of_their_texts(spark, tmp_path):
    (tmp_path / "auth.log").write_text("\n".join([HOT, "# comment", HOT, HOT]) + "\n")
    rows = read_auth_text(spark, str(tmp_path / "auth.log"), str(tmp_path / "staged"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_same" not in plan and "hashpartitioning(nth" not in plan
    assert rows.select("id").distinct().count() == 4


def _values(df):
    return sorted((tuple(r) for r in df.select(*[c for c in df.columns if c not in ("id", "event_date")]).collect()), key=repr)


def test_log_files_load_once_and_give_the_events_of_their_rows(spark, tmp_path):
    folder, store = tmp_path / "logs", st.Store(spark, str(tmp_path / "store"))
    folder.mkdir()
    with pytest.raises(FileNotFoundError):
        etl.load_log_files(spark, str(folder), store)
    lines = [HOT] * 7 + ["# comment", "Mar  1 10:01:00 h sshd[1]: Accepted password for root from 192.0.2.1 port 23 ssh2"]
    (folder / "auth.log").write_text("\n".join(lines) + "\n")
    head = ["dst_service", "timestamp", " src_ip", "src_port", "dst_ip", "dst_port", "protocol", "flow_duration_us", "fwd_bytes", "bwd_bytes", "label"]
    flow = ["1/3/2026 10:00", "192.0.2.7", "1", "10.0.0.1", "22", "6", "2000000", "10", "5"]
    services = ['ssh "v2", \\ old\nand ünew ', "", " ", "x"]
    with open(folder / "network_traffic.csv", "w", newline="") as f:
        csv.writer(f).writerows([head, *[[s, *flow, "BruteForce-SSH"] for s in services], ["x", *flow, ""]])

    first = etl.load_log_files(spark, str(folder), store)
    numbered = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    flows = [(k, flow[0], *flow[1:6], None, s or None, *flow[6:], label) for k, (s, label) in enumerate(
        [(s, "BruteForce-SSH") for s in services] + [("x", None)])]
    of_flows = spark.createDataFrame(flows, ", ".join(f"{c} {'long' if c == 'flow_id' else 'string'}" for c in normalize.FLOW_COLUMNS))
    want = normalize.unify([normalize.linux_events(numbered), normalize.normalize_flows(of_flows)])
    assert _values(first.written) == _values(want) and first.inserted == 13
    assert first.written.select("id").distinct().count() == 13
    assert first.summary.count() > 0
    assert sorted(r[0] for r in first.written.where("source = 'linux'").select("failed_last_5min").collect()) == [0, *range(1, 8)]

    again = etl.load_log_files(spark, str(folder), store)
    assert again.inserted == 0 and again.written.isEmpty()
    # The log is rotated and goes on: only the new line is new.
    (folder / "auth.log").rename(folder / "old")
    (folder / "auth.log").mkdir()
    (folder / "old").rename(folder / "auth.log" / "auth.log.1")
    (folder / "auth.log" / "auth.log.2").write_text(HOT + "\n")
    assert etl.load_log_files(spark, str(folder), store).inserted == 1
    log = store.run_log().orderBy("started_at").collect()
    assert [(r.events_total, r.status) for r in log] == [(13, "ok"), (13, "ok"), (14, "ok")]
    assert store.events().where(F.col("id").isNull()).isEmpty()
