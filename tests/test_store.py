"""Idempotent appends to the events table."""

from __future__ import annotations

import datetime as dt

from logwarden import schemas
from logwarden.sources import store as st


def _events(spark, ids, day):
    rows = []
    for i in ids:
        t = None if i % 5 == 0 else dt.datetime(2026, 3, day, 10, 0) + dt.timedelta(hours=i)
        rows.append((i, t, "linux", "session", None, None, None, None, "u", 1, False, 12, 0, 0,
                     0, 0, 0.0, "x", ""))
    return spark.createDataFrame(rows, schemas.UNIFIED)


def test_append_is_idempotent_across_days_and_null_times(spark, tmp_path):
    store = st.Store(spark, str(tmp_path / "store"))
    assert st.append_events(store, _events(spark, range(10), 1)) == 10
    assert st.append_events(store, _events(spark, range(10), 1)) == 0
    # Overlapping ids: only the new ones are appended, null times included.
    assert st.append_events(store, _events(spark, range(5, 20), 1)) == 10
    assert store.events().count() == 20
    assert store.events().select("id").distinct().count() == 20
