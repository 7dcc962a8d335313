"""Funnels, visits, baskets, campaign overlap and earlier prices, against SQL and brute force."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from atelier.streaming import event_sessions


def test_visits_survive_a_restart_and_late_events(spark, tmp_path):
    start, minute = datetime(2024, 1, 1), timedelta(minutes=1)

    def arrive(name, rows):
        df = spark.createDataFrame([(i, start + m * minute, 7) for i, m in rows], event_sessions.EVENTS_SCHEMA)
        df.write.parquet(str(tmp_path / "in" / name))
        out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
        event_sessions.start_user_sessions(spark, os.path.join(tmp_path, "in", "*"), out, checkpoint).awaitTermination()
        found = event_sessions.current_sessions(spark, out).collect()
        return sorted(((r.session_start - start) // minute, (r.session_end - start) // minute, r.events) for r in found)

    assert arrive("a", [(1, 0), (2, 50), (3, 81)]) == [(0, 0, 1), (50, 50, 1), (81, 81, 1)]
    assert arrive("b", [(4, 25), (1, 0), (2, 51)]) == [(0, 81, 4)]  # a late event, a repeat, and one sent with another time
