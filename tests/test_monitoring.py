"""Monitoring reports and histories: against reference SQL, and on small made-up rows."""

import os
from datetime import date, datetime

import duckdb
import pytest

from motorstar.plans import monitoring
MONDAYS = [datetime(2025, 1, day, 6) for day in (6, 13, 20, 27)]


def test_late_records_count_at_their_first_landing(spark):
    rows = [(1, 7, " ax ", "20241201", MONDAYS[0]),
            (2, 7, "AX", "20241202", MONDAYS[0]),
            (3, 8, "Ax", "20250101", MONDAYS[0]),
            (3, 8, "Ax", "20250101", MONDAYS[3]),  # sent again
            (4, 9, "AX", "20250230", MONDAYS[0]),  # no such day
            (5, 9, None, "20241223", MONDAYS[0])]  # 14 days are in time
    records = spark.createDataFrame(
        rows, "record_id long, complaint_id long, make string, date_received string, landed_at timestamp_ntz")
    assert [tuple(r) for r in monitoring.late_arrivals(records).collect()] == [("AX", date(2025, 1, 6), 3, 2, 1, 36)]
