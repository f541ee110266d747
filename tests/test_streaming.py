"""Incremental landing survives a stop between arrivals: nothing lost, nothing repeated."""

import json
import os
from datetime import datetime

from pyspark.sql import types as T

from motorstar.presets import COMPLAINT_FIELDS
from motorstar.operators.profiling import full_profile
from motorstar.streaming import complaints, mart, profiles

SCHEMA = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("v", T.StringType()),
                       T.StructField("landed_at", T.TimestampNTZType())])


def _land(spark, rows, path, mtime):
    _land_rows(spark, rows, SCHEMA, path, mtime)


def _land_rows(spark, rows, schema, path, mtime):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (mtime, mtime))


def test_each_record_lands_once_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    w1, w2, w3 = datetime(2024, 1, 1), datetime(2024, 1, 8), datetime(2024, 1, 15)
    _land(spark, [(1, "a", w1), (1, "a", w1), (2, "b", w1)], f"{landing}/w1", 1_000)
    _land(spark, [(2, "b-resent", w2), (3, "c", w2)], f"{landing}/w2", 2_000)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    first = complaints.ingest_complaint_files(spark, f"{landing}/*", table, ckpt, SCHEMA)
    assert sorted(tuple(r) for r in first.collect()) == [(1, "a", w1), (2, "b", w1), (3, "c", w2)]
    _land(spark, [(3, "c-again", w3), (4, "d", w3)], f"{landing}/w3", 3_000)
    again = complaints.ingest_complaint_files(spark, f"{landing}/*", table, ckpt, SCHEMA)
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a", w1), (2, "b", w1), (3, "c", w2), (4, "d", w3)]
    rerun = complaints.ingest_complaint_files(spark, f"{landing}/*", table, ckpt, SCHEMA)
    assert rerun.count() == 4


def test_totals_and_keys_do_not_depend_on_how_files_are_batched(spark, scratch, monkeypatch):
    monkeypatch.setattr(mart, "SUMMARY_EVERY", 2)
    schema = T.StructType([T.StructField(c, T.LongType() if c.endswith("_id") else T.StringType()) for c in COMPLAINT_FIELDS])

    def complaint(record, complaint_id, make, year, state, city, injuries="0", model="m"):
        known = dict(record_id=record, complaint_id=complaint_id, make=make, model=model, model_year=year, state=state,
                     city=city, injuries=injuries, component="brakes")
        return tuple(known.get(c) for c in COMPLAINT_FIELDS)

    # Made-up complaints: record 1 is sent again unchanged but for padding, record 2 with another count.
    weeks = [
        [complaint(1, 10, "Ford", "2019", "ca", "Fresno", "1"), complaint(1, 10, "Ford", "2019", "ca", "Fresno", "1")],
        [complaint(1, 10, " Ford ", "2019", "ca", "Fresno", "1"), complaint(2, 10, "ford", "2019", "CA", "fresno", "2")],
        [complaint(3, None, "Ford", None, "CA", None), complaint(4, 11, "Audi", "2020", None, "Fresno", "x")],
        [complaint(2, 10, "ford", "2019", "CA", "fresno", "3"), complaint(5, 12, "Audi", "2020", "AZ", None)],
    ]
    for i, rows in enumerate(weeks):
        _land_rows(spark, rows, schema, f"{scratch}/staged/w{i}", 1_000 * (i + 1))

    def run(name, files_per_batch, stops):
        keys, out = {}, None
        for weeks_landed in stops:
            paths = f"{scratch}/staged/{{{','.join(f'w{i}' for i in range(weeks_landed))}}}"
            out = mart.update_mart(spark, paths, f"{scratch}/{name}", f"{scratch}/{name}-progress", schema,
                                   files_per_batch=files_per_batch).collect()
            for r in out:
                for natural, key in (((r.make, r.model, r.model_year), r.vehicle_key), ((r.state, r.city), r.location_key)):
                    assert keys.setdefault(natural, key) == key
        for size, known in ((3, 2), (2, 3)):  # vehicles, then places
            given = [k for natural, k in keys.items() if len(natural) == size and k is not None]
            assert len(given) == len(set(given)) == known
        return sorted((tuple(r)[:6] + tuple(r)[8:] for r in out), key=str)

    want = sorted([
        ("FORD", "M", 2019.0, "CA", "FRESNO", "BRAKES", 3, 6.0, 0.0), ("FORD", "M", None, "CA", None, "BRAKES", 0, 0.0, 0.0),
        ("AUDI", "M", 2020.0, None, "FRESNO", "BRAKES", 1, 0.0, 0.0), ("AUDI", "M", 2020.0, "AZ", None, "BRAKES", 1, 0.0, 0.0)], key=str)
    assert run("one-by-one", 1, (1, 2, 3, 4)) == want
    assert run("together", 64, (4, 4)) == want


def test_a_profile_grows_by_new_files_alone(spark, scratch):
    w = [datetime(2024, 1, d) for d in (1, 8, 15)]
    weeks = [[(1, "a", w[0]), (1, "a", w[0]), (None, None, w[0])], [(1, "a", w[1]), (1, "a ", w[1]), (2, "", w[1])],
             [(None, None, w[2]), (2, None, w[2]), (None, "2", w[2])]]
    for i, rows in enumerate(weeks):
        _land(spark, rows, f"{scratch}/staged/w{i}", 1_000 * (i + 1))
    columns = ["record_id", "v"]

    def run(name, files_per_batch, stops):
        out = None
        for landed in stops:
            paths = f"{scratch}/staged/{{{','.join(f'w{i}' for i in range(landed))}}}"
            out = profiles.update_profile(spark, paths, f"{scratch}/{name}", f"{scratch}/{name}-progress", SCHEMA, columns,
                                          files_per_batch=files_per_batch)
        return sorted(tuple(r) for r in out.collect())

    want = [(w[0], "record_id", 3, 1, 3, 1, 1), (w[0], "v", 3, 1, 3, 1, 1),
            (w[1], "record_id", 3, 0, 6, 1, 2), (w[1], "v", 3, 0, 6, 1, 2),
            (w[2], "record_id", 3, 2, 9, 3, 3), (w[2], "v", 3, 2, 9, 3, 3)]
    assert run("one-by-one", 1, (1, 3, 3)) == want
    assert run("together", 64, (3,)) == want
    whole = full_profile(spark.createDataFrame(sum(weeks, []), SCHEMA).select(*columns), "all").collect()
    assert [(r.column_name, r.table_rows, r.missing, r.table_duplicates) for r in whole] == [
        (r[1], r[4], r[5], r[6]) for r in want[-2:]]
