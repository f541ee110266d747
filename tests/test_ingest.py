"""Sources fetched from their URLs and landed in the raw layer, and a refresh with a broken source."""

import json
import os
import zipfile

from motorstar.plans import jobs
from motorstar.sinks.layers import Lake
from motorstar.sources import catalog, fetch

CATALOG = ("source_key string, type string, url string, output_name string, has_header boolean, encoding string, "
           "json_record_path string")


def test_fetched_payloads_are_landed(spark, scratch):
    # Made-up sources: a text file, a zipped one with quoted fields and an API page with mixed values.
    with open(f"{scratch}/cars.csv", "w") as fh:
        fh.write('id,price,name\n1,2.5,"a, b"\n2,NA,c\n')
    with zipfile.ZipFile(f"{scratch}/notes.zip", "w") as zf:
        zf.writestr("notes.csv", 'k,v\n1,"x, y"\n')
    with open(f"{scratch}/page.json", "w") as fh:
        json.dump({"recs": [{"id": 1, "at": {"lat": 1.5}, "code": "A"}, {"id": 2, "at": None, "code": 7}]}, fh)
    sources = [("cars", "csv", "cars.csv", None), ("notes", "zip_csv", "notes.zip", None),
               ("page", "json_api", "page.json", "recs"), ("gone", "csv", "gone.csv", None)]
    entries = spark.createDataFrame(
        [(key, kind, f"file://{scratch}/{name}", key, True, None, path) for key, kind, name, path in sources], CATALOG)
    manifest = fetch.land_fetches(fetch.catalog_urls(entries, catalog.READERS), f"{scratch}/fetched")
    assert {r["source_key"]: r["status"] for r in manifest.collect()} == {
        "cars": "fetched", "notes": "fetched", "page": "fetched", "gone": "failed"}
    lake = Lake(spark, f"{scratch}/lake")
    landing = jobs.Landing(spark, fetched=spark.read.parquet(f"{scratch}/fetched"))
    status = {r["source_key"]: (r["status"], r["rows_landed"]) for r in jobs.ingest(spark, entries, landing, lake).collect()}
    assert status == {"cars": ("landed", 2), "notes": ("landed", 1), "page": ("landed", 2), "gone": ("no_data", None)}
    cars = lake.read("raw", "cars")
    assert dict(cars.dtypes) == {"id": "bigint", "price": "double", "name": "string"}
    assert sorted(tuple(r) for r in cars.collect()) == [(1, 2.5, "a, b"), (2, None, "c")]
    assert [tuple(r) for r in lake.read("raw", "notes").collect()] == [("1", "x, y")]
    page = lake.read("raw", "page").select("id", "at_lat", "code").collect()
    assert sorted(tuple(r) for r in page) == [(1, 1.5, "A"), (2, None, "7")]


def test_refresh_stops_at_a_broken_source(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as fh:
        fh.write("a\n1\n")
    entries = spark.createDataFrame([("a", "csv", f"{scratch}/a.csv", "a", True, "no-such-encoding", None)], CATALOG)
    lake = Lake(spark, os.path.join(scratch, "lake"))
    stages = {"job_ingest": lambda: jobs.ingest(spark, entries, jobs.Landing(spark), lake)}
    got = [r["status"] for r in jobs.full_refresh(spark, stages).orderBy("stage_order").collect()]
    assert got == ["failed", "not_run", "not_run", "not_run", "not_run"]
    assert spark.read.parquet(f"{lake.root}/audit/ingest").first()["error"] and not lake.datasets("raw")


def test_fetch_and_ingest_keeps_what_a_dead_address_had(spark, scratch):
    # Made-up sources: one of two addresses answers, then none; the third type cannot be read.
    with open(f"{scratch}/a.csv", "w") as fh:
        fh.write("k\n1\n2\n")
    entries = spark.createDataFrame([("a", "csv", "", "a", True, None, None), ("b", "xlsx", "", "b", True, None, None)], CATALOG)
    addresses = lambda *names: spark.createDataFrame(
        [(key, f"file://{scratch}/{name}", 5) for key in ("a", "b") for name in names], "source_key string, url string, timeout_s int")
    lake = Lake(spark, f"{scratch}/lake")
    run = lambda *names: sorted(map(tuple, jobs.fetch_and_ingest(spark, entries, addresses(*names), lake).collect()))
    for _ in range(2):
        assert run("a.csv", "gone.csv") == [("a", "landed", 2, 1, 2), ("b", "unsupported", 0, 0, None)]
    assert run("gone.csv") == [("a", "failed", 1, 0, None), ("b", "unsupported", 0, 0, None)]
    assert lake.read("raw", "a").count() == 2
    assert lake.read("quarantine", "addresses").first()["reason"]
