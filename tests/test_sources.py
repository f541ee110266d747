"""Readers on small files built by the tests, including malformed ones."""

import io
import json
import os
import zipfile
from datetime import datetime

from pyspark.sql import functions as F

from motorstar.plans import jobs
from motorstar.sources import catalog, json_pages, xml
from motorstar.specs import SourceSpec


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def _listing(spark, items):
    return spark.createDataFrame(items, "path string, content binary")


def test_addresses_belong_to_a_source_in_any_order_of_parameters(spark):
    source = "http://a.example/api?status=E&offset="
    links = {"http://a.example/api?status=E&offset=20": True, "http://a.example/api?offset=0&limit=5&status=E": True,
             "http://a.example/api?status=EX&offset=0": False, "http://a.example/api2?status=E&offset=0": False,
             "http://a.example/api": False}
    df = spark.createDataFrame([(x,) for x in links], "u string")
    assert {r.u: r.b for r in df.select("u", jobs.belongs_to(F.col("u"), source).alias("b")).collect()} == links
    plain = df.where(jobs.belongs_to(F.col("u"), "http://a.example/api"))
    assert plain.count() == 4


def test_xml_rows(spark, scratch):
    path = os.path.join(scratch, "d.xml")
    with open(path, "w") as fh:
        fh.write('<d><row id="1"><a>x</a><b>2</b></row><row id="2"><a>y</a></row></d>')
    got = sorted((r["id"], r["a"], r["b"]) for r in xml.read_xml(spark, path, "row").collect())
    assert got == [("1", "x", "2"), ("2", "y", None)]


def test_json_pages_usable_latest_and_flattened(spark):
    # Made-up API responses: a good page, its later re-fetch, throttling and a cut-off body.
    page = {"total_results": 2, "fuel_stations": [
        {"id": 1, "station_name": "A", "latitude": "41.5", "ev_connector_types": ["J1772", "NACS"],
         "ev_network_ids": {"posts": ["P"], "station": []}, "federal_agency": None},
        {"id": 2, "station_name": None, "latitude": 40, "ev_connector_types": None,
         "ev_network_ids": None, "federal_agency": {"id": 9, "code": "X", "name": "Y"}}]}
    later = {"fuel_stations": [{"id": 1, "station_name": "A2", "latitude": "unknown"}]}
    fetches = spark.createDataFrame([
        ("u1", datetime(2024, 1, 1), 200, json.dumps(page)),
        ("u1", datetime(2024, 1, 3), 200, json.dumps(later)),
        ("u2", datetime(2024, 1, 1), 429, '{"error": "slow down"}'),
        ("u3", datetime(2024, 1, 1), 200, json.dumps(page)[:40]),
    ], "request_url string, fetched_at timestamp_ntz, http_status int, body string")
    schema = json_pages.STATION_RECORD_SCHEMA
    every = json_pages.extract_records(fetches, "fuel_stations", schema, numeric_fields=("latitude",))
    assert every.count() == 3
    flat = json_pages.flatten(every)
    assert {"ev_network_ids_posts", "federal_agency_name"} <= set(flat.columns)
    first = flat.where((F.col("id") == 1) & (F.col("station_name") == "A")).collect()[0]
    assert first["latitude"] == 41.5 and first["ev_network_ids_posts"] == ["P"]
    latest = json_pages.extract_records(fetches, "fuel_stations", schema, latest_only=True,
                                        numeric_fields=("latitude",)).collect()
    assert [(r["id"], r["station_name"], r["latitude"]) for r in latest] == [(1, "A2", None)]
    reasons = {r["request_url"]: r["reason"] for r in json_pages.rejected_fetches(fetches, "fuel_stations", schema).collect()}
    assert reasons == {"u2": "http status 429", "u3": "malformed json"}


def test_catalog_resolution(spark):
    cat = spark.createDataFrame([
        ("a", "zip_txt", "\t", False, "latin1", None), ("b", "json_api", None, None, "utf-8", "recs"),
        ("c", "csv", None, None, None, None), ("d", "xlsx", None, True, None, None),
        ("e", "CSV", None, None, None, None)],
        "source_key string, type string, delimiter string, has_header boolean, encoding string, json_record_path string")
    got = {r["source_key"]: tuple(r)[2:] for r in catalog.resolve_readers(cat).collect()}
    assert got["a"] == ("zip_delimited", "\t", False, "ISO-8859-1", None, None)
    assert got["b"] == ("json_records", None, None, None, "recs", None)
    assert got["c"] == ("delimited", ",", True, "UTF-8", None, None)
    assert got["d"] == (None, None, None, None, None, "unsupported source type: xlsx")
    assert got["e"][0] is None
    assert catalog.canonical_encoding("latin-1") == "ISO-8859-1"
    assert catalog.dialect(SourceSpec("k", "csv", "u", "o")) == {"delimiter": ",", "has_header": True,
                                                               "encoding": "UTF-8"}
