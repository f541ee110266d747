"""Sources without a declared schema: no field, row or value is lost."""

import json
from motorstar.sources import json_pages


def test_a_body_may_be_the_list_itself(spark):
    bodies = ['[{"id": 1}, {"id": 2}]', '{"id": 3}', '[{"id": 4}', ' [] ']
    fetches = spark.createDataFrame([(f"u{i}", i, 200, b) for i, b in enumerate(bodies)],
                                    "request_url string, fetched_at long, http_status int, body string")
    assert sorted(r.text for r in json_pages.record_texts(fetches, None).collect()) == ['{"id": 3}', '{"id":1}', '{"id":2}']
    rejected = json_pages.rejected_fetches(fetches, None, json_pages.STATION_RECORD_SCHEMA).collect()
    assert [(r.request_url, r.reason) for r in rejected] == [("u2", "malformed json")]
