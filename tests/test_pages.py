"""HTML extraction and provider-response validation on hand-made pages and bodies.

All pages, URLs and response bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from tickerlens.operators.feeds import validate_feed_responses

T0 = dt.datetime(2025, 2, 1)


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i + 1, url, T0 + dt.timedelta(minutes=i), status, html) for i, (url, status, html) in enumerate(rows)],
        "fetch_id long, url string, fetched_at timestamp, http_status int, html string",
    )


def test_response_validation(spark):
    rows = [
        (1, "digest", 429, '{"Data": []}'),
        (2, "digest", 200, None),
        (3, "digest", 200, '{"Data": [1, 2'),
        (4, "headlines", 200, '{"status": "ok"}'),
        (5, "headlines", 200, '{"articles": "none"}'),
        (6, "postboard", 200, '{"results": []}'),
        (7, "sentimentfeed", 200, '{"feed": [{"url": "u"}, {"url": "v"}], "extra": 1}'),
        (8, "digest", 200, '[{"Data": []}]'),
    ]
    df = spark.createDataFrame(rows, "response_id long, provider string, http_status int, body string")
    got = {r.response_id: (r.status, r.item_count) for r in validate_feed_responses(df).collect()}
    assert got == {
        1: ("http_error", None),
        2: ("bad_json", None),
        3: ("bad_json", None),
        4: ("missing_list", None),
        5: ("missing_list", None),
        6: ("empty", 0),
        7: ("ok", 2),
        8: ("bad_json", None),
    }


def test_responses_must_be_exactly_one_json_object(spark):
    from tickerlens.operators.feeds import validate_feed_responses

    bodies = {  # made up for the test
        '\n{"Data": [{"url": "u"}]}': "ok",
        '{"Data": []}': "empty",
        '{"Data": [1]} {"Data": [2]}': "bad_json",
        '{"Data": [1]} trailing': "bad_json",
        '{"Data": [1]}, {"Data": [2]}': "bad_json",
        '{"Data": "[1]"}': "missing_list",
        "[1]": "bad_json",
        "": "bad_json",
    }
    rows = [("digest", 200, b) for b in bodies]
    got = validate_feed_responses(spark.createDataFrame(rows, "provider string, http_status int, body string")).collect()
    assert {r.body: r.status for r in got} == bodies
