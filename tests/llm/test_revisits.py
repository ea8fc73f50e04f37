"""Revisits of made-up captures against a plain search for the latest earlier response."""

import datetime
import random

from pyspark.sql import functions as F

from tallyho.llm.revisits import canonical_url, resolve

SCHEMA = "record_id long, uri string, captured_at timestamp, kind string, status int, headers map<string,string>, digest string, body string, url string"


def test_canonical_urls(spark):
    same = ["http://www.Example.com:80/a/?b=2&utm_source=x&a=1#top", "HTTPS://example.com/a?a=1&b=2", " https://u:p@example.com/a/?b=2&a=1&gclid=3"]
    other = ["http://example.com/A?a=1&b=2", "http://example.com:8080/a?a=1&b=2", "", None]
    df = spark.createDataFrame([(u,) for u in same + other], "u string")
    got = [r[0] for r in df.select(canonical_url(F.col("u"))).collect()]
    assert got == ["example.com/a?a=1&b=2"] * 3 + ["example.com/A?a=1&b=2", "example.com:8080/a?a=1&b=2", "", None]


def test_revisits_take_the_latest_earlier_response(spark):
    rng, start = random.Random(2), datetime.datetime(2024, 1, 1)
    rows = []
    for i in range(900):
        kind = rng.choice(["response", "revisit", "revisit", None])
        headers = rng.choice([None, {}, {"etag": rng.choice(["a", "W/a", "b"]), "x": str(i), "content-length": str(i)}, {"last-modified": "m", "y": str(i)}])
        at = rng.choice([None] + [start + datetime.timedelta(hours=rng.randrange(100)) for _ in range(20)])
        uri = rng.choice([None, "http://a.b/c", "https://a.b/c/", "http://a.b/d"])
        rows.append((i, uri, at, kind, rng.choice([200, 200, 404]) if kind == "response" else 304, headers, rng.choice([None, "d", "e"]), f"body {i}" if kind == "response" else None, "clash"))
    got = {r.record_id: r for r in resolve(spark.createDataFrame(rows, SCHEMA)).collect()}
    page = lambda uri: uri and uri.rstrip("/").split("://")[1]
    assert set(got) == {r[0] for r in rows if r[3] == "revisit"}
    for i, uri, at, kind, _, headers, digest, _, _ in rows:
        if kind != "revisit":
            continue
        earlier = [r for r in rows if uri and at and r[2] and r[2] < at and r[3] == "response" and r[4] == 200 and page(r[1]) == page(uri)]
        if not earlier:
            assert got[i].outcome == "no original" and got[i].body is None
            continue
        old = max(earlier, key=lambda r: (r[2], r[0]))
        mine, theirs = headers or {}, old[5] or {}
        agree = None
        for a, b in ((mine.get("etag"), theirs.get("etag")), (mine.get("last-modified"), theirs.get("last-modified")), (digest, old[6])):
            if agree is None and a and b:
                agree = a.removeprefix("W/") == b.removeprefix("W/")
        assert got[i].original_id == old[0]
        assert got[i].outcome == {True: "resolved", False: "changed", None: "unchecked"}[agree]
        if agree:
            assert got[i].body == old[7]
            assert got[i].headers == theirs | {k: v for k, v in mine.items() if k != "content-length"}


def test_no_captures(spark):
    assert resolve(spark.createDataFrame([], SCHEMA)).count() == 0
