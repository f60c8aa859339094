import datetime as dt
import random

from svodka.llm.revisits import resolve_revisits

SCHEMA = "record_id long, url string, fetched_at timestamp, headers array<struct<name:string,value:string>>, content string, outcome string"


def made_up_records(seed=2):
    """Fetches of a few pages at random times, made up for the test; most are of one page."""
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        url = rng.choice(["http://A.example/x"] * 5 + ["http://a.example/x#top", "http://b.example/", "no address", None])
        headers = rng.choice([[("ETag", rng.choice(['"1"', 'W/"1"', '"2"']))], [("last-modified", rng.choice("ab"))], [], None])
        time = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=rng.randint(0, 3000))
        rows.append((i, url, rng.choice([time] * 20 + [None]), headers, rng.choice([None, None, "", f"page {i}"]), "x"))
    return rows


def expected(rows):
    """Outcome and origin by a plain search."""
    page = lambda url: "a" if url and url.lower().startswith("http://a") else "b" if url and url.startswith("http://b") else None
    head = lambda headers, name: next((v.removeprefix("W/") for k, v in headers or [] if k.lower() == name), None)
    found = {}
    for i, url, time, headers, content, _ in rows:
        if content is not None:
            continue
        earlier = [(r[2], r[0], r) for r in rows if r[4] is not None and r[2] and time and page(url) and page(r[1]) == page(url) and (r[2], r[0]) < (time, i)]
        if not earlier:
            found[i] = (None, "missing", None)
            continue
        *_, origin = max(earlier, key=lambda e: e[:2])
        same = next((head(headers, n) == head(origin[3], n) for n in ("etag", "last-modified") if head(headers, n) and head(origin[3], n)), None)
        outcome = {None: "unverified", True: "resolved", False: "changed"}[same]
        found[i] = (origin[0], outcome, origin[4] if same else None)
    return found


def test_resolution_equals_plain_search(spark):
    rows = made_up_records()
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.record_id: (r.origin_id, r.outcome, r.content) for r in found} == expected(rows)
    assert {r.outcome for r in found} == {"missing", "unverified", "resolved", "changed"}


def test_headers_are_merged(spark):
    time = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "http://a.example/", time, [("ETag", "1"), ("Content-Length", "4"), ("Date", "old"), ("Server", "s")], "text", None),
            (2, "http://a.example/", time, [("etag", "W/1"), ("content-length", "0"), ("date", "new"), ("Connection", "close")], None, None)]
    row, = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(h) for h in row.headers] == [("ETag", "1"), ("Content-Length", "4"), ("Server", "s"), ("date", "new")]
    assert row.content == "text"


def test_missing_and_repeated_ids(spark):
    # Records made up for the test.
    time = lambda hour: dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc)
    tag = [("etag", "1")]
    rows = [(1, "http://a.example/", time(1), tag, "a", None), (2, "http://a.example/", time(2), tag, None, None),
            (1, "http://b.example/", time(1), tag, "b", None), (2, "http://b.example/", time(1), tag, None, None),
            (None, "http://c.example/", time(1), tag, "c", None), (None, "http://c.example/", time(3), tag, None, None),
            (None, None, time(3), tag, None, None), (3, "http://a.example/", time(5), tag, None, None)]
    found = resolve_revisits(spark.createDataFrame(rows * 3, SCHEMA)).select("record_id", "url", "origin_id", "outcome", "content").collect()
    expected = [(2, "http://a.example/", 1, "resolved", "a"), (2, "http://b.example/", 1, "resolved", "b"),
                (None, "http://c.example/", None, "resolved", "c"), (None, None, None, "missing", None), (3, "http://a.example/", 1, "resolved", "a")]
    assert sorted(map(tuple, found), key=str) == sorted(expected * 3, key=str)


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
