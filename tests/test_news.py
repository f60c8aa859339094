import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F
from svodka.functions.urls import normalize_url
from svodka.plans import news
from svodka.plans.parties import party_snapshot

FETCHES = "fetch_id long, url string, fetched_at timestamp, http_status int, headers array<struct<name string, value string>>, html string"


def expected(fetches):
    """The same rule, fetch by fetch. `fetches` are (id, address, time, status, tag, text)."""
    out, seen = {}, []
    for fetch in sorted(fetches, key=lambda f: (f[2], f[0])):
        number, url, _, status, tag, html = fetch
        earlier = [f for f in seen if f[1] == url]
        texts = [f for f in earlier if f[3] == 200 and f[5] and (tag is None or f[4] == tag)]
        content = number if status == 200 and html else texts[-1][0] if status == 304 and texts else None
        text = {f[0]: f[5] for f in [*earlier, fetch]}.get(content)
        before = [out[f[0]] for f in earlier if out[f[0]][0] is not None]
        out[number] = content, (text != before[-1][2]) if before and content is not None else None, text
        seen.append(fetch)
    return out


def test_all_fetches(spark, root):
    table = spark.read.parquet(f"{root}/page_fetches.parquet")
    rows = []
    for r in table.withColumn("norm", normalize_url("url")).where("norm is not null").collect():
        tags = [h.value for h in r.headers or [] if h.name.lower() == "etag"]
        rows.append((r.fetch_id, r.norm, r.fetched_at, r.http_status, (tags[0] or "").strip(" ").removeprefix("W/") or None if tags else None, r.html))
    found = {r.fetch_id: (r.content_id, r.changed, r.html) for r in news.resolve_page_fetches(spark, root).collect()}
    assert found == expected(rows) and any(changed for _, changed, _ in found.values())


def test_tags_and_missing_texts(spark):
    time = dt.datetime(2025, 1, 1)
    # Fetches made up for the test.
    lines = [(1, 304, "a", None), (2, 200, "a", "x"), (3, 200, 'W/b', "y"), (4, 304, " a ", None), (5, 304, None, None), (6, 304, "c", None),
             (7, 200, "c", ""), (8, 404, "a", None), (9, 304, "W/", None), (10, 200, None, "y")]
    rows = [(i, "http://a.example/x", time + dt.timedelta(hours=i), status, [("Date", "z"), ("ETAG", tag), ("etag", "q")] if tag else None, html)
            for i, status, tag, html in lines]
    found = news.resolve_fetches(spark.createDataFrame([*rows, (11, "no address", time, 200, None, "x")], FETCHES)).orderBy("fetch_id").collect()
    assert [(r.content_id, r.changed) for r in found] == [(None, None), (2, None), (3, True), (2, True), (3, True), (None, None), (None, None), (None, None),
                                                          (3, False), (10, False)]
    assert spark.createDataFrame([], FETCHES).transform(news.resolve_fetches).select(F.count("*")).first()[0] == 0


def occurrences(text, name):
    places = [i for i in range(len(text)) if text.startswith(name, i)]
    return sum(not (i and text[i - 1].isalnum()) and not text[i + len(name):i + len(name) + 1].isalnum() for i in places)


def test_names_are_found_with_their_signs(spark):
    # Texts and names made up for the test.
    pages = {"a": "ооо ромашка и ромашка-2, ромашка.ромашка; (ромашка) ооо ромашкак", "b": "", "c": "ип а. б. петров, ип а. б.", "d": None, "e": "ромашка ромашка ромашка"}
    names = ["ромашка", "ооо ромашка", "ромашка-2", "(ромашка)", "ип а. б.", "ромашка ромашка", "-2,", "—", "б"]
    found = news.find_names(spark.createDataFrame(list(pages.items()), "norm_url string, text string"), spark.createDataFrame([(n,) for n in names], "full_name string"))
    expected = {(url, name): occurrences(text or "", name) for url, text in pages.items() for name in names}
    assert {(r.norm_url, r.full_name): r.n_mentions for r in found.collect()} == {key: n for key, n in expected.items() if n}


def test_runs_of_a_long_text_leave_in_small_batches():
    # A text made up for the test.
    words, most = [f"w{i}" for i in range(25_000)], news.PLACES_AT_ONCE
    pages = pa.RecordBatch.from_pydict({"norm_url": ["a", "b"], "text": [" ".join(words), None]})
    found = list(news.places_of([1, 3], 1)(iter([pages])))
    assert max(batch.num_rows for batch in found) == most
    assert [core for batch in found for core in batch["core"].to_pylist()] == words + [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
