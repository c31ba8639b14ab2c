import base64
import hashlib
import re

from entityframe.llm import exact_dedup, language_id, web_archive
from entityframe.session import work_dir
from pyspark.sql import functions as F


def test_copies_keep_the_smallest_id(spark, odd_texts):
    path = work_dir(spark, "test")
    docs = spark.createDataFrame([(i, t, "x") for i, t in odd_texts], "doc_id bigint, text string, digest string")
    docs.repartition(3).write.parquet(path)
    groups = {}
    for i, t in odd_texts:
        groups.setdefault(re.sub("[ \t-\r]+", " ", t or ""), []).append(i)
    rows = exact_dedup.deduplicate(spark, path).collect()
    assert len(rows) == len(odd_texts)
    for text, ids in groups.items():
        mine = [r for r in rows if r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()]
        assert sorted(r.doc_id or 0 for r in mine) == sorted(i or 0 for i in ids)
        assert {(r.keep_id, r.group_size) for r in mine} == {(min(ids, key=lambda i: i or 0), len(ids))}
        assert sum(r.kept for r in mine) == 1


def test_copies_found_over_several_runs(spark):
    path, state = work_dir(spark, "test"), work_dir(spark, "state")
    for ids in ([5, 6], [3, 7]):
        spark.createDataFrame([(i, "same") for i in ids], "doc_id bigint, text string").coalesce(1).write.mode("append").parquet(path)
        exact_dedup.update_state(spark, path, state)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.copies(spark, path, state).collect()} == {
        (i, 3, 4, i == 3) for i in (3, 5, 6, 7)
    }


def test_a_file_with_a_longer_name_is_not_read(spark):
    path = work_dir(spark, "test") + ".parquet"
    one = lambda i: spark.createDataFrame([(i, "same")], "doc_id bigint, text string")
    one(5).write.parquet(path)
    one(1).write.parquet(path + ".old")
    assert [(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.deduplicate(spark, path).collect()] == [(5, 5, 1)]


def test_archive_gives_back_every_record(spark):
    pages = [(1, "http://a", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (3, None, None), (4, "http://c\r\nWARC-Type: x", ""), (5, "u", "WARC/1.1\r\n\r\n"), (None, "u", "z")]
    df = spark.createDataFrame([(*p, "own") for p in pages], "page_id bigint, url string, html string, sha256 string")
    path = work_dir(spark, "test")
    web_archive.write_archive(df, path)
    rows = {r.page_id: r for r in web_archive.read_pages(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None),
    }
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    whole = {r.page_id: r for r in web_archive.records(spark, path).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest, rows[page_id].named_digest) == (len(payload), digest, f"sha1:{digest}")
        header, _, rest = bytes(whole[page_id].record).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert rest[length:] == b"\r\n\r\n" and bytes(whole[page_id].payload) == payload
        assert rest[:length] == (payload if rows[page_id].record_type == "response" else b"")


def test_languages(spark):
    # Made-up sentences of common words.
    words = {"en": "the house was with them and there they were when this thing came", "de": "das haus war mit ihnen und dort waren sie als dieses ding kam"}
    rows = [(lang, " ".join(w.split()[i % 13 :] + w.split()[: i % 7])) for lang, w in words.items() for i in range(30)]
    labelled = spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string")
    known = language_id.learn(labelled)
    assert list(known) == ["de", "en"]
    texts = ["they were with them in the house", "sie waren mit ihnen dort", "THE HOUSE!! " * 5000, None, "", "12 %%", "ß"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", language_id.identify(F.col("text"), known).alias("f"))
    got = [r.f for r in found.orderBy("i").collect()]
    assert [g.lang for g in got[:6]] == ["en", "de", "en", "und", "und", "und"]
    assert got[0].sure and not got[6].sure and all(0 <= g.score <= 1 for g in got)
    nothing = spark.createDataFrame([("a",)], "text string").select(language_id.identify(F.col("text"), {}).alias("f")).first()
    assert nothing.f.lang == "und"
