"""Web archives: an exact round trip of odd pages, and records linked in every way."""

import gzip
import hashlib

from tablefeed.llm.web_archives import archived_pages, assemble_captures, page_of, read_records, write_archives

LONG = "<p>" + "same page " * 200
PAGES = [
    (1, "http://a.org/x y", LONG), (2, "http://a.org", LONG), (7, None, LONG), (4, "http://b.org/?q=1#top", "short"),
    (5, "http://b.org/2", "short"), (6, "http://c.org", None), (8, "c", ""), (9, "http://d.org/\r\nX: 1", "é漢\r\n\r\nx"),
    (10, "http://e.org", "WARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.WARC/1." * 40 + "\r\n\r\n"),
    (11, "http://e.org/WARC/1.0", "<html>\x00\r\n" * 300), (None, "http://f.org", "no id"), (12, "http://g.org", "x" * 999),
    (13, "http://g.org", "x" * 999), (14, "http://g.org", "y" * 1000), (15, "http://g.org", "y" * 1000)]


def test_pages_come_back_as_they_were(spark, tmp_path):
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id int, url string, html string, kind int")
    write_archives(pages.repartition(3), f"{tmp_path}/archives")
    rows = (assemble_captures(read_records(spark, f"{tmp_path}/archives"))
            .select(page_of("capture_id").alias("page_id"), page_of("answer.refers_to").alias("first"), "*").collect())
    captures = {r.page_id and int(r.page_id): r for r in rows}
    assert len(rows) == len(PAGES) and set(captures) == {p[0] for p in PAGES}
    first = {1: 7, 2: 7, 14: 15}
    for key, url, html in PAGES:
        r, payload = captures[key], (html or "").encode()
        assert r.answer.whole and r.request.whole and r.metadata.whole
        assert r.metadata.payload == f"payload-bytes: {len(payload)}\r\n".encode()
        assert r.answer.digest == "sha1:" + hashlib.sha1(payload).hexdigest()
        assert r.answer.uri == r.request.uri and r.request.intro.startswith("GET /")
        assert (r.answer.kind, r.first and int(r.first)) == (
            ("revisit", first[key]) if key in first else ("response", None))
        assert r.answer.payload == (b"" if key in first else payload)
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert assemble_captures(read_records(spark, f"{tmp_path}/none")).count() == 0


def test_records_of_other_writers(spark, tmp_path):
    def record(name, kind, block, **fields):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>",
                 *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    parts = [record("info", "warcinfo", b"software: x"), record("m1", "metadata", b"via: y", WARC_Concurrent_To="<r1>"),
             record("r1", "response", b"HTTP/1.0 200 OK\r\n\r\n\xff\xfe", Content_Type="application/http"),
             record("r2", "response", b"plain", WARC_Concurrent_To="<q2>"), record("q2", "request", b"GET"),
             record("q3", "request", b"GET", WARC_Concurrent_To="<gone>"), record("r1", "response", b"again")[:-8]]
    tmp_path.joinpath("x.warc.gz").write_bytes(b"".join(gzip.compress(p) for p in parts))
    records = read_records(spark, str(tmp_path))
    assert [(r.record_id, r.whole) for r in records.collect()] == [
        *((f"<{n}>", True) for n in ("info", "m1", "r1", "r2", "q2", "q3")), ("<r1>", False)]
    rows = {r.capture_id: r for r in assemble_captures(records.where("whole")).collect()}
    names = {k: tuple(x and x.record_id for x in (r.answer, r.request, r.metadata)) for k, r in rows.items()}
    assert names == {"<r1>": ("<r1>", None, "<m1>"), "<r2>": ("<r2>", "<q2>", None), "<gone>": (None, "<q3>", None)}
    assert rows["<r1>"].answer.payload == b"\xff\xfe"


def test_stored_pages(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        pages = spark.read.parquet(f"{data_dir}/{folder}/pages.parquet").collect()
        want = {}
        for p in pages:
            raw = (p.html or "").encode()
            want[p.page_id] = (len(raw), hashlib.sha1(raw).hexdigest())
        last = {}
        for key, payload in want.items():
            last[payload] = max(key, last.get(payload, key))
        got = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, f"{data_dir}/{folder}").collect()}
        assert got == {k: (*x, *(("revisit", last[x]) if x[0] >= 1000 and last[x] != k else ("response", None)))
                       for k, x in want.items()}
