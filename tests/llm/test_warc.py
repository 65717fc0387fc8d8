"""ARC files of both versions, converted, written as WARC and read back."""

import hashlib

from wanderlens.llm import warc

# Made-up archives for the test; payloads hold line ends, header-like lines and bytes that are not UTF-8.
BODY = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
TRICKY = b"\r\n\r\nWARC/1.0\r\nhttp://a.b 1.2.3.4 20200101000000 text/html 5\n\xff\xfe" * 5


def arc(version, records):
    extra = b" 200 - - 0 f.arc" if version == 2 else b""
    intro = b"%d 0 Test\nURL IP-address Archive-date Content-type Archive-length\n" % version
    parts = [b"filedesc://f.arc 0.0.0.0 20200101000000 text/plain%s %d\n%s\n" % (extra, len(intro), intro)]
    for url, date, body in records:
        parts.append(b"%s 1.2.3.4 %s text/html%s %d\n%s\n" % (url, date, extra, len(body), body))
    return b"".join(parts)


def test_archives_survive_conversion(spark, scratch_dir):
    first = [(b"http://a.org/x y", b"20200102030405", BODY + TRICKY), (b"http://b.org/", b"2020", BODY), (b"dns:a.org", b"20200102030405", b"1.2.3.4")]
    second = [(b"http://a.org/again", b"20210102030405", BODY + TRICKY), (b"http://c.org/", b"20210102030405", BODY + b"short")]
    files = [("one.arc", arc(1, first)), ("two.arc", arc(2, second)), ("empty.arc", b""), ("none.arc", None)]
    df = spark.createDataFrame([(p, None if c is None else bytearray(c)) for p, c in files], "path string, content binary")
    out = f"{scratch_dir}/warc"
    warc.write_warc(warc.mark_revisits(warc.convert_arc(df)), out)
    got = {r["target_uri"]: r for r in warc.read_warc(spark, out).collect() if r["record_type"] != "warcinfo"}
    assert {u: r["record_type"] for u, r in got.items()} == {
        "http://a.org/x y": "response",
        "http://b.org/": "response",
        "dns:a.org": "resource",
        "http://a.org/again": "revisit",
        "http://c.org/": "response",
    }
    kept, again = got["http://a.org/x y"], got["http://a.org/again"]
    assert bytes(kept["payload"]) == TRICKY and kept["record_date"] == "2020-01-02T03:04:05Z"
    assert again["payload"] is None and again["refers_to"] == kept["record_id"] and again["payload_bytes"] == len(TRICKY)
    assert again["payload_digest"] == kept["payload_digest"] == hashlib.sha256(TRICKY).hexdigest()
    assert got["http://b.org/"]["record_date"] == "2020-01-01T00:00:00Z"


def test_reading_goes_on_after_a_wrong_length(spark, scratch_dir):
    # Made-up archives, deliberately damaged: the second of four records declares a wrong length.
    pages = [(b"http://%d.org/" % i, b"20200102030405", BODY + b"page %d\nand more" % i) for i in range(4)]
    right = len(pages[1][2])
    for version in (1, 2):
        whole = arc(version, pages)
        for wrong in (0, right - 12, right + 30, right + 250, 10**9):
            at = whole.index(b"http://1.org/")
            damaged = whole[:at] + whole[at:].replace(b" %d\n" % right, b" %d\n" % wrong, 1)
            records = list(warc.arc_records(damaged))
            got = {h["url"]: body for h, body in records}
            assert all(got[url.decode()] == body for url, _, body in pages if url != b"http://1.org/"), (version, wrong)
            left = b"".join(body for h, body in records if h["url"].startswith("skipped:"))
            assert (got["http://1.org/"] + left).strip() == pages[1][2]
    df = spark.createDataFrame([("a.arc", bytearray(arc(1, pages[:1]) + b"lost bytes\n" + arc(1, pages[1:])))], "path string, content binary")
    warc.write_warc(warc.mark_revisits(warc.convert_arc(df)), f"{scratch_dir}/warc")
    rows = warc.read_warc(spark, f"{scratch_dir}/warc").collect()
    assert sorted(r["record_type"] for r in rows) == ["response"] * 4 + ["skipped"] + ["warcinfo"] * 2
    assert [bytes(r["payload"]) for r in rows if r["record_type"] == "skipped"] == [b"lost bytes\n"]


def test_reading_warc_goes_on_after_damaged_headers():
    def record(name, body, *fields):
        head = [f"WARC-Record-ID: <{name}>", "WARC-Type: resource", f"Content-Length: {len(body)}", *fields]
        return b"WARC/1.0\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"

    # Made-up records, some deliberately damaged: no length, no identifier, a header that is cut off.
    whole = [record("a", b"one"), record("b", b"two"), record("c", b"three")]
    for damage in ((b"Content-Length: 3", b"Content-Size: 3"), (b"WARC-Record-ID", b"Record")):
        content = whole[0] + whole[1].replace(*damage) + whole[2]
        assert [body for _, body in warc.warc_records(content)] == [b"one", b"three"]
    assert [body for _, body in warc.warc_records(whole[0] + whole[1][:30])] == [b"one"]
