import hashlib
import io
import zipfile

from cxlens.llm import warc


def test_round_trip_with_revisits_and_odd_pages(spark):
    long = "<p>" + "é copy \r\n\r\n " * 20
    pages = [(5, "http://a", long), (2, "http://b", long), (9, None, long), (1, "u", "short"), (3, "u", "short"),
             (4, "x\ny", None), (6, "u", ""), (7, "u", "y" * 100), (8, "u", "y" * 100), (None, "u", "no id")]
    got = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {5: 2, 9: 2, 8: 7}


def test_no_pages(spark):
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_directories_in_both_forms(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):  # above 10 bytes everything needs the wide form
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as z:
            z.comment = b"a comment"
            for name in ("one", "two"):
                z.writestr(name, name.encode() * 50)
        data = file.getvalue()
        read = lambda at, n: data[at:at + n]
        for name, member in warc.members(read, len(data)).items():
            start = warc.data_offset(read, member)
            assert data[start:start + member.size] == name.encode() * 50
