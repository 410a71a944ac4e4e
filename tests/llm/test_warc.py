"""Web archives: written, opened by another reader, and read back."""

import gzip
import hashlib
import zipfile

from pyarrow import fs

from fleetspark.llm import warc

COLUMNS = "page_id bigint, url string, html string, payload string"


def test_pages_come_back_whole(spark, tmp_path):
    long = "<p>é\r\n\r\n" * 300
    rows = [(1, "http://a/%0A?x=1", long), (2, "http://b/\r\nfield: x", long), (3, None, long), (3, None, long), (4, "c", "short"), (5, "c", "short"),
            (6, "d", None), (7, "d", ""), (None, None, long), (None, None, None), (8, "e", long + "x" * 300_000), (-9, "f", "y")]
    archives = warc.write_archives(spark.createDataFrame([(*row, "other") for row in rows], COLUMNS).repartition(3), str(tmp_path / "new"))
    records = warc.read_archives(archives).collect()
    data = lambda html: (html or "").encode()
    is_revisit = lambda page_id, html: html == long and page_id != 3
    want = [(page_id, url, "revisit" if is_revisit(page_id, html) else "response", len(data(html)), hashlib.sha1(data(html)).hexdigest(),
             3 if is_revisit(page_id, html) else None, None if is_revisit(page_id, html) else data(html)) for page_id, url, html in rows]
    assert sorted(map(repr, want)) == sorted(repr((*r[:6], r[6] and bytes(r[6]) if r[6] is not None else None)) for r in records)
    for archive in archives.collect():  # any ZIP reader can open them
        with zipfile.ZipFile(archive.path) as opened:
            assert opened.testzip() is None
            assert gzip.decompress(opened.read(warc.WARC_MEMBER)).count(b"WARC/1.1\r\n") == archive.records
    assert warc.write_archives(spark.createDataFrame([], COLUMNS), str(tmp_path / "none")).count() == 0


def test_ranges_and_several_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2_000)
    pages = spark.range(200).selectExpr("id as page_id", "'u' as url", "repeat(sha1(cast(id as string)), 2) as html").coalesce(1)
    archives = warc.write_archives(pages, str(tmp_path)).collect()
    assert len(archives) > 5 and sum(a.records for a in archives) == 200
    monkeypatch.setattr(warc, "RANGE_BYTES", 700)
    ranges = list(warc._ranges(archives[0].path))
    assert len(ranges) > 2 and sum(len(r["lengths"]) for r in ranges) == archives[0].records
    paths = spark.createDataFrame(archives)
    assert sorted(r.page_id for r in warc.read_archives(paths).collect()) == list(range(200))


def test_zip64_directory(tmp_path, monkeypatch):
    # Limits lowered so that a small file gets the records of a large one.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    path = tmp_path / "large.zip"
    content = {f"part-{i}": bytes([65 + i]) * (40 * i + 1) for i in range(5)}
    with zipfile.ZipFile(path, "w") as archive:
        for name, data in content.items():
            archive.writestr(name, data)
        archive.writestr("packed", b"a" * 500, zipfile.ZIP_DEFLATED)
        archive.comment = b"a comment"
    with fs.LocalFileSystem().open_input_file(str(path)) as opened:
        assert {name: opened.read_at(length, start) for name, (start, length) in warc.members(opened).items()} == content
