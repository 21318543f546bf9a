import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

import pytest

from dialcast.llm.warc import archive_pages, archived_pages, register

LONG = "<p>ä 漢字</p>\r\n\r\nWARC/1.1\r\n" * 60


def pages(spark, rows):
    """Pages with extra columns named as the archive's own."""
    return spark.createDataFrame(
        [(*row, "x", "y") for row in rows], "page_id long, url string, html string, payload string, record_type string"
    )


def test_copies_refer_to_the_page_with_the_largest_id(spark, tmp_path):
    rows = [(i, f"http://a/{i}", LONG) for i in range(40)] + [
        (50, "http://a/\r\nX: y", "short"),
        (51, None, "short"),
        (52, "u", None),
        (53, "u", ""),
        (54, "é", LONG + "."),
        (55, "u", "x" * 1000),
        (56, "u", "x" * 1000),
        (57, "u", "y" * 999),
        (58, "u", "y" * 999),
        (59, "u", "long " * 200_000),
    ]
    groups = defaultdict(list)
    for page_id, _, html in rows:
        groups[html or ""].append(page_id)
    expected = set()
    for html, ids in groups.items():
        data = html.encode()
        for i in ids:
            copy = len(data) >= 1000 and i != max(ids)
            kind = "revisit" if copy else "response"
            expected.add((i, len(data), hashlib.sha1(data).hexdigest(), kind, max(ids) if copy else None))
    archive_pages(pages(spark, rows).repartition(3), str(tmp_path))
    result = archived_pages(spark, str(tmp_path)).collect()
    assert len(result) == len(rows) and {tuple(row) for row in result} == expected
    stored = spark.read.format("warc").load(str(tmp_path)).where("target_uri is not null and record_type = 'response'")
    payloads = {row.target_uri: bytes(row.payload) for row in stored.collect()}
    assert payloads["http://a/39"] == LONG.encode() and payloads["http://a/%0D%0AX: y"] == b"short"


def test_missing_and_repeated_ids_and_no_pages(spark, tmp_path):
    rows = [(None, "u", LONG), (3, "u", LONG), (3, "u", LONG), (None, "v", LONG * 2), (None, "v", LONG * 2)]
    archive_pages(pages(spark, rows), str(tmp_path / "a"))
    result = archived_pages(spark, str(tmp_path / "a")).collect()
    assert sorted((str(r.page_id), r.record_type, str(r.refers_to)) for r in result) == [
        ("3", "response", "None"),
        ("3", "response", "None"),
        ("None", "response", "None"),
        ("None", "response", "None"),
        ("None", "revisit", "3"),
    ]
    archive_pages(pages(spark, []), str(tmp_path / "b"))
    assert archived_pages(spark, str(tmp_path / "b")).collect() == []


# An archive as another program might write it, made up for the test.
FOREIGN = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: http://x/\r\n  folded\r\nContent-Length: 6\r\n\r\nab\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://y/\r\nContent-Type: application/http;msgtype=response\r\n"
    b"WARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 33\r\n\r\nHTTP/1.0 200 OK\r\nA: b\r\n\r\npayload\0\r\n\r\n"
)


@pytest.mark.parametrize("suffix", ["warc", "warc.gz"])
def test_foreign_archives_and_conditions_on_headers(spark, tmp_path, suffix):
    data = gzip.compress(FOREIGN[:60]) + gzip.compress(FOREIGN[60:]) if suffix.endswith("gz") else FOREIGN
    Path(tmp_path, f"a.{suffix}").write_bytes(data)
    Path(tmp_path, f"_unfinished.{suffix}").write_bytes(b"WARC")
    register(spark)

    def archive():
        return spark.read.format("warc").load(str(tmp_path))

    assert [(r.record_type, bytes(r.payload)) for r in archive().collect()] == [
        ("warcinfo", b"a: b"),
        ("resource", b"ab\r\n\r\n"),
        ("response", b"payload\0"),
    ]
    cases = {
        "record_type = 'response'": ["http://y/"],
        "record_type in ('warcinfo', 'resource')": [None, "http://x/ folded"],
        "target_uri like 'http://x%'": ["http://x/ folded"],
        "target_uri is null": [None],
        "target_uri like '%y%' and payload_length = 8": ["http://y/"],
        "record_id = 'urn:uuid:1' or payload_length = 4": [None, "http://y/"],
        "record_type > 'resource' and record_type <> 'response'": [None],
    }
    for condition, uris in cases.items():
        assert [r.target_uri for r in archive().where(condition).collect()] == uris, condition


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_written_records_and_file_sizes(spark, tmp_path, compression):
    register(spark)
    records = spark.createDataFrame([(f"http://x/{i}", bytes([i]) * 500) for i in range(20)], "target_uri string, payload binary")
    writer = records.coalesce(1).write.format("warc").options(compression=compression, fileBytes=1000)
    writer.mode("append").save(str(tmp_path))
    assert len(list(tmp_path.glob("*.warc*"))) >= 2 and not list(tmp_path.glob("_*"))
    archive = spark.read.format("warc").option("taskBytes", 600).load(str(tmp_path))
    assert archive.rdd.getNumPartitions() > 1
    rows = archive.select("target_uri", "payload").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, records.collect()))
