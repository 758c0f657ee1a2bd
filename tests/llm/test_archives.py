import base64
import hashlib

from sluice.llm.archives import file_system, read_archives, write_archives

SCHEMA = "page_id long, url string, html string"
PAGES = [(1, "http://a/1", "same"), (5, "http://a/5", "same"), (3, None, None), (4, "http://a/4\r\nX: 1", ""), (7, "http://a/7", "é" * 5000),
         (7, "http://a/7b", "other"), (5, "http://a/5", "same"), (None, "http://a/none", "no id")]


def rows(spark, scratch, pages, **settings):
    manifest = write_archives(spark.createDataFrame(pages, SCHEMA), scratch, **settings)
    return read_archives(manifest), manifest


def test_pages_come_back_with_copies_as_revisits(spark, scratch):
    found, _ = rows(spark, scratch, PAGES)
    got = sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in found.collect()), key=str)
    assert got == sorted([(1, "revisit", 5, 4), (5, "response", None, 4), (5, "revisit", 5, 4), (3, "revisit", 4, 0), (4, "response", None, 0),
                          (7, "response", None, 10_000), (7, "response", None, 5), (None, "response", None, 5)], key=str)
    digest = {r.page_id: r.payload_digest for r in found.collect()}
    assert digest[1] == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert {r.payload.decode() for r in found.collect() if r.payload} == {"same", "é" * 5000, "other", "no id"}


def test_small_payloads_are_all_responses(spark, scratch):
    found, _ = rows(spark, scratch, PAGES, least_payload=5)
    assert {r.record_type for r in found.collect()} == {"response"}


def test_archives_do_not_depend_on_how_pages_arrive(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"{i} " * 300) for i in range(400)], SCHEMA)
    contents = []
    for parts in (2, 5):
        manifest = write_archives(pages.repartition(parts), f"{scratch}/{parts}", file_bytes=5_000, shard_bytes=100_000)
        files = manifest.orderBy("path").collect()
        assert len(files) > 4 and sum(f.records for f in files) == 400
        contents.append([hashlib.sha1(file_system(f.path)[0].open_input_stream(file_system(f.path)[1], compression=None).read()).hexdigest() for f in files])
    assert contents[0] == contents[1]


def test_no_pages(spark, scratch):
    found, manifest = rows(spark, scratch, [])
    assert manifest.count() == found.count() == 0
