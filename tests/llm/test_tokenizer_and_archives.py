"""Token encoding and web archives against the libraries that define them, and exact round trips."""

import base64
import hashlib
import os

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.llm import bpe, warc
from keyloom.session import new_run_dir

TEXTS = ["", "a", " ", "Hello  world\n\n x", "it's we'll 12345", "x" * 3000, "日本語 ÄÖ é́ \U0001f600", "<|endoftext|> a <|endoftext|>",
         " \t 　\x1c\x85 ", "՘₏ new letters", "-" * 500]


@pytest.fixture(scope="module")
def spec():
    return bpe.read_tokenizer(None, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder(spec):
    return bpe.PrefixEncoder(spec)


@pytest.fixture(scope="module")
def library(spec):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(spec)


def ids_of(packed):
    return [int.from_bytes(packed[i:i + 4], "little") for i in range(0, len(packed), 4)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=40) | st.text("ab 'st\n1", max_size=60), max_size=5))
def test_encoding_equals_the_library(encoder, library, texts):
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids_of(p) for p in encoder.encode(texts)] == want


def test_encode_and_decode_table(spark, spec, library):
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, None, TEXTS[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded_by string")
    found = bpe.decode_ids(bpe.encode_texts(docs, spec), spec).orderBy("doc_id").collect()
    assert [r.decoded for r in found] == [t or "" for _, t, _ in rows]
    assert [r.ids for r in found] == [library.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    assert {r.decoded_by for r in found} == {"kept"}
    assert bpe.encode_texts(docs.where("false"), spec).count() == 0
    assert bpe.encode_texts(docs, spec, decodes=None).drop("ids").columns == docs.drop("ids").columns


def test_archives_round_trip(spark):
    page = ("<p>" + "shared words " * 20 + "</p>").encode()
    rows = [(3, "http://a/\r\nX: y", page), (1, "http://b/é", page), (2, None, page), (4, "u", b"short"), (5, "u", b"short"), (6, "v", None),
            (7, "w", b"x" * 500_000), (None, "n", page), (1, "http://b/é", page)]
    folder = new_run_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, payload binary"), folder)
    found = sorted(warc.read_archives(spark, folder).collect(), key=lambda r: (r.page_id or 0, r.url or ""))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in found]
    assert got == [(None, "revisit", 1, len(page)), (1, "response", None, len(page)), (1, "response", None, len(page)), (2, "revisit", 1, len(page)),
                   (3, "revisit", 1, len(page)), (4, "response", None, 5), (5, "response", None, 5), (6, "response", None, 0), (7, "response", None, 500_000)]
    assert all(r.payload_digest == hashlib.sha256(dict((k, v or b"") for k, _, v in rows)[r.page_id]).hexdigest() for r in found)
    assert next(r.url for r in found if r.page_id == 3) == "http://a/%0D%0AX:%20y"


def test_dictionary_frame_and_damage():
    # Made-up pages, alike enough to train a dictionary on.
    pages = [f"<html><title>Page {i}</title>{'menu entry ' * (i % 7)}{i * 7919}</html>".encode() * 3 for i in range(400)]
    records = [warc.build_record(i, f"http://x/{i}", p, hashlib.sha256(p).hexdigest(), None, "2001-01-01T00:00:00Z") for i, p in enumerate(pages)]
    archive = warc.pack_archive(records)
    assert archive[:4] == warc.SKIPPABLE
    assert [r["payload"] for r in warc.read_archive(archive)] == pages
    with pytest.raises(warc.CorruptArchive):
        list(warc.read_archive(archive[:-3]))
    for broken in (records[0].replace(b"Page 0", b"Page 9"), records[0] + b"x", records[0].replace(b"WARC-Date", b"Other"), b"WARC/0.9\r\n\r\n"):
        with pytest.raises(warc.CorruptArchive):
            list(warc.read_archive(zstandard.compress(broken)))


def test_archives_of_other_writers():
    """Made-up records with only the headers their types need, and a compressed dictionary."""
    def record(kind, block, **more):
        head = {"WARC-Type": kind, "WARC-Record-ID": "<urn:x>", "WARC-Date": "2001-01-01T00:00:00Z", "Content-Length": len(block)} | more
        return b"WARC/1.0\r\n" + "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"

    http = {"Content_Type": "application/http; msgtype=response"}
    page = b"<p>no length stated</p>"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()
    records = [record("warcinfo", b"software: test\r\n\r\nmore", Content_Type="application/warc-fields"),
               record("response", b"HTTP/1.1 200 OK\r\n\r\n" + page, WARC_Payload_Digest=sha1, **http),
               record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", WARC_Payload_Digest=sha1, **http),
               record("metadata", b"")]
    samples = [f"made-up page {i} {i * 7919}".encode() * 20 for i in range(500)]
    words = zstandard.train_dictionary(4096, samples)
    packed = zstandard.compress(words.as_bytes())
    archive = warc.SKIPPABLE + len(packed).to_bytes(4, "little") + packed
    archive += b"".join(zstandard.ZstdCompressor(dict_data=words).compress(r) for r in records)
    found = [(r["record_type"], r["payload_bytes"], r["payload"]) for r in warc.read_archive(archive)]
    assert found == [("warcinfo", 22, b"software: test\r\n\r\nmore"), ("response", len(page), page), ("revisit", None, None), ("metadata", 0, b"")]
    with pytest.raises(warc.CorruptArchive):
        warc.parse_record(records[1].replace(b"<p>", b"<b>"))


def test_empty_table_has_no_archive(spark):
    folder = new_run_dir(spark, "archive-test")
    rows = spark.createDataFrame([(1, "u", b"x")], "page_id long, url string, payload binary").where(F.lit(False))
    warc.write_archives(rows, folder)
    assert warc.read_archives(spark, folder).count() == 0
