"""One long or badly formed text takes time in proportion to its length. All texts are made up for the tests."""

import string
import time
from random import Random

import pyarrow as pa
import pytest

from classwatch.llm import main_text, markup, piece_encoder, secret_scan, text, warc

LIMIT_SECONDS = 20  # each takes about a second or less; time growing with the square would take minutes


@pytest.fixture(autouse=True)
def in_time():
    start = time.monotonic()
    yield
    assert time.monotonic() - start < LIMIT_SECONDS


def token(random, letters, n):
    return "".join(random.choice(letters) for _ in range(n))


def response(body: bytes) -> dict:
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    return {"record_id": "<urn:a>", "target_uri": "http://a/", "date": "", "payload_digest": None, "content": head + body}


def test_merging_a_long_run():
    rank = {"▁▁": 1.0, "▁▁▁▁": 0.5, "▁a": 2.0}
    parts, made = piece_encoder.merge("▁" * 100_001 + "a", rank)
    assert parts == ["▁▁▁▁"] * 25_000 + ["▁a"] and made["▁▁▁▁"] == ("▁▁", "▁▁")


def test_many_hashes():
    line = "\n".join(token(Random(1), "0123456789abcdef", 64) for _ in range(1)) + "\n"
    (spans,) = secret_scan.find(pa.array([line * 20_000]))
    assert len(spans[0]) == 20_000 and spans[0][-1].as_py() == {"kind": "hex", "start": 65 * 19_999, "end": 65 * 19_999 + 64}


def test_many_passwords(spark):
    random = Random(2)
    lines = [f"password={token(random, string.ascii_letters + string.digits, 24)}" for _ in range(50_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert secret_scan.redact(docs).first()["text"] == "\n".join(["[secret]"] * len(lines))


@pytest.mark.parametrize("part", ["<a ", "<!--", '<a href="', "<div>", "<p><b>", "<script>", "<form><h1>", "&#99999999999", "<p a= "])
def test_broken_markup(part):
    page = part * 50_000
    main_text.main_text(page)
    assert warc.derive(response(page.encode()))[0]["warc_type"] == "metadata"
    assert sum(len(part) for _, _, part in markup.tokens(page)) <= len(page)


def test_many_chunks():
    body = b"".join(b"8\r\nabcdefgh\r\n" for _ in range(200_000)) + b"0\r\n\r\n"
    assert warc.unchunked(body) == b"abcdefgh" * 200_000


def test_a_worker_may_start_with_empty_texts(monkeypatch):
    monkeypatch.setattr(text, "_POWERS", {})
    assert len(text.span_hashes(*[text.np.zeros(0, int)] * 3)) == 0
