"""Operators that treat each text by itself: quality, secrets, tokens and web pages."""

import os
import re
import subprocess
import sys
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bosun.llm import bpe, quality, secret_scan, warc
from tests.llm.conftest import prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_repetition_measures(documents, texts, nothing):
    found = {r.doc_id: r for r in quality.repetition_measures(documents).collect()}
    for doc, text in texts.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) for k in range(5) if windows[tuple(words[i : i + 5])] > 1}
        row = found[doc]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert row.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>") and row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 10 or len(repeated) > 0.2 * len(words))
    assert found[3].kept and found[16].kept and not found[15].kept
    kept = quality.keep_good_texts(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found.values() if r.kept}
    assert quality.keep_good_texts(nothing).count() == 0


# The credentials below are made up for the test.
HEX = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


@pytest.mark.parametrize(
    "text, spans",
    [
        (f'é token = "{HEX}" end', "assign:2:51,hex:11:51"),
        ("PassWord:'hunter2hunter2'", "assign:0:24"),
        ("password: token: abcdefgh1", ""),  # the short match takes the second keyword with it
        ("AKIAABCDEFGHIJKL and AKIASHORT", "access:0:16"),
        ("toKen = abcdefghijk", ""),  # a Kelvin sign is no k
        ("", ""),
    ],
)
def test_fixed_patterns(text, spans):
    assert secret_scan._write(secret_scan.match_patterns(text)) == spans


def test_field_learns_from_the_patterns(spark):
    """Held-out texts: secrets in a form that no pattern knows are found, numbers and addresses are not."""
    rows = []
    for i in range(120):
        key = "".join(f"{(i * 7919 + k * 104729) % 16:x}" for k in range(40))
        other = [f"{10**15 + i * 7}", f"10.{i}.20.{i + 7}", f"mail{i}00@example.org"][i % 3]
        rows.append((i, f'{prose(i, 12)} token = "{key}" {prose(i + 500, 12)} {other} {prose(i + 900, 5)}'))
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    field = secret_scan.train(corpus)
    hidden = f'so it was token2 = "{HEX.upper()}" then'
    assert "learned" in secret_scan._write(secret_scan.find_secrets(hidden, field))
    for plain in ("call 1000000000000931 now", "see 10.7.20.55 there", "write to mail7700@example.org today"):
        assert not secret_scan.find_secrets(plain, field), plain
    clean = secret_scan.hide_secrets(corpus)
    assert clean.filter("text LIKE '%token = %'").count() == 0 and clean.count() == 120


def test_field_finds_secrets_without_a_digit(spark):
    """The passwords are made up for the test."""
    parts = ["Summer", "Holiday", "House", "Garden", "River", "Winter", "Castle"]
    pick = np.random.default_rng(4)
    rows = []
    for i in range(120):
        rows.append((i, f'{prose(i, 12)} password : "{"".join(pick.choice(parts, 3))}" {prose(i + 500, 12)} understanding {prose(i, 5)}'))
    field = secret_scan.train(spark.createDataFrame(rows, "doc_id long, text string"))
    hidden = 'so it was pwd : "SummerHolidayHouse" then'
    assert secret_scan._write(secret_scan.find_secrets(hidden, field)) == "learned:17:35"
    long = prose(1, 3000)
    assert not secret_scan.find_secrets(f"{long} understanding {long}", field)
    assert len(secret_scan.find_secrets(f"{long} {hidden} {long}", field)) == 1


def test_copies_do_not_fill_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "TRAINING_TEXTS", 40)
    rows = [(i, f"an understanding mark{i % 40} {prose(i % 40, 5)}") for i in range(400)]
    field = secret_scan.train(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {f"after mark{i}" for i in range(40)} <= set(field.index)


def test_secrets_in_odd_rows(documents, texts, nothing):
    rows = secret_scan.hide_secrets(documents).collect()
    assert {r.doc_id: r.text for r in rows if r.doc_id is not None} == texts
    assert secret_scan.scan_secrets(nothing).count() == 0


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    definition = bpe.read_definition(path)
    return bpe.Encoder(definition), bpe.Decoder(definition), Tokenizer.from_file(path), definition


PIECES = ["the", "THE ", "'s", "<|endoftext|>", "<|endof", "%%", "1", "²", "Σ", "İ", "é", " ", "\n", "\x1c", "日本", "😀", "ing"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text("abcdeïß. ", max_size=9)), max_size=20).map("".join))
def test_tokens_equal_the_tokenizers_library(tokenizer, text):
    encoder, decoder, library, _ = tokenizer
    ids = encoder.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    expected = library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)
    assert decoder.decode(ids) == decoder.decode(ids, piece=1) == expected


def test_a_long_word_is_split_while_it_streams(tokenizer):
    encoder, *_ = tokenizer
    word = "".join(WORD.findall(prose(3, 700)))
    assert list(encoder.split(word, chunk=7)) == list(encoder.split(word, chunk=10**6))


def test_documents_round_trip(documents, texts, tokenizer, nothing):
    *_, library, definition = tokenizer
    found = bpe.decode_documents(bpe.encode_documents(documents, definition), definition).collect()
    for row in found:
        if row.doc_id is not None:
            ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == ids
            assert row.text == library.decode(ids, skip_special_tokens=False)
    assert len(found) == len(texts) + 1 and bpe.encode_documents(nothing, definition).count() == 0


def test_derivatives_link_back(spark):
    page = (
        "<html><head><title>A &amp; B</title><script>var t='</p>';</script></head><!-- x > y --><body><p>One  two<br>three"
        "<a class='k>' href='/next'>on</a> &lt;4&gt;</p><div>é</div></body></html>"
    )
    schema = "response_key long, record_id string, target_uri string, date string, http_headers string, payload string, block string"
    rows = [(1, "<urn:uuid:1>", "http://a.example/x", "2025-01-01T00:00:00Z", "Server: s\r\nX: y", page, "z"), (2, *[None] * 6)]
    found = warc.build_derivatives(spark.createDataFrame(rows, schema)).collect()
    facts, text, *empty = found
    assert text.block == "A & B\nOne two\nthreeon <4>\né" and text.refers_to == facts.refers_to == "<urn:uuid:1>"
    assert {"outlink: http://a.example/next", "source-header: Server: s", "title: A & B"} <= set(facts.block.split("\r\n"))
    assert len({r.record_id for r in found}) == 4 and [r.block for r in empty][1] == ""
    for row in found:  # each record reads back by its own headers
        head, _, rest = (row.headers + row.block + "\r\n\r\n").encode().partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[: int(fields["Content-Length"])]
        assert block.decode() == row.block and warc.digest(block) == fields["WARC-Block-Digest"] == row.block_digest
        assert rest[len(block) :] == b"\r\n\r\n" and fields["WARC-Refers-To"] == row.refers_to
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert fields.get("WARC-Refers-To-Date") == ("2025-01-01T00:00:00Z" if row.response_key == 1 else None)


@pytest.mark.parametrize("broken", ["<a ", "<a href='x", '<a href=">" ', "<p", "<!-", "<a '><b \">", "</title <title "])
def test_broken_pages_take_no_longer(broken):
    """A page of 1 MB with tags and quotes that never close, with and without an end after them."""
    page = broken * (1_000_000 // len(broken))
    start = time.process_time()
    for end in ("", ">", "'", '">'):
        warc.read_page(page + end)
    assert time.process_time() - start < 4 * 5


def test_pages_are_read_by_their_tags():
    read = warc.read_page
    assert read("a < b <3 <b>c</b> &amp;lt;") == (None, [], "a < b <3 c &lt;")
    assert read("<a title='href=no' href=yes>x</a><a>y</a><a HREF = \"z z\">").links == ["yes", "z z"]
    assert read("one<!-- two -->three<script>four").text == "one three"
    assert read("x <a href=\"open>y</a> z") == (None, ['"open'], "x y z")
    assert read("<TITLE>T<br>2</TITLE>one <b two") == ("T<br>2", [], "T\n2\none <b two")


def test_memory_of_read_batches_is_returned():
    """A worker that has read large batches does not keep their memory for its later tasks; the texts are made up."""
    script = """
import pyarrow as pa
from bosun.llm.batches import releasing, rows_of

def held():
    with open("/proc/self/smaps_rollup") as file:
        return next(int(line.split()[1]) for line in file if line.startswith("Pss_Anon")) // 1024

def batches():
    for i in range(4):
        yield pa.RecordBatch.from_arrays([pa.array([b"%d" % i * 100_000] * 1000)], ["text"])

before = held()
assert sum(len(text) for text, in rows_of(releasing(batches()))) == 400_000_000
print(held() - before)
"""
    folder = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    found = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True, cwd=folder)
    assert int(found.stdout) < 50  # MB; a batch has 100
