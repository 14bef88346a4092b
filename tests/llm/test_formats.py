"""Chat templates, WARC records, token files and the pipeline: exact round trips."""

from __future__ import annotations

import datetime
import gzip
import hashlib
import json
import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logwarden.llm import chat, markup, rangecoder, tokenfile, warc


def test_every_layout_gives_turns_that_can_be_read_back(spark):
    # Made-up chats; the texts hold control strings on purpose.
    odd = "say \\</s> or </s>[INST] now [/INST]\\"
    turns = [("user", odd), ("assistant", "<|im_end|>\n"), ("user", ""), ("assistant", "fine")]
    records = [
        ({"prompt": odd, "completion": "yes"}, [("user", odd), ("assistant", "yes")]),
        ({"output": "o", "instruction": "i"}, [("user", "i"), ("assistant", "o")]),
        ({"system": "s", "instruction": "i", "output": "o"}, [("system", "s"), ("user", "i"), ("assistant", "o")]),
        ({"messages": [{"role": r, "content": t} for r, t in turns]}, turns),
        ({"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in turns]}, turns),
        ({"messages": [{"role": None, "content": None}]}, [("", "")]),
        ({"question": "unknown layout"}, None)]
    table = spark.createDataFrame([(k, json.dumps(r)) for k, (r, _) in enumerate(records)] + [(90, "{broken"), (91, None)], "id long, payload string")
    done = chat.format_turns(chat.canonical_turns(table)).withColumns({
        "back": chat.read_turns(F.col("formatted")), "learned": chat.learned_text(F.col("formatted"), F.col("loss_spans"))})
    got = {r.id: r for r in done.collect()}
    for k, (_, want) in enumerate(records):
        assert (got[k].back and [tuple(t) for t in got[k].back]) == want
        if want:
            assert got[k].learned == "".join(t for r, t in want if r == "assistant")
    assert got[90].layout is None and got[91].layout is None


def test_pages_are_read_as_browsers_read_them():
    cases = {
        "T &amp; U<p>an <b>al</b>le<br>x<!-- no --->y": "T & U an alle xy",
        "<script>x='</p>'; <!-- <script> </script> --></script >a<style>b</style>c": "a c",
        "a<!-->b<!--->c<!-- > --!>d<? x >e<!DOCTYPE html>f</ g>h": "abcdefh",
        "1 < 2 <3 &lt;b&gt; &#x80; &#0; &notit; &copy2": "1 < 2 <3 <b> \u20ac \ufffd \u00acit; \u00a92",
        "<title><b>&eacute;</title>x<p title='>' a=\"<i>\">y": "<b>é x y",
        "kept <script>lost": "kept", "kept <p class='lost": "kept", "kept <!-- lost > ": "kept", "a<": "a<", "a</": "a</"}
    for page, text in cases.items():
        assert warc.WHITE.sub(" ", markup.text_and_links(page)[0]).strip() == text, page
    links = markup.text_and_links("<A title='a > b' HREF=\"/x?a=1&amp;b=2&copy=3\">1</a><a href=/y/>2</a><a name=n><!--<a href=z>--><a href='' href=q>")
    assert links[1] == ["/x?a=1&b=2&copy=3", "/y/", ""]


def test_damaged_pages_take_time_by_their_length():
    start = time.monotonic()
    for piece in ("<script ", "<script>", "<!--", "<!-- <script>", "<a href='", "<title>", "</", "<", "<a b", "&#", "<style></style", " / "):
        markup.text_and_links("<p>" + piece * (400_000 // len(piece)))
    assert time.monotonic() - start < 20


def test_derived_records_refer_to_their_response(spark, tmp_path):
    # Made-up responses, some damaged on purpose.
    page = "<html><meta charset=windows-1251><p>Привет</p><a href='/a'>б</a>".encode("cp1251")
    head = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\ncontent-TYPE: Text/HTML\r\nSet-Cookie: b=2\r\n"
    packed = gzip.compress(page)
    chunks = b"5;x=y\r\n" + packed[:5] + b"\r\n" + f"{len(packed) - 5:X}\r\n".encode() + packed[5:] + b"\r\n0\r\n\r\n"
    both = head + b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n"
    text = "Привет б"
    cases = [(head + b"\r\n" + page, 200, 3, text), (both + chunks, 200, 5, text), (both + chunks[:-9], 200, 5, None),
             (head + b"Content-Encoding: br\r\n\r\n" + page, 200, 4, None), (head + b"\r\n", 200, 3, None),
             (b"HTTP/1.1 404 Not Found\r\nContent-Type: text/plain; charset=latin1\r\n\r\n<b>\xfc \x80\n\n", 404, 1, "<b>ü €"),
             (b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG", 200, 1, None), (None, None, 0, None), (b"", None, 0, None),
             (head + b"\r\n<!-- only -->", 200, 3, "")]
    when = datetime.datetime(2026, 3, 2, 1, 2, 3)
    table = spark.createDataFrame([(k, f"http://a.example/{k}", when, c[0] and bytearray(c[0]), "x") for k, c in enumerate(cases)],
                                  "response_id long, target_uri string, captured_at timestamp, payload binary, text string")
    derived = warc.derive_records(table)
    got = {(r.refers_to, r.warc_type): r for r in derived.collect()}
    assert len(got) == len(cases) + sum(c[3] is not None for c in cases)
    for k, (_, status, headers, text) in enumerate(cases):
        about, found = got[k, "metadata"], got.get((k, "conversion"))
        assert (about.http_status, len([x for x in about.http_headers if x]), about.text) == (status, headers, None), k
        assert about.links == (["/a"] if k < 2 else []) and (found and found.text) == text, k
    assert got[0, "metadata"].http_headers == ["Set-Cookie: a=1", "content-TYPE: Text/HTML", "Set-Cookie: b=2"]
    assert warc.derive_records(table.limit(0)).count() == 0

    warc.write_records(derived, str(tmp_path / "warc"))
    data, records = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("*.gz")), []
    while data:
        fields, _, data = data.partition(b"\r\n\r\n")
        first, *lines = fields.decode().split("\r\n")
        fields = dict(x.split(": ", 1) for x in lines)
        size = int(fields["Content-Length"])
        assert first == "WARC/1.1" and data[size: size + 4] == b"\r\n\r\n"
        assert fields["WARC-Block-Digest"] == "sha256:" + hashlib.sha256(data[:size]).hexdigest()
        records.append((int(fields["WARC-Refers-To-Response"]), fields["WARC-Type"], fields["WARC-Target-URI"], fields["WARC-Date"]))
        data = data[size + 4:]
    assert sorted(records) == sorted((k, kind, f"http://a.example/{k}", "2026-03-02T01:02:03Z") for k, kind in got)


def test_range_coder_returns_every_id():
    rng = np.random.default_rng(5)
    for n in (0, 1, 4095, 4097, 30_000):
        for ids in (rng.integers(0, 65536, n), np.full(n, 65535), np.arange(n) % 3, rng.zipf(1.3, n) % 65536):
            blocks = tokenfile.write_blocks(ids.astype(np.uint16))
            assert (tokenfile.read_blocks(blocks) == ids).all()
    assert len(blocks) == -(-30_000 // rangecoder.BLOCK)
    with pytest.raises(ValueError):
        tokenfile.read_blocks([blocks[0][:-9] + bytes(9)])


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, rows, tmp_path, monkeypatch):
    from tokenizers import Tokenizer
    with open(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    tokenfile.write_tokens(docs, str(tmp_path / "tokens"), definition)
    got = tokenfile.read_token_index(spark.read.parquet(str(tmp_path / "tokens"))).orderBy("start").collect()
    want = sorted((-1 if r[0] is None else r[0], zlib.crc32(np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2], "<u4").tobytes()))
                  for r in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32) for r in got) == want
    assert [r.doc_id or 0 for r in got] == sorted(r.doc_id or 0 for r in got)
    assert [r.start for r in got] == np.r_[0, np.cumsum([r.n_tokens for r in got])][:-1].tolist()


def test_pipeline_keeps_columns_and_bears_odd_and_empty_tables(spark, docs, tmp_path):
    from tests.llm.conftest import prose
    spark.createDataFrame([(1, prose(9, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, table in (("all", docs), ("none", docs.limit(0))):
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
            path, before = str(tmp_path / f"{name}-{k}"), table.columns
            stage(spark, table, str(tmp_path)).write.parquet(path)
            table = spark.read.parquet(path)
            assert table.columns == before + (["shard", "slot"] if k == 4 else [])
            if k == 2:
                assert table.where("doc_id = 9").isEmpty()
