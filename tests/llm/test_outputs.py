"""Token files, packing, archives and the corpus pipeline."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.conftest import corpus
from tidemark.llm import packing, token_files, warc
from tidemark.llm.queries import archived_captures, packed_pieces, token_file_index
from tidemark.llm.tokens import TextEncoder


def plain_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in text]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_tokenizer_s_ids(tokenizer_dir, odd_texts, name):
    path = os.path.join(tokenizer_dir, name)
    texts = [*odd_texts, "it's  two\t spaces \n\n and   \u00a0more ", "a\x1cb c", " lead", "trail  ", "<|endoftext|> x", "a <|endoftext|> b", "a<|endoftext|>b <|endoftext", "Ünï don't\r\n42,5!?", "e\u0301 \u0301"]
    rng = random.Random(1)
    texts += ["".join(rng.choices(" \n\t'sabé.,!1\u3000\x1f\u2028Σς中", k=60)) for _ in range(300)]
    assert [np.frombuffer(x, "<u4").tolist() for x in TextEncoder(path).encode(texts)] == plain_ids(path, texts)


def test_idle_encoders_release_their_words(tokenizer_dir, monkeypatch):
    monkeypatch.setattr("tidemark.llm.tokens.IDLE_SECONDS", 0.1)
    encoder = TextEncoder.shared(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    ids = encoder.encode(["two words"])
    time.sleep(1.5)
    assert not encoder.words and encoder.encode(["two words"]) == ids


def test_special_tokens_as_text(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    ids = np.frombuffer(TextEncoder(path, special_as_text=True).encode(["a <|endoftext|> b"])[0], "<u4")
    assert 50256 not in ids and Tokenizer.from_file(path).decode(ids.tolist()) == "a <|endoftext|> b"


def test_token_files(spark, tokenizer_dir, tmp_path, odd_texts):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = corpus(spark, odd_texts).repartition(4)
    token_files.write_token_files(docs, str(tmp_path / "t"), path, 1, file_bytes=100)
    rows = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    ids = [x + [1] for x in plain_ids(path, odd_texts)]
    starts = [0, *itertools.accumulate(map(len, ids))]
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32, r.ids) for r in rows] == [(k, starts[k], len(x), crc(x), x) for k, x in enumerate(ids)]
    some = token_files.read_token_files(spark, str(tmp_path / "t"), wanted=[3, 9, 77]).collect()
    assert {r.doc_id: r.ids for r in some} == {3: ids[3], 9: ids[9]}
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), path, 1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_token_file_reads_one_document_and_finds_damage(tmp_path):
    path = str(tmp_path / "x.zst")
    writer = token_files.TokenFileWriter(path, 2)
    for k in range(50):
        writer.add(2 * k, np.arange(k, dtype=np.uint32))
    writer.close()
    reader = token_files.TokenFileReader(path)
    assert reader.find(84).tolist() == list(range(42)) and reader.find(85) is None and reader.find(0).tolist() == []
    import zstandard

    with open(path, "rb") as f:
        data = f.read()
    whole = b"".join(np.arange(k, dtype="<u2").tobytes() for k in range(50))
    assert zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read() == whole
    at = int(reader.packed[42]) + 15
    (tmp_path / "y.zst").write_bytes(data[:at] + bytes([data[at] ^ 255]) + data[at + 1:])
    damaged = token_files.TokenFileReader(str(tmp_path / "y.zst"))
    assert damaged.find(80).tolist() == list(range(40))
    with pytest.raises((ValueError, zstandard.ZstdError)):
        damaged.find(84)


def check_pieces(rows, docs, path, capacity, end_id):
    ids = {key: x + [end_id] for (key, _), x in zip(docs, plain_ids(path, [t for _, t in docs]))}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert len(own) == r.length and crc(own) == r.ids_crc32
        by_doc[r.doc_id].append((r.piece, r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == ids.keys()
    for key, pieces in by_doc.items():
        pieces.sort()
        assert [p[0] for p in pieces] == list(range(len(pieces))) and sum(p[2] for p in pieces) == len(ids[key])
        assert all(p[2] == capacity for p in pieces[1:]) and len(pieces) == -(-len(ids[key]) // capacity)
    for places in by_sequence.values():
        places.sort()
        assert [p[0] for p in places] == [0, *itertools.accumulate(p[1] for p in places)][:-1] and sum(p[1] for p in places) <= capacity
    return len(by_sequence), -(-sum(map(len, ids.values())) // capacity)


def test_packing(spark, tokenizer_dir, odd_texts):
    path, folder = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), data_dir("sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    used, least = check_pieces(packed_pieces(spark, folder).collect(), docs, path, 2048, 0)
    assert used <= 1.01 * least + 1
    own = corpus(spark, odd_texts * 2).repartition(3)
    packed = packing.pack_documents(own, path, 0, 64, with_ids=True)
    rows = packed.collect()
    check_pieces(rows, [tuple(r) for r in own.select("doc_id", "text").collect()], path, 64, 0)
    built = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for r in rows:
        assert built[r.sequence_id][r.offset:r.offset + r.length] == r.ids
    assert packing.pack_documents(own.limit(0), path, 0).collect() == []


def test_fullest_combination_against_all_subsets():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 20) for _ in range(9)]
        longest = max(lengths)
        rest = sorted(lengths)[:-1]
        best = max(longest + sum(s) for k in range(9) for s in itertools.combinations(rest, k) if longest + sum(s) <= 24)
        chosen = packing.fullest({x: lengths.count(x) for x in lengths}, 24)
        assert sum(chosen) == best and all(chosen.count(x) <= lengths.count(x) for x in chosen)


def check_captures(rows, pages):
    first = {}
    for key, html in sorted(pages):
        first.setdefault(html or "", key)
    assert len(rows) == len(pages)
    own = dict(pages)
    for r in rows:
        data = (own[r.page_id] or "").encode()
        earlier = first[own[r.page_id] or ""]
        revisit = len(data) >= 100 and earlier != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", earlier) if revisit else ("response", None))


def test_archived_captures(spark, tmp_path):
    for name in ("sf0.001", "odd"):
        folder = data_dir(name)
        check_captures(archived_captures(spark, folder).collect(), [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()])
    # Made-up pages: NULLs, line breaks in an address, a payload that looks like a record, copies.
    body = "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    pages = spark.createDataFrame([(1, None, None), (2, "http://a.example/x\r\ny", body), (3, "http://b.example", body), (4, "", "tiny"), (5, "", "tiny")],
                                  "page_id long, url string, html string").repartition(3)
    archives = warc.write_captures(pages, str(tmp_path / "w"), file_bytes=600)
    found = {int(r.metadata["fields"]["capture-id"]): r for r in warc.captures(warc.read_records(archives)).collect()}
    assert [found[k].response.type for k in range(1, 6)] == ["response", "response", "revisit", "response", "response"]
    assert bytes(found[2].response.payload) == body.encode() and found[3].response.refers_to == found[2].response.record_id
    assert all(r.request and r.request.uri == r.response.uri for r in found.values())
    assert warc.captures(warc.read_records(warc.write_captures(pages.limit(0), str(tmp_path / "none")))).collect() == []


def test_pipeline_keeps_clean_documents(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        before, after = docs.count(), left.count()
        assert 0.8 * before < after <= before, name
        docs = left
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count()
    assert corpus_pipeline.run(spark, folder).count() == pieces.count()


def test_stages_decide_by_row(spark):
    """Made-up documents with NULL, repeated and shared ids."""
    folder = data_dir("sf0.001")
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect()), key=len)
    words = [f"word{k}" for k in range(400)]
    near, other = " ".join(words), " ".join(reversed(words))
    run = lambda stage, rows: sorted(map(tuple, stage(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), folder).collect()), key=str)
    exact = [(1, near), (1, near), (None, near), (1, other), (None, "one"), (None, "one")]
    assert run(corpus_pipeline.without_copies, exact) == sorted([(1, near), (1, other), (None, "one")], key=str)
    # Upper case and spaces do not change a fingerprint.
    copies = [(None, near), (None, near.upper()), (None, near + " "), (3, other), (5, other.upper()), (5, "a clean row of its own")]
    left = run(corpus_pipeline.without_near_copies, copies)
    assert len(left) == 3 and (3, other) in left and (5, "a clean row of its own") in left
    leaks = [(None, item), (7, item), (7, near), (None, other)]
    assert run(corpus_pipeline.without_benchmark, leaks) == sorted([(7, near), (None, other)], key=str)
