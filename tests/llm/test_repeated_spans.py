"""Removal of repeated passages against a comparison of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tests.llm.conftest import corpus
from tidemark.llm import repeated_spans
from tidemark.llm.queries import without_repeated_spans


def stated(docs, window=13):
    """(doc_id, words, removed words, digest of the others) of all (doc_id, text)."""
    last = float("inf")
    split = [(last if key is None else key, (text or "").encode().split()) for key, text in docs]
    least = defaultdict(lambda: last)
    for key, words in split:
        for k in range(len(words) - window + 1):
            least[tuple(words[k:k + window])] = min(key, least[tuple(words[k:k + window])])
    out = []
    for (key, words), (given, _) in zip(split, docs):
        gone = {k + j for k in range(len(words) - window + 1) if least[tuple(words[k:k + window])] < key for j in range(window)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        out.append((given, len(words), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r)[:4] for r in df.collect()), key=str)


def shared_passages(rng, n):
    words = [f"w{k}" for k in range(40)]
    passages = [rng.choices(words, k=rng.randint(8, 40)) for _ in range(30)]
    texts = []
    for _ in range(n):
        parts = [rng.choice(passages)[rng.randint(0, 4):] if rng.random() < 0.6 else rng.choices(words, k=rng.randint(0, 30)) for _ in range(rng.randint(0, 6))]
        texts.append(" ".join(w for part in parts for w in part))
    return texts


@pytest.mark.parametrize("hot", [0, 100_000])
def test_passages_go_where_an_earlier_document_has_them(spark, odd_texts, monkeypatch, hot):
    # Small slices, and all anchors split or none.
    monkeypatch.setattr(repeated_spans, "SLICE_BYTES", 3000)
    monkeypatch.setattr(repeated_spans, "HOT_WINDOWS", hot)
    texts = [*odd_texts, *shared_passages(random.Random(5), 600), "a b " * 40, "b a " * 30, "a " * 50, "a " * 12, "a b " * 20, "a b\n" * 20]
    docs = corpus(spark, texts).repartition(7)
    assert found(repeated_spans.drop_repeated_spans(docs)) == stated(list(enumerate(texts)))
    assert repeated_spans.drop_repeated_spans(docs.limit(0)).collect() == []


def test_spans_name_a_document_that_has_them(spark):
    texts = shared_passages(random.Random(6), 300)
    docs = corpus(spark, texts).repartition(6)
    words = [t.split() for t in texts]
    spans = repeated_spans.repeated_spans(docs, window=10).collect()
    assert spans
    for s in spans:
        span, source = words[s.doc_id][s.start:s.start + s.length], words[s.source_id]
        assert s.length >= 10 and s.source_id < s.doc_id
        assert any(source[k:k + s.length] == span for k in range(len(source)))
    left = repeated_spans.drop_repeated_spans(docs, window=10).collect()
    assert found(repeated_spans.drop_repeated_spans(docs, window=10)) == stated(list(enumerate(texts)), 10)
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in left)


def test_repeated_and_missing_ids(spark):
    long = " ".join(f"n{k}" for k in range(30))
    rows = [(4, long), (4, long), (None, long), (None, f"{long} own"), (2, "x " + long[:60]), (9, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(repeated_spans.drop_repeated_spans(docs)) == stated(rows)


def test_every_document_of_a_table(spark):
    folder = data_dir("sf0.001")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert found(without_repeated_spans(spark, folder)) == stated(docs)
