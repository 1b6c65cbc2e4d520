"""The fill-in-the-middle transformation against a plain statement of its rules."""

from __future__ import annotations

import hashlib
import re

from tests.conftest import data_dir
from tests.llm.conftest import corpus
from tidemark.llm import fill_middle
from tidemark.llm.queries import middle_transformation


def stated(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    hexes = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(hexes[k:k + 8], 16) for k in (0, 8, 16, 24))
    n = len(units)
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_transformation_follows_its_rules(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(fill_middle, "PIECE_BYTES", 50)
    texts = [*odd_texts, "a <P> marker", "<S>", "<M", "< P>", "<<P", "p>" * 9, "ünï çodé\r\n中文 mixed", "Zz9" * 100, "ª x"] * 3
    docs = corpus(spark, texts).repartition(5)
    want = [stated(k, t) for k, t in enumerate(texts)]
    assert in_order(fill_middle.transform(docs).collect()) == in_order(want)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    found = fill_middle.digests(docs).collect()
    assert in_order(found) == in_order((*w[:5], digest(w[5]), digest(texts[w[0]] or "")) for w in want)
    assert fill_middle.transform(docs.limit(0)).collect() == []


def test_repeated_and_missing_ids(spark):
    rows = [(None, "one two"), (5, "one two"), (5, "one two"), (5, "three"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert in_order(fill_middle.transform(docs).collect()) == in_order(stated(*r) for r in rows)


def test_texts_restore_from_outputs_that_look_like_markers():
    for parts in (("<", "P>", "S>"), ("<S", "<M", "<P"), ("", "", ">"), ("a<", "", "M>")):
        for form, order in fill_middle.FORMS.items():
            output = b"".join(marker + parts[part].encode() for marker, part in order) or "".join(parts).encode()
            assert fill_middle.restore(output, form) == "".join(parts).encode()


def test_every_document_of_a_table(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(*w[:5], digest(w[5]), digest(d.text or "")) for d in docs for w in [stated(d.doc_id, d.text)]]
    assert in_order(middle_transformation(spark, folder).collect()) == in_order(want)
