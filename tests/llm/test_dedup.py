"""Exact, near and line deduplication against brute-force versions."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash

from tests.conftest import data_dir
from tests.llm.conftest import corpus
from tidemark.llm import exact_dedup, fuzzy_lines, simhash
from tidemark.llm.components import connected_components, forest
from tidemark.llm.queries import exact_duplicates, near_duplicates
from tidemark.llm.scratch import Scratch


def check_exact(rows, docs):
    groups = defaultdict(list)
    for key, text in docs:
        groups[text or ""].append(key)
    want = {key: (max(groups[text or ""]), len(groups[text or ""]), hashlib.sha256((text or "").encode()).hexdigest()) for key, text in docs}
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.keep_id, r.group_size, r.text_sha256) == want[r.doc_id]
        assert r.kept == (r.doc_id == r.keep_id)


def test_exact_groups(spark, odd_texts):
    folder = data_dir("sf0.001")
    check_exact(exact_duplicates(spark, folder).collect(), spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    docs = corpus(spark, odd_texts * 3).repartition(5)
    check_exact(exact_dedup.duplicate_groups(docs).collect(), docs.select("doc_id", "text").collect())
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len({t or "" for t in odd_texts})
    assert exact_dedup.duplicate_groups(docs.limit(0)).collect() == []


def test_buckets_spill_and_keep_every_record():
    texts = [f"text {k % 700}".encode() * 20 for k in range(5000)]
    batches = (pa.record_batch({"text": pa.array(texts[a:a + 100]), "part": pa.array(range(a, a + 100))}) for a in range(0, 5000, 100))
    found = list(exact_dedup.buckets(exact_dedup._hashed(batches), 5_000))
    assert len(found) > 16
    home = defaultdict(set)
    for k, bucket in enumerate(found):
        for text in bucket.table.texts:
            home[text].add(k)
        assert sum(map(len, bucket.table.texts)) <= 5_000
        for group, part in zip(bucket.groups.tolist(), bucket.column("part").to_pylist()):
            assert bucket.table.texts[group] == texts[part]
    assert sorted(v for bucket in found for v in bucket.column("part").to_pylist()) == list(range(5000))
    assert all(len(where) == 1 for where in home.values())


def test_a_repeated_text_takes_its_size_once():
    hot = b"x" * 10_000
    batches = (pa.record_batch({"text": pa.array([hot] * 20 + [b"own %d" % a]), "part": pa.array(range(21))}) for a in range(50))
    (bucket,) = exact_dedup.buckets(exact_dedup._hashed(batches), 20_000)
    assert len(bucket.groups) == 50 * 21 and len(bucket.table.texts) == 51


def test_table_compares_contents_of_equal_hashes():
    table = exact_dedup.ContentTable(4)
    groups = [table.group(text, 5) for text in (b"a", b"b", b"a", b"c", b"b", b"d", b"e")]
    assert groups == [0, 1, 0, 2, 1, 3, 4]


def brute_print(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(n, links):
    root = list(range(n))
    for a, b in links:
        ra, rb = root[a], root[b]
        if ra != rb:
            root = [min(ra, rb) if r in (ra, rb) else r for r in root]
    return root


def check_near(rows, docs):
    docs = sorted(docs)
    prints = [brute_print(text) for _, text in docs]
    links = [(a, b) for a, b in itertools.combinations(range(len(docs)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    root = brute_components(len(docs), links)
    want = {key: (f"{prints[k]:016x}", docs[root[k]][0]) for k, (key, _) in enumerate(docs)}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == want


def test_near_duplicate_groups(spark, odd_texts):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    check_near(near_duplicates(spark, folder).collect(), [tuple(r) for r in docs.collect()])
    own = corpus(spark, odd_texts)
    check_near(simhash.near_duplicate_groups(own).collect(), [tuple(r) for r in own.select("doc_id", "text").collect()])
    assert simhash.near_duplicate_groups(own.limit(0)).collect() == []


def test_fingerprint_links_join_all_within_the_distance(spark):
    # Chains of fingerprints that differ in 0 to 6 bits from the one before.
    rng = random.Random(3)
    prints = []
    for _ in range(40):
        now = rng.getrandbits(64)
        for _ in range(8):
            prints.append(now)
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                now ^= 1 << bit
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(p,) for p in signed], "p long")
    found = [tuple(r) for r in simhash.fingerprint_links(rows, 4).collect()]
    place = {p: k for k, p in enumerate(signed)}
    want = [(a, b) for a, b in itertools.combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert brute_components(len(prints), [(place[a], place[b]) for a, b in found]) == brute_components(len(prints), want)


def test_meeting_links_split_large_slices(monkeypatch):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = np.array(sorted({*base, *(b ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for b in base)}), np.uint64)
    whole = [set(zip(a.tolist(), b.tolist())) for a, b in simhash.meeting_links(prints, 0, 0, 4)]
    monkeypatch.setattr(simhash, "VARIANTS", 20_000)
    split = [set(zip(a.tolist(), b.tolist())) for a, b in simhash.meeting_links(prints, 0, 0, 4)]
    assert len(split) > 1 and set().union(*whole) == set().union(*split)


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(300)] + [(1000, 1500), (1500, 1200), (-5, 2000), (7, 7)]
    random.Random(1).shuffle(links)
    roots = connected_components(spark.createDataFrame(links, "a long, b long").repartition(9), Scratch(spark, "chain"))
    want = {**{k: 0 for k in range(1, 301)}, 1200: 1000, 1500: 1000, 2000: -5}
    assert {r.node: r.root for r in roots.collect()} == want


def similarity(a, b):
    a, b = ({x[k:k + 8] for k in range(max(1, len(x) - 7))} for x in (a.encode(), b.encode()))
    return len(a & b) / len(a | b)


def test_fuzzy_lines(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    lines = []
    for _ in range(25):
        line = " ".join(word() for _ in range(40))
        lines += [line, line + " end", line.replace("a", "a", 1)[:-2], "start " + line, " ".join(word() for _ in range(30))]
    rng.shuffle(lines)
    texts = ["\n".join(lines[k:k + 5]) + "\n\n  \nshort" for k in range(0, len(lines), 5)] + [None, "", "\n"]
    docs = corpus(spark, texts)
    every = [(k, n, line) for k, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if line.strip()]
    links = [(a, b) for a, b in itertools.combinations(range(len(every)), 2) if similarity(every[a][2], every[b][2]) >= 0.8]
    root = brute_components(len(every), links)
    classes = fuzzy_lines.line_classes(docs)
    got = {(r.doc_id, r.line): (r.keep_doc_id, r.keep_line) for r in classes.collect()}
    assert got == {(d, n): every[root[k]][:2] for k, (d, n, _) in enumerate(every)}
    assert {(r.doc_id, r.line) for r in classes.where("kept").collect()} == {every[k][:2] for k in set(root)}
    left = {r.doc_id: r.text for r in fuzzy_lines.drop_lines(docs, classes).collect()}
    kept = {every[k][:2] for k in set(root)}
    gone = {e[:2] for e in every} - kept
    assert left == {k: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (k, n) not in gone) for k, t in enumerate(texts)}
    assert fuzzy_lines.line_classes(docs.limit(0)).collect() == []


def test_links_join_all_similar_lines():
    """Chains of made-up lines, in any order, give the groups of a comparison of all pairs."""
    rng = random.Random(3)
    for _ in range(60):
        lines = []
        for _ in range(4):
            line = "".join(rng.choice("abcdefgh ") for _ in range(80))
            for _ in range(7):
                lines.append(line.encode())
                at = rng.randrange(80)
                line = line[:at] + rng.choice("xyz") + line[at + 1:]
        lines = sorted(set(lines), key=lambda _: rng.random())
        sets = [{x[k:k + 8] for k in range(len(x) - 7)} for x in lines]
        near = [(i, j) for i in range(len(lines)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
        expected = forest(*np.array(near).T)
        a, b, _ = fuzzy_lines.similar_links(lines, 0.8)
        found = forest(a, b)
        assert [x.tolist() for x in found] == [x.tolist() for x in expected]


def template_lines(rng, n):
    """Made-up variants of one line, each with a few characters changed."""
    line = "".join(rng.choice("abcdefgh ") for _ in range(150))
    lines = set()
    for _ in range(n):
        own = line
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(150)
            own = own[:at] + rng.choice("uvwxyz") + own[at + 1:]
        lines.add(own)
    return sorted(lines, key=lambda _: rng.random())


def all_similar(lines):
    sets = [{x[k:k + 8] for k in range(len(x) - 7)} for x in lines]
    return [(i, j) for i, j in itertools.combinations(range(len(lines)), 2) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]


def test_groups_above_one_block_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "BLOCK_BYTES", 1500)

    def one_band(batches):
        for batch in batches:
            yield pa.record_batch({"band": pa.array([1] * batch.num_rows), "key": batch.column(0)})

    # All lines meet in a single group, whatever their similarity.
    monkeypatch.setattr(fuzzy_lines, "_banded", one_band)
    lines = template_lines(random.Random(8), 200)
    root = brute_components(len(lines), all_similar(lines))
    assert len(set(root)) > 5
    got = {r.doc_id: r.keep_doc_id for r in fuzzy_lines.line_classes(corpus(spark, lines)).collect()}
    assert got == dict(enumerate(root))


def test_rare_shingles_find_the_links_of_a_scan(monkeypatch):
    lines = template_lines(random.Random(9), 300)
    expected = forest(*np.array(all_similar(lines)).T)
    for scans in (0, 5, 1000):
        monkeypatch.setattr(fuzzy_lines, "SCANS", scans)
        a, b, _ = fuzzy_lines.similar_links([x.encode() for x in lines], 0.8)
        assert [x.tolist() for x in forest(a, b)] == [x.tolist() for x in expected]
