"""Language ID, chat formatting, licences and decontamination."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.llm.conftest import corpus
from tidemark.llm import chat, decontamination, langid, licenses
from tidemark.llm.queries import benchmark_leaks, language_predictions, license_labels


def test_language_predictions_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    truth = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text").collect()}
    rows = language_predictions(spark, folder).collect()
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and truth[r.doc_id].lang and r.lang_pred != "und"]
    assert len(tested) > 150
    assert sum(r.lang_pred == truth[r.doc_id].lang for r in tested) / len(tested) > 0.97
    assert sum(r.accepted for r in tested) / len(tested) > 0.99


def test_models_give_probabilities_and_reject_noise(spark, odd_texts):
    texts = ["the cat sat on the mat and looked at the rain"] * 5 + ["the dog ran over the hill to the old farm"] * 5
    other = ["der hund lief über den hügel zum alten hof", "die katze saß auf der matte und sah dem regen zu"] * 4
    rows = corpus(spark, texts).unionByName(corpus(spark, other, "de", 100)).unionByName(corpus(spark, ["no label"], None, 200))
    models = langid.train(rows)
    assert models.languages == ["de", "en"]
    # After any context, the probabilities of all known letters and one unknown add up to one.

    letters = [int(x) for x in np.unique(langid._grams(texts + other)[0] & np.uint64(0xFFFF))] + [0x4E00]
    for context in ("the", " ca", "xyz"):
        keys = np.array([sum(ord(c) << 16 * (3 - k) for k, c in enumerate(context)) + x for x in letters], np.uint64)
        assert np.exp(models.log_probabilities(keys)).sum(axis=0) == pytest.approx([1, 1], abs=1e-4)
    docs = corpus(spark, [*odd_texts, "the old cat ran", "zqxj wvkq xxqz jjqv qqzx vkwj xqjz wqvx zzqj kvxw" * 9])
    found = {r.doc_id: r for r in langid.identify(docs, models).collect()}
    assert found[0].lang_pred == found[1].lang_pred == found[2].lang_pred == "und" and found[0].score == 0
    assert found[12].lang_pred == "en" and found[12].accepted and not found[13].accepted
    assert {r.lang_pred for r in langid.identify(docs, langid.train(docs.limit(0))).collect()} == {"und"}


def digest_of(turns):
    return hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns).encode()).hexdigest()


def test_chat_round_trip(spark):
    rng = random.Random(2)
    bits = ["\\", "</turn>", "\n", "### ", "### assistant: ", ":", "é", "\\</turn>\n", "a b", "</turn>\n### user: ", "😀", "", "\r\n"]
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "a:b", "", "x### \\"]), "".join(rng.choices(bits, k=rng.randint(0, 9)))))
    rows += [(100, None, None, None), (100, 1, "assistant", None), (None, 1, "user", "no id")] + [(101, k, "assistant", "long " * 40) for k in range(300)]
    shuffled = rng.sample(rows, len(rows))
    want = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0)):
        want.setdefault(conv, []).append((role, text))
    for part_bytes in (1 << 20, 500):
        parts = chat.format_conversations(spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string"), part_bytes=part_bytes)
        for r in chat.conversation_digests(parts).collect():
            turns = want[r.conv_id]
            learned = "".join(t or "" for role, t in turns if role == "assistant")
            assert (r.n_turns, r.turns_sha256) == (len(turns), digest_of(turns))
            assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert parts.select("conv_id").distinct().count() == len(want)
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_licence_phrases_against_a_plain_search(spark, odd_texts):
    folder = data_dir("sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for r in license_labels(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in docs[r.doc_id] or ""))
        hits = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base) == (len(words), len(hits))
        assert (r.first_word, r.last_word) == ((min(hits)[0], max(hits)[0]) if hits else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in hits}))
        assert {x for _, x in hits} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    rows = {r.doc_id: r for r in licenses.scan(corpus(spark, odd_texts)).collect()}
    assert len(rows) == len(odd_texts) and all(not r.detections for r in rows.values()) and rows[0].score == "own"


def test_licence_rules_have_their_gate_word_and_suppress_contained_ones():
    gated = licenses._rules()
    assert sum(map(len, gated.values())) > 200
    found = lambda text: [d["label"] for d in licenses.detect(text.lower().encode().translate(licenses._TO_WORDS).split(), gated)]
    assert found("Licensed under the Apache License, Version 2.0 (the \"License\")") == ["apache-2.0"]
    assert found("CC BY-SA 4.0") == ["cc-by-sa-4.0", "cc-by"]
    assert found("Released under the MIT license.") == ["mit"]
    assert found("a gentle summer permit") == []
    for text in ("published, broadcast, rewritten or redistributed", "reproduced", "copied or redistributed"):
        assert found(f"This material may not be {text}.") == ["proprietary"]


def always_has(parsed, mark):
    """Whether every match of a parsed pattern contains the character ``mark``."""
    for kind, value in parsed:
        name = str(kind)
        if (name == "LITERAL" and value == mark or name == "BRANCH" and all(always_has(x, mark) for x in value[1])
                or name == "SUBPATTERN" and always_has(value[-1], mark) or name == "MAX_REPEAT" and value[0] and always_has(value[2], mark)):
            return True
    return False


def test_many_licence_phrases_in_one_text():
    words = b"all rights reserved under the general public license cc by ".split() * 34_000
    began = time.process_time()
    found = licenses.detect(words, licenses._rules())
    assert sum(d["always"] for d in found) >= 102_000 and time.process_time() - began < 10


def test_outer_spans_against_a_plain_search():
    rng = random.Random(2)
    for _ in range(200):
        outer, plain = licenses.OuterSpans(), []
        for _ in range(40):
            a = rng.randrange(30)
            b = a + rng.randrange(8)
            inside = any(x <= a and b <= y for x, y in plain)
            assert outer.add(a, b) == (not inside)
            plain += [] if inside else [(a, b)]


def test_a_rare_language_keeps_its_documents(spark):
    # Invented words: one language has a hundredth of the other's rows.
    rng = random.Random(8)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(60))
    rows = [(k, say("aeioulmnrst"), "xa") for k in range(3000)] + [(k, say("жзийклмноп"), "xb") for k in range(3000, 3030)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = langid.identify(docs, langid.train(docs, calibration_rows=100)).where("lang = 'xb'").collect()
    assert all(r.accepted and r.lang_pred == "xb" for r in found)


def test_every_alternative_of_a_licence_rule_has_its_gate_word():
    rules = [rule for own in licenses._rules().values() for rule in own]
    marked = [re.sub(rf"\b{rule.word.decode()}\b", "\x01", rule.pattern.pattern.decode()) for rule in rules]
    assert [rule.pattern.pattern for rule, text in zip(rules, marked) if not always_has(re._parser.parse(text), 1)] == []


def test_benchmark_leaks(spark):
    folder = data_dir("sf0.01")
    items = {r.item_id: decontamination.words_of(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    want = set()
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        text = f" {' '.join(decontamination.words_of(r.text or ''))} "
        want |= {(r.doc_id, k) for k, words in items.items() if f" {' '.join(words)} " in text}
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, folder).collect()}
    assert want and want == got


def test_paraphrases_leak_and_fragments_do_not(spark, odd_texts):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(3000)]
    draw = lambda n: rng.choices(words, k=n)
    items = [draw(30) for _ in range(12)]
    changed = [w if k % 5 else "other" for k, w in enumerate(items[1])]
    answered = ["other" if k % 3 == 1 and k < 25 else w for k, w in enumerate(items[2])]
    texts = [" ".join(draw(90) + part + draw(70)) for part in (items[0], changed, answered, items[3][:10], items[4][10:18], [])] * 2
    texts += [" ".join(draw(200)) for _ in range(60)] + odd_texts
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(50, None), (51, "  ")], "item_id long, text string")
    leaks = decontamination.benchmark_leaks(corpus(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(0, 0), (1, 1), (2, 2), (6, 0), (7, 1), (8, 2)}
    assert decontamination.benchmark_leaks(corpus(spark, texts), benchmark.limit(0)).collect() == []
    assert decontamination.benchmark_leaks(corpus(spark, texts).limit(0), benchmark).collect() == []


def test_common_subsequence_against_the_textbook_table():
    rng = random.Random(6)
    for _ in range(200):
        a, b = (rng.choices(range(1, 8), k=rng.randint(1, 30)) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = row[:]
            for k, y in enumerate(b):
                row[k + 1] = last[k] + 1 if x == y else max(last[k + 1], row[k])
        assert decontamination.common_subsequence(a, b) == row[-1]


def test_altered_copies_of_items_of_any_length(spark):
    """Made-up words, as frequent as words are in prose. A sixth of each copied item is replaced."""
    draw = np.random.default_rng(5)
    weights = 1 / np.arange(5, 6005)
    said = lambda n: [f"w{k}" for k in draw.choice(6000, n, p=weights / weights.sum())]
    items = [said(n) for n in (20, 60, 65, 130, 300, 800) for _ in range(8)]
    docs = [said(400) for _ in range(300)]
    for item in items:
        copy = [w if keep else "other" for w, keep in zip(item, draw.random(len(item)) > 0.17)]
        docs.append(said(int(draw.integers(0, 90))) + copy + said(50))
    found = decontamination.benchmark_leaks(
        spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string").repartition(4),
        spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string"), covered=0.7)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(300 + k, k) for k in range(len(items))}
