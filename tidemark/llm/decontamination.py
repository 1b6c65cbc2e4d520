"""Benchmark decontamination by latent semantic retrieval.

Documents are read as passages of ``PASSAGE`` words that overlap by half, in TF-IDF weights over
the words of the benchmark that are not too frequent. Other words hardly bring a passage nearer to
an item; the final check reads all words. A randomised
singular value decomposition of all passages gives every word a place in a latent space: each
partition multiplies its passages with a random matrix and back, the products are summed, and
the decomposition of their sum needs one row per benchmark word. Passages near an item by cosine
are candidates. Items of more than ``PART`` words are searched by equal parts, since a passage holds
too little of them to be near the whole.

A candidate leaks an item if the longest common subsequence of the item and a stretch of the
document of little more than its length covers most of the item's words, in order. Where it
covers less, as in a paraphrase, the item's answer must also stand there word for word. Where the
benchmark has no answers, an item's last words count as its answer.

Rows and odd input:

* NULL and empty texts leak nothing, and items without a word cannot be leaked;
* a leak is reported once for each document and item, with the best coverage found;
* rows that repeat a document id are searched one by one and reported under that id;
* an empty table of documents or items gives an empty result; other columns are not carried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.llm.scratch import Scratch

PASSAGE = 32
STEP = PASSAGE // 2
PART = 2 * PASSAGE
DIMENSIONS = 96
TERM_BYTES = 16 << 20
LEAST_WORDS = 8  # of an item or part, however frequent they are
BLOCK = 256  # words whose rows of a partial product travel together
_TO_WORDS = {c: 32 for c in range(128) if not chr(c).isalnum()}


def words_of(text: str) -> list[str]:
    """Lower-case words; every ASCII character but digits and letters ends one."""
    return text.lower().translate(_TO_WORDS).split()


@dataclass
class Item:
    item_id: int | None
    terms: np.ndarray
    answer: list[int]

    def parts(self) -> list[np.ndarray]:
        return np.array_split(self.terms, -(-len(self.terms) // PART))


def _terms(rows: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """(doc_id, terms): each text's words as 32-bit numbers; 0 for words that no item has."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    delimiters = "".join(map(chr, _TO_WORDS))
    table = bytes(32 if chr(c) in delimiters else c for c in range(256))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {w.encode(): k for w, k in shared.value.items()}.get
        for batch in text_slices(batches, "text"):
            terms = []
            for text in batch.column(1).to_pylist():
                words = (text or "").lower().encode().translate(table).split()
                terms.append(np.fromiter(map(known, words, repeat(0)), np.uint32, len(words)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.binary())], names=["doc_id", "terms"])

    return rows.mapInArrow(number, "doc_id long, terms binary")


@dataclass
class _Steps:
    """The known words of some documents, by steps of half a passage."""

    docs: list[np.ndarray]
    terms: np.ndarray  # known words only
    step: np.ndarray  # the step that each is in, over all documents
    first: np.ndarray  # the first step of each document
    n: int

    @classmethod
    def of(cls, column: pa.Array, used: np.ndarray) -> _Steps:
        """``used`` says of each word whether it is kept."""
        docs = [np.frombuffer(x, np.uint32) for x in column.to_pylist()]
        sizes = np.fromiter(map(len, docs), np.int64, len(docs))
        steps = -(-sizes // STEP)
        first = np.cumsum(steps) - steps
        every = np.concatenate(docs)
        at = np.flatnonzero(used[every])
        begin = np.cumsum(sizes) - sizes
        doc = np.searchsorted(begin, at, "right") - 1
        return cls(docs, every[at].astype(np.int64), first[doc] + (at - begin[doc]) // STEP, first, int(steps.sum()))

    def sums(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The steps that have any word, and the sums of their words' vectors."""
        starts = np.flatnonzero(np.append(True, self.step[1:] != self.step[:-1]))
        sizes = np.diff(np.append(starts, len(self.terms)))
        out = vectors[self.terms[starts]]
        # All steps take their second word, then their third, and so on: there are few in each.
        for k in range(1, STEP):
            rows = np.flatnonzero(sizes > k)
            out[rows] += vectors[self.terms[starts[rows] + k]]
        return self.step[starts], out

    def passages(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first steps of all passages that have any word, and the passages' vectors."""
        steps, sums = self.sums(vectors)
        # A step belongs to the passage that it begins and, but for a document's first, to the one before.
        later = ~np.isin(steps, self.first)
        begin = np.union1d(steps, steps[later] - 1)
        out = np.zeros((len(begin), vectors.shape[1]), np.float32)
        out[np.searchsorted(begin, steps)] = sums
        out[np.searchsorted(begin, steps[later] - 1)] += sums[later]
        return begin, out


def _frequencies(terms: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """In how many steps each word occurs, and the number of steps."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, known = np.zeros(size, np.int64), np.arange(size) > 0
        for batch in text_slices(batches, "terms", TERM_BYTES):
            steps = _Steps.of(batch.column(0), known)
            pairs = np.sort(steps.step * size + steps.terms)
            found += np.bincount(pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]] % size, minlength=size)
            found[0] += steps.n
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["term", "n"])

    out = np.zeros(size, np.int64)
    for row in terms.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out, int(out[0])


def latent_vectors(terms: DataFrame, idf: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A vector for each word: its direction in the leading right singular vectors of all steps,
    with its inverse document frequency as length. One pass over the data."""
    size = len(idf)
    width = min(dimensions + 16, size)
    test = np.random.default_rng(11).standard_normal((size, width)).astype(np.float32)
    weighted = test * idf[:, None].astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((-(-size // BLOCK) * BLOCK, width))
        for batch in text_slices(batches, "terms", TERM_BYTES):
            steps = _Steps.of(batch.column(0), idf > 0)
            if not len(steps.terms):
                continue
            own, sums = steps.sums(weighted)
            order = np.argsort(steps.terms, kind="stable")
            ordered = steps.terms[order]
            starts = [*np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])).tolist(), len(order)]
            there = np.searchsorted(own, steps.step[order])
            for a, b in zip(starts, starts[1:]):
                total[ordered[a]] += sums[there[a:b]].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total) // BLOCK)), pa.array([total[k:k + BLOCK].astype(np.float32).tobytes() for k in range(0, len(total), BLOCK)])],
                                         names=["block", "rows"])

    def add(key: tuple, parts: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK * width)
        for part in parts.column("rows").to_pylist():
            total += np.frombuffer(part, np.float32)
        return pa.table({"block": [key[0].as_py()], "rows": [total.tobytes()]})

    product = np.zeros((-(-size // BLOCK) * BLOCK, width))
    for row in terms.select("terms").mapInArrow(multiply, "block long, rows binary").groupBy("block").applyInArrow(add, "block long, rows binary").collect():
        product[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["rows"]).reshape(BLOCK, width)
    return word_vectors(product[:size] * idf[:, None], test, idf, dimensions)


def word_vectors(product: np.ndarray, test: np.ndarray, idf: np.ndarray, dimensions: int) -> np.ndarray:
    """Decompose the passages' positive matrix, given its product with the random matrix ``test``."""
    shift = np.finfo(np.float32).eps * max(np.linalg.norm(product), 1e-9)
    product = product + shift * test
    core = test.T.astype(np.float64) @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > values[-1] * 1e-7
    left, singular, _ = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    left, singular = left[:, :dimensions], singular[:dimensions]
    places = left / np.maximum(singular, singular[0] * 1e-4)
    # Leading dimensions hold little of a rare word. All words weigh by their frequency alone.
    return (places * (idf / np.maximum(np.linalg.norm(places, axis=1), 1e-30))[:, None]).astype(np.float32)


def common_subsequence(item: list[int], stretch: list[int]) -> int:
    """Length of the longest common subsequence, by bits of one integer."""
    places: dict[int, int] = {}
    for k, term in enumerate(item):
        places[term] = places.get(term, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for term in stretch:
        if hit := places.get(term, 0) & row:
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def coverage(item: Item, doc: np.ndarray, middle: int, present: np.ndarray, least: float) -> tuple[float, bool]:
    """The largest share of the item's words that a stretch around word ``middle`` has in order,
    and whether its answer stands there word for word; zero where the share is below ``least``.

    ``present`` is work space with one False for each word."""
    n = len(item.terms)
    region = doc[max(0, middle - n - PASSAGE):middle + n + PASSAGE]
    present[region] = True
    most = np.count_nonzero(present[item.terms])
    present[region] = False
    region = region.tolist()
    if most < least * n or common_subsequence(item.terms.tolist(), region) < least * n:
        return 0.0, False
    terms, length, move = item.terms.tolist(), n + max(2, n // 5), max(1, n // 10)
    best, at = max((common_subsequence(terms, region[a:a + length]), -a) for a in range(0, max(1, len(region) - length + move), move))
    stretch, k = region[-at:-at + length], len(item.answer)
    return best / n, any(stretch[a:a + k] == item.answer for a in range(len(stretch) - k + 1))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
                    answer: str | None = None, cosine: float = 0.45, covered: float = 0.8, paraphrased: float = 0.6, answer_words: int = 5, frequent: float = 0.01) -> DataFrame:
    """(doc_id, item_id, coverage, answered): every document with each item that it leaks.

    Words in more than ``frequent`` of all steps are left out of the search, as long as an item, or
    each part of a long one, keeps a few others.
    The benchmark is a query set that fits one machine; documents are never collected."""
    spark = docs.sparkSession
    listed = benchmark.select(F.col(item_id).cast("long"), F.col(item_text), F.col(answer) if answer else F.lit(None).cast("string")).toArrow()
    vocabulary: dict[str, int] = {}
    number = lambda words: [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]
    items = []
    for key, said, reply in zip(*(c.to_pylist() for c in listed.columns)):
        terms = number(words_of(said or ""))
        if terms:
            items.append(Item(key, np.array(terms), number(words_of(reply)) if reply else terms[-answer_words:]))
    schema = "doc_id long, item_id long, coverage double, answered boolean"
    if not items:
        return spark.createDataFrame([], schema)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    terms, _ = Scratch(spark, "decontamination").put(_terms(rows, vocabulary))
    found, steps = _frequencies(terms, len(vocabulary) + 1)
    idf = np.log((1 + steps) / (1 + found))
    # Frequent words say little; a part keeps its rarest ones all the same.
    used = found <= frequent * steps
    parts = [(k, part) for k, item in enumerate(items) for part in item.parts()]
    for _, part in parts:
        used[sorted(set(part.tolist()), key=lambda t: found[t])[:LEAST_WORDS]] = True
    idf[~used] = idf[0] = 0
    vectors = latent_vectors(terms, idf)
    targets = np.stack([vectors[part].sum(axis=0) for _, part in parts])
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-12)
    shared = spark.sparkContext.broadcast((vectors, targets, np.array([k for k, _ in parts]), items, idf > 0))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, goals, owner, wanted, used = shared.value
        present = np.zeros(len(used), bool)
        for batch in text_slices(batches, "terms", TERM_BYTES):
            steps = _Steps.of(batch.column(1), used)
            if not len(steps.terms):
                continue
            begin, passages = steps.passages(places)
            lengths = np.maximum(np.linalg.norm(passages, axis=1), 1e-12)
            best: dict[tuple[int, int], tuple[float, bool]] = {}
            checked: dict[tuple[int, int], int] = {}
            for a in range(0, len(begin), 1 << 14):
                near = passages[a:a + (1 << 14)] @ goals.T >= cosine * lengths[a:a + (1 << 14), None]
                row, part = np.nonzero(near)
                # An item that several of its parts name counts once for a passage.
                item = owner[part]
                once = np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]))[:len(row)]
                row, item = row[once], item[once]
                step = begin[a + row]
                doc = np.searchsorted(steps.first, step, "right") - 1
                middle = (step - steps.first[doc] + 1) * STEP
                for d, k, m in zip(doc.tolist(), item.tolist(), middle.tolist()):
                    # The stretch around one passage holds all that overlaps the next.
                    if checked.get((d, k)) != m - STEP and best.get((d, k), (0,))[0] < 1:
                        checked[d, k] = m
                        share = coverage(wanted[k], steps.docs[d], m, present, min(covered, paraphrased))
                        if share[0]:
                            best[d, k] = max(best.get((d, k), (0.0, False)), share)
            leaks = [(doc, k, *s) for (doc, k), s in best.items() if s[0] >= covered or s[0] >= paraphrased and s[1]]
            if leaks:
                doc, k, share, answered = zip(*leaks)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), pa.array([wanted[x].item_id for x in k], pa.int64()),
                                                  pa.array(share, pa.float64()), pa.array(answered)], names=["doc_id", "item_id", "coverage", "answered"])

    return (terms.mapInArrow(search, schema).groupBy("doc_id", "item_id")
            .agg(F.max("coverage").alias("coverage"), F.max("answered").alias("answered")))
