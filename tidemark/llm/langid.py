"""Language identification with interpolated Kneser-Ney character models.

Every language gets a character 4-gram model. All models share one table per order: sorted
64-bit hashes of the n-grams, and beside each hash one log-probability per language, so that
a text is scored for all languages with one search per character.

Counts cover every labelled row, and every n-gram that occurs has its place in the tables. They
grow with the letter combinations of the languages, not with the documents, and take about 40
bytes a combination and 8 more for each language in every task.

Rows and odd input:

* a NULL text, or one without a letter, gets the language ``und``, score 0 and is rejected;
* rows with a NULL label do not train; a table without any labelled row gives ``und`` for all;
* ties between languages go to the name that sorts first;
* repeated rows are scored alike, and other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import row_sums, text_slices

ORDER = 4
DISCOUNT = 0.75
EDGE = "\x02"  # stands before each text; no window reaches into the text before it
UNKNOWN = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_letters: np.ndarray | None = None


def _letter_codes() -> np.ndarray:
    """For each code point a 16-bit code of its lower-case letter; any other character is a space."""
    global _letters
    if _letters is None:
        table = np.full(0x110000, 32, np.uint16)
        for c in range(0x110000):
            if (s := chr(c)).isalpha():
                table[c] = ord(s.lower()[0]) & 0xFFFF
        table[ord(EDGE)] = ord(EDGE)
        _letters = table
    return _letters


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The packed 4-gram ending at each character of all texts, and the rows' offsets in them.

    Runs of other characters count as one space."""
    edge = EDGE * (ORDER - 1)
    joined = edge + edge.join([t or "" for t in texts])
    codes = _letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends = np.cumsum(np.fromiter((len(t or "") + ORDER - 1 for t in texts), np.int64, len(texts)))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    kept = np.concatenate([[0], np.cumsum(keep)])
    codes = codes[keep].astype(np.uint64)
    packed = codes[ORDER - 1:].copy()
    for k in range(1, ORDER):
        packed |= codes[ORDER - 1 - k:len(codes) - k] << np.uint64(16 * k)
    real = codes[ORDER - 1:] != ord(EDGE)
    at = np.concatenate([[0], np.cumsum(real)])
    return packed[real], at[np.maximum(kept[np.concatenate([[0], ends])] - (ORDER - 1), 0)]


def count_grams(rows: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, gram, n): occurrences of each 4-gram in all rows of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def merge(parts: list) -> list:
            keys, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            return [(keys, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64))]

        for batch in text_slices(batches, "text"):
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for name in set(langs):
                grams, _ = _grams([t for t, own in zip(texts, langs) if own == name])
                parts = held.setdefault(name, [])
                parts.append(np.unique(grams, return_counts=True))
                if len(parts) >= 16:
                    held[name] = merge(parts)
        for name, parts in held.items():
            keys, n = merge(parts)[0]
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys)), pa.array(keys.view(np.int64)), pa.array(n)],
                                             names=["lang", "gram", "n"])

    labelled = rows.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    return (labelled.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _hash(keys: np.ndarray) -> np.ndarray:
    return keys * _MIX


@dataclass
class _Table:
    """Sorted hashes with one value per language beside each."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> _Table:
        hashes = _hash(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each key, and whether the table has it."""
        hashes = _hash(keys)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


@dataclass
class LanguageModels:
    """Kneser-Ney models of all languages. ``grams[k]`` has log-probabilities of (k+1)-grams,
    ``backoff[k]`` the log-weights that their contexts leave to the next lower order."""

    languages: list[str]
    grams: list[_Table]
    backoff: list[_Table | None]
    floor: np.ndarray
    limits: np.ndarray | None = None
    typical: np.ndarray | None = None

    @classmethod
    def fit(cls, counts: list[tuple[str, np.ndarray, np.ndarray]]) -> LanguageModels:
        """From (language, distinct 4-grams, their counts), in the order of the names."""
        mask = [np.uint64((1 << 16 * k) - 1) for k in range(ORDER)]
        per_order: list[list] = [[] for _ in range(ORDER)]
        for _, grams, n in counts:
            n = n.astype(np.float64)
            for k in range(ORDER - 1, -1, -1):
                per_order[k].append((grams, n))
                # A lower order counts in how many different contexts a gram occurs.
                grams, n = np.unique(grams & mask[k], return_counts=True)
                n = n.astype(np.float64)
        tables: list[_Table] = []
        backoff: list[_Table | None] = []
        letters = len(np.unique(np.concatenate([g for g, _ in per_order[0]])))
        floor = np.full(len(counts), 1.0 / (letters + 1))
        lower_keys, lower = np.zeros(1, np.uint64), floor[None, :]
        for k in range(ORDER):
            keys = np.unique(np.concatenate([g for g, _ in per_order[k]]))
            contexts = np.unique(keys >> np.uint64(16))
            base = lower[np.searchsorted(lower_keys, keys & mask[k])] if k else np.broadcast_to(floor, (len(keys), len(counts)))
            p, weight = np.array(base, np.float64), np.ones((len(contexts), len(counts)))
            for lang, (grams, n) in enumerate(per_order[k]):
                own, where = np.unique(grams >> np.uint64(16), return_inverse=True)
                total, kinds = np.bincount(where, n), np.bincount(where)
                at = np.searchsorted(contexts, own)
                weight[at, lang] = DISCOUNT * kinds / total
                p[:, lang] *= weight[np.searchsorted(contexts, keys >> np.uint64(16)), lang]
                p[np.searchsorted(keys, grams), lang] += (n - DISCOUNT) / total[where]
            tables.append(_Table.of(keys, np.log(p)))
            backoff.append(_Table.of(contexts, np.log(weight)))
            lower_keys, lower = keys, p
        return cls([name for name, _, _ in counts], tables, backoff, np.log(floor).astype(np.float32))

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """One row per gram, one column per language."""
        at, found = self.grams[-1].find(grams)
        out = self.grams[-1].values[at]
        left = np.flatnonzero(~found)
        if len(left):
            out[left] = 0
        for k in range(ORDER - 1, -1, -1):
            if not len(left):
                break
            keys = grams[left] & np.uint64((1 << 16 * (k + 1)) - 1) if k < ORDER - 1 else grams[left]
            if k < ORDER - 1:
                at, found = self.grams[k].find(keys)
                out[left[found]] += self.grams[k].values[at[found]]
                left, keys = left[~found], keys[~found]
            at, found = self.backoff[k].find(keys >> np.uint64(16))
            out[left[found]] += self.backoff[k].values[at[found]]
        out[left] += self.floor
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log-probability of each text's characters by language, and their number."""
        grams, offsets = _grams(texts)
        n = np.diff(offsets)
        sums = np.zeros((len(texts), len(self.languages)))
        step = max(1, (1 << 21) // len(self.languages))
        for a in range(0, len(grams), step):
            b = min(a + step, len(grams))
            sums += row_sums(self.log_probabilities(grams[a:b]), np.clip(offsets - a, 0, b - a))
        return -sums / np.maximum(n, 1)[:, None], n

    def _eased(self, entropy: np.ndarray, n: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Entropy under the best language, drawn to its typical value for short texts."""
        typical = self.typical[best]
        return (n * entropy[np.arange(len(best)), best] + 50 * typical) / (n + 50)

    def calibrate(self, texts: list[str], langs: list[str]) -> None:
        """Set each language's rejection limit from labelled texts: halfway between the typical
        cross-entropy of its own texts and that of all other texts under its model, or above
        99.9 % of its own texts if that is more."""
        own = np.array([self.languages.index(x) for x in langs], np.int64)
        parts = [self.cross_entropy(texts[a:a + 200]) for a in range(0, len(texts), 200)]
        entropy, n = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        mine = entropy[np.arange(len(own)), own]
        everyone = float(np.median(mine))
        self.typical = np.array([np.median(mine[own == k]) if (own == k).any() else everyone for k in range(len(self.languages))])
        eased = self._eased(entropy, n, own)
        limits = []
        for k, typical in enumerate(self.typical):
            foreign = np.median(entropy[own != k, k]) if (own != k).any() else -float(self.floor[k])
            limits.append(max((typical + foreign) / 2, np.quantile(eased[own == k], 0.999) if (own == k).any() else 0))
        self.limits = np.array(limits)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, score, cross-entropy and acceptance of each text."""
        letter = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
        entropy, n = self.cross_entropy(texts)
        best = np.argmin(entropy, axis=1)
        lowest = entropy[np.arange(len(best)), best]
        score = np.where(letter, 1 / np.exp(lowest[:, None] - entropy).sum(axis=1), 0.0)
        accepted = letter & (self._eased(entropy, n, best) <= self.limits[best])
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letter)], score, np.where(letter, lowest, np.nan), accepted


def train(rows: DataFrame, text: str = "text", lang: str = "lang", calibration_rows: int = 1000) -> LanguageModels | None:
    """Fit the models on all labelled rows; None if there is no labelled text.

    The rejection limits are set on about ``calibration_rows`` rows of each language, or on all
    of a language that has fewer."""
    table = count_grams(rows, text, lang).toArrow()
    names = table.column("lang").to_pylist()
    if not names:
        return None
    grams = table.column("gram").to_numpy().view(np.uint64)
    n = table.column("n").to_numpy()
    langs, where = np.unique(np.array(names, object).astype(str), return_inverse=True)
    order = np.lexsort((grams, where))
    grams, n, where = grams[order], n[order], where[order]
    models = LanguageModels.fit([(str(name), grams[where == k], n[where == k]) for k, name in enumerate(langs)])
    labelled = rows.where(F.col(lang).isin(models.languages) & F.col(text).isNotNull()).select(F.col(text), F.col(lang))
    shares = {r[0]: min(1.0, calibration_rows / r[1]) for r in labelled.groupBy(lang).count().collect()}
    some = labelled.sampleBy(lang, shares, seed=7).toArrow()
    models.calibrate(some.column(0).to_pylist(), some.column(1).to_pylist())
    return models


def identify(docs: DataFrame, models: LanguageModels | None, text: str = "text", names: tuple[str, ...] = ("lang_pred", "score", "cross_entropy", "accepted"),
             keep_text: bool = True) -> DataFrame:
    """``docs`` with the predicted language, its score, the cross-entropy and ``accepted`` in
    columns called ``names``. Any columns with these names are replaced."""
    kept = [c for c in docs.columns if c not in names and (keep_text or c != text)]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name in kept]
                       + [f"`{n}` {t}" for n, t in zip(names, ("string", "double", "double", "boolean"))])
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in text_slices(batches, text):
            texts = batch.column(text).to_pylist()
            if own is None:
                found = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.full(len(texts), np.nan), np.zeros(len(texts), bool)
            else:
                found = own.predict(texts)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, found)], names=[*kept, *names])

    return docs.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
