"""Token ids of texts, with a cache of words that a Python worker has encoded before."""

from __future__ import annotations

import json
import os
import re
import threading
import time

import numpy as np

CACHED_WORDS = 1_500_000
# An idle worker gives its cached words back after this many seconds.
IDLE_SECONDS = 2.0
_WORDS = re.compile(r"\s*\S+|\s+").findall
_ODD_SPACE = re.compile(r"[\x1c-\x1f]")
_loaded: dict[str, TextEncoder] = {}


class TextEncoder:
    """Encodes texts with a tokenizers file, adding no special tokens.

    Byte-pair tokenizers that split before white space give a word, taken with the white space
    before it, the same ids in every text. Such words are encoded once and then looked up; with
    any other tokenizer each text is encoded whole.

    A special token's string in a text becomes that token's id, as the tokenizers library does by
    default; with ``special_as_text`` it is ordinary text."""

    def __init__(self, path: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        with open(path, encoding="utf-8") as f:
            stated = json.load(f)
        splits = json.dumps(stated.get("pre_tokenizer"))
        # Texts that hold these strings are encoded whole: the tokens may span words.
        added = [re.escape(t["content"]) for t in stated.get("added_tokens", []) if not (special_as_text and t["special"])]
        self.holds_token = re.compile("|".join(added)).search if added else lambda text: None
        # Patterns that name line ends may take them together with what stands before.
        self.by_word = '"ByteLevel"' in splits and "\\\\n" not in splits and "\\\\r" not in splits
        # Some tokenizers drop white space; their words need none before them.
        bare, spaced = self._direct(["a", " a \n"])
        self.split = str.split if bare == spaced else _WORDS
        self.words: dict[str, bytes] = {}
        self.busy = threading.Lock()
        self.used = 0.0

    @classmethod
    def shared(cls, path: str) -> TextEncoder:
        """One encoder for each file and Python worker. Tasks that follow each other share its
        words; once no task has used them for a while they are released, since Spark keeps
        workers for later stages."""
        if path not in _loaded:
            _loaded[path] = cls(path)
            threading.Thread(target=_loaded[path]._release_when_idle, daemon=True).start()
        return _loaded[path]

    def _release_when_idle(self) -> None:
        while True:
            time.sleep(IDLE_SECONDS / 2)
            with self.busy:
                if self.words and time.monotonic() - self.used > IDLE_SECONDS:
                    self.words = {}

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; NULL counts as empty."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            return self._direct(texts)
        with self.busy:
            found = self._by_word(texts)
            self.used = time.monotonic()
        return found

    def _by_word(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        # Python takes four control characters for white space that tokenizers do not.
        parts = [[] if _ODD_SPACE.search(t) or self.holds_token(t) else self.split(t) for t in texts]
        new = set()
        for words in parts:
            new.update(words)
        new = list(new.difference(self.words))
        for a in range(0, len(new), 10_000):
            self.words.update(zip(new[a:a + 10_000], self._direct(new[a:a + 10_000])))
        ids = self.words.__getitem__
        return [b"".join(map(ids, words)) if words or not t else self._direct([t])[0] for t, words in zip(texts, parts)]
