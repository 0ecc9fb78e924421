"""Byte-level BPE encoding at corpus speed with the tokenizers library.

Merging is by far the largest cost of encoding, and running text repeats its
words. ``TextEncoder`` therefore encodes each distinct word once and joins the
stored ids; a worker process keeps them from task to task. This gives the
library's own ids because a byte-level tokenizer first cuts the text by a fixed
pattern and never merges across a cut. Tokenizers that work in another way are
called on whole texts.
"""

from __future__ import annotations

import functools
import json
from collections import defaultdict
from collections.abc import Iterable
from itertools import compress, count, islice

import numpy as np
from tokenizers import Tokenizer

#: Words remembered; beyond that, learning starts anew.
REMEMBER = 600_000
ID_BYTES = 4


def _as_bytes(ids) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


class TextEncoder:
    """Encodes texts to their token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        spec = json.loads(self.tokenizer.to_str())
        cut = spec.get("pre_tokenizer") or {}
        self.line_feed = self.tokenizer.token_to_id("Ċ")
        self.by_word = (
            spec.get("normalizer") is None
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space")
            and self.line_feed is not None
        )
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self._forget()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, without special tokens added."""
        if len(self.ids) > REMEMBER:
            self._forget()
        # Cutting at single spaces is safe: the pattern always gives a space to
        # the word after it. Runs of spaces and special tokens take the whole text.
        split = [
            None
            if not self.by_word or "  " in t or any(s in t for s in self.special)
            else f" {t}".split(" ")[1:]
            for t in texts
        ]
        numbers = [words and list(map(self.numbers.__getitem__, words[1:])) for words in split]
        self._learn()
        out = []
        for text, words, known in zip(texts, split, numbers, strict=True):
            if words is None:
                out.append(self._plain([text])[0])
            else:
                head = self._plain(words[:1])[0] if words[0] else b""
                out.append(head + b"".join(map(self.ids.__getitem__, known)))
        return out

    def _forget(self) -> None:
        #: A new word gets the next number when it is looked up; ``ids`` are in order of these numbers.
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids: list[bytes] = []

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [_as_bytes(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Stores the ids of all words looked up since the last time, each taken with the space before it."""
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.ids)))[::-1]
        whole = [w.split() == [w] for w in new]
        lines = list(compress(new, whole))
        found = iter(())
        if lines:
            # One text for all: a line feed before a space and a word is always a token of its own.
            ids = self._plain(["\n " + "\n ".join(lines)])[0]
            starts = np.flatnonzero(np.frombuffer(ids, "<u4") == self.line_feed) * ID_BYTES
            begin, end = (starts + ID_BYTES).tolist(), [*starts[1:].tolist(), len(ids)]
            found = map(ids.__getitem__, map(slice, begin, end))
        others = iter(self._plain([f" {w}" for w, is_whole in zip(new, whole, strict=True) if not is_whole]))
        self.ids += [next(found if is_whole else others) for is_whole in whole]


@functools.cache
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this process for a tokenizer file, with all it has learned so far."""
    return TextEncoder(tokenizer_file)


def in_groups(texts: list[str], most: int = 1_000_000) -> Iterable[tuple[int, int]]:
    """Index ranges of ``texts`` of about ``most`` characters each, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
