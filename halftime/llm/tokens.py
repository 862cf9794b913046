"""Token ids of whole texts, one word at a time.

For vocabularies that drop white space, no token spans two words, so a text's
ids are its words' ids in a row. Most words of a corpus repeat: each task keeps
the ids of words it has seen and only runs the tokenizer on new ones. Words of
letters, with punctuation after them, go straight to the BPE model; everything
else takes the tokenizer's full path.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words kept before the memory starts afresh (about 200 bytes each).
CACHE_WORDS = 1 << 18
_MARKS = ".,;:!?()-\"*#$%&|"


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level BPE:
    printable Latin-1 for itself, the rest in order from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Word (bytes) to its ids as little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self[word] = self._encode(word.decode("utf-8", "replace"))
        return ids

    def _encode(self, word: str) -> bytes:
        core = word.rstrip(_MARKS)
        lower = core.lower()
        # Letters in composed form, lower-cased the same way alone and in context.
        if core.isalpha() and lower.isalpha() and "Σ" not in core and unicodedata.is_normalized("NFC", core):
            marks = word[len(core) :]
            pieces = [lower.encode().decode("latin-1").translate(self.letters), *([marks] if marks else [])]
            ids = [token.id for piece in pieces for token in self.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def text_ids(self, text: str | None) -> bytes:
        # Splitting bytes at white space leaves characters whole: only ASCII separates.
        return b"".join([self[word] for word in (text or "").encode("utf-8", "replace").split()])


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One instance per worker process, kept between its tasks."""
    return WordIds(path)
