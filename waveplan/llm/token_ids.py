"""Token ids of whole texts with a public tokenizer file, fast enough for a corpus.

The tokenizer splits a text into words before it merges bytes, so a text's ids
are the ids of its words in a row. Words repeat, so each worker keeps the ids of
the words it has met and encodes only new ones.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

TOKENIZER_FILE = "byte_bpe_50k.json"

# Unicode's white space, the set that the tokenizer's own split pattern uses.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word is a run of letters up to an ASCII character, or else all up to the next white
# space: at both places the tokenizer splits too, whatever surrounds them.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f"[ \n]?[{_LETTERS}]++(?=[\\x00-\\x7f]|\\Z)|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WORD_END = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")

_SLICE_CHARS = 1 << 20
_KNOWN_WORDS = 800_000


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids. Where a text spells a
    special token, it has that token's id, as the tokenizer itself does it."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}
        self._special = {t.content: struct.pack("<I", i) for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._spelled = re.compile(f"({'|'.join(map(re.escape, sorted(self._special, key=len, reverse=True)))})")

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if any(spelling in text for spelling in self._special):
            return b"".join(self._special.get(part) or self._encode_ordinary(part) for part in self._spelled.split(text))
        return self._encode_ordinary(text)

    def _encode_ordinary(self, text: str) -> bytes:
        return b"".join(self._encode_words(_WORD.findall(part)) for part in _slices(text))

    def _encode_words(self, words: list[str]) -> bytes:
        new = list(set(words).difference(self._known))
        if new:
            if len(self._known) + len(new) > _KNOWN_WORDS:
                self._known.clear()
                new = list(set(words))
            for word, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self._known[word] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        return b"".join(map(self._known.__getitem__, words))


def _slices(text: str) -> Iterator[str]:
    """The text in parts of about a million characters, cut at word ends."""
    start = 0
    while len(text) - start > _SLICE_CHARS and (end := _WORD_END.search(text, start + _SLICE_CHARS)):
        yield text[start:end.end()]
        start = end.end()
    yield text[start:]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process."""
    return TextEncoder(path)
