"""Byte-level BPE: ids of whole texts, and counts from distinct words alone.

A pre-token never begins inside the white space behind another one, so a text falls into words,
each with the white space before it, whose pieces can be counted on their own.  A worker counts each
distinct word's pieces once, all new words of a batch in one go, and looks them up after that.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken

# White space by its Unicode property.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_WHITE_START = re.compile(f"[{WHITE}]")
# How byte-level tokenizers split text before they merge: contractions, letters, digits, other marks, white space.
PRE_TOKEN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Words and characters that a worker remembers; beyond either it starts afresh.
REMEMBERED_WORDS, REMEMBERED_CHARS = 300_000, 16 << 20


def byte_alphabet() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself if visible, else the next from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes and counts as the ``tokenizers`` library does with a byte-level JSON file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        pre, vocab = spec["pre_tokenizer"] or {}, spec["model"]["vocab"]
        if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True) or spec["normalizer"]:
            raise ValueError("only byte-level tokenizers without a normalizer or prefix space are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings are not supported")
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        made = [vocab[a + b] for a, b in pairs]
        if made != sorted(made):
            raise ValueError("only vocabularies numbered in the order of their merges are supported")
        alphabet, special = byte_alphabet(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes([alphabet[c] for c in token]): i for token, i in vocab.items() if token not in special}
        self._encoding = tiktoken.Encoding("words", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)
        self._length = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, i in chain(ranks.items(), ((t.encode(), i) for t, i in special.items())):
            self._length[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self._pieces: dict[str, int] = {}
        self._chars = 0

    def _encode(self, text: str | None) -> np.ndarray:
        return self._encoding.encode_to_numpy(text or "", allowed_special="all")

    def _split(self, text: str | None) -> list[str]:
        """The words of a text, the first one behind a line break if no white space precedes it.

        That break is one token, to be taken off again.
        """
        words = _WORD.findall(text) if text else []
        if words and not _WHITE_START.match(text):
            words[0] = "\n" + words[0]
        return words

    def _learn(self, words: Iterable[str]) -> None:
        """Encode the words not met before as one text, and count its ids up to where each word's bytes end."""
        if len(self._pieces) > REMEMBERED_WORDS or self._chars > REMEMBERED_CHARS:
            self._forget()
        new = [w for w in set(words) if w not in self._pieces]
        # White space alone would run into the next word, so it is encoded by itself.
        blank = [w for w in new if w.isspace()]
        self._pieces.update((w, len(self._encode(w))) for w in blank)
        new = [w for w in new if not w.isspace()]
        sizes = np.fromiter((len(w.encode()) for w in new), dtype=np.int64, count=len(new))
        ends = np.searchsorted(np.cumsum(self._length[self._encode("".join(new))]), np.cumsum(sizes)) + 1
        self._pieces.update(zip(new, np.diff(ends, prepend=0).tolist(), strict=True))
        self._chars += sum(map(len, new))

    def count_batch(self, texts: Sequence[str | None]) -> list[int]:
        """Number of ids of each text: the sum of word frequency times the word's pieces."""
        frequencies = [Counter(self._split(text)) for text in texts]
        self._learn(chain.from_iterable(frequencies))
        pieces = self._pieces
        totals = [sum(pieces[word] * n for word, n in own.items()) for own in frequencies]
        return [n - bool(text and not _WHITE_START.match(text)) for n, text in zip(totals, texts, strict=True)]

    def encode_batch(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [self._encode(text).astype("<u4").tobytes() for text in texts]


@lru_cache(maxsize=1)
def load_encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file's content."""
    return WordEncoder(tokenizer_json)
