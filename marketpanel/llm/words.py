"""Word splitting and 64-bit word hashes for whole batches of texts at once.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  Each word's
hash is a polynomial over its bytes, taken from prefix sums of the whole batch, so no
Python loop runs over words.  The hashes depend on the bytes alone: every task on
every machine gets the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

# Texts are hashed in slices of about this many bytes, which bounds the scratch arrays.
SLICE_BYTES = 1 << 20


def is_space(buffer: np.ndarray) -> np.ndarray:
    """Which bytes part words."""
    return _SPACE[buffer]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class _Powers:
    """Powers of the base and of its inverse, grown when a longer slice comes."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def slices(texts: Sequence[str | None], size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts holding about ``size`` characters each (one text at least)."""
    start = total = 0
    for i, text in enumerate(texts):
        length = len(text) if text else 0
        if i > start and total + length > size:
            yield start, i
            start, total = i, 0
        total += length
    if start < len(texts):
        yield start, len(texts)


def hash_words(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin.

    The second array has one entry more than there are texts.  NULL texts have no
    words.  ``lower`` maps A-Z to a-z first and leaves all other letters alone.
    """
    raw = [text.encode("utf-8", "surrogatepass") if text else b"" for text in texts]
    data = b"\n".join(raw) + b"\n"
    if lower:
        data = data.translate(_LOWER)
    buffer = np.frombuffer(data, dtype=np.uint8)
    space = _SPACE[buffer]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    begins, ends = edges[0::2], edges[1::2]
    up, down = _Powers.upto(len(buffer))
    sums = np.empty(len(buffer) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE[buffer] * up[: len(buffer)], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * down[begins])
    lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw)) + 1
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    return hashes, np.searchsorted(begins, firsts)


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive entries of ``hashes``; empty if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total = total * _BASE + hashes[i : i + count]
    return mix(total)


def spaced_words(text: str) -> list[str] | None:
    """The words of a text whose gaps are single spaces or single line breaks; None for other texts.

    A word after a line break keeps it in front.  Every other word but the first stands
    for itself with a leading space.  Tokenizers never merge across these borders, so a
    word's tokens can be looked up without its neighbours.
    """
    words = text.replace("\n", " \n").split(" ")
    return None if "" in words or "\n" in words else words
