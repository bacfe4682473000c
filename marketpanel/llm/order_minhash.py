"""Order MinHash fingerprints: sketches whose agreement follows edit distance.

A text's k-mers are runs of consecutive words, numbered by occurrence so that repeats stay
apart.  Their hashes fall into a fixed number of bins; each bin keeps its few smallest
k-mers, puts them back into text order and hashes them as one tuple.  Two texts agree in a
bin only if the same k-mers were smallest and stand in the same order, so moved blocks
lower the likeness, which plain MinHash would not notice.

Defined results: NULL and empty texts, and texts of white space, share one fingerprint.  A
text with fewer words than ``k`` has one k-mer, all of its words.  Equal texts have equal
fingerprints.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from marketpanel.llm.words import hash_runs, hash_words, mix, slices

BINS = 64
KMER_WORDS = 2
TUPLE = 2
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _numbered(kmers: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes of (k-mer, how often it came before in the same text)."""
    order = np.lexsort((kmers, text))
    new = np.append(True, (kmers[order][1:] != kmers[order][:-1]) | (text[order][1:] != text[order][:-1]))
    place = np.arange(len(kmers))
    occurrence = np.empty(len(kmers), dtype=np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(kmers + occurrence * _STEP)


def sketch(texts: Sequence[str | None]) -> np.ndarray:
    """One row of ``BINS`` 32-bit values for each text."""
    out = np.zeros((len(texts), BINS), dtype=np.uint32)
    for start, stop in slices(texts):
        words, firsts = hash_words(texts[start:stop])
        counts = np.diff(firsts)
        own = [hash_runs(words[a : a + n], min(KMER_WORDS, n)) if n else words[:0] for a, n in zip(firsts[:-1], counts, strict=True)]
        kmers = np.concatenate(own)
        if not len(kmers):
            continue
        text = np.repeat(np.arange(stop - start), [len(k) for k in own])
        hashes = _numbered(kmers, text)
        # Bin by bin: a k-mer's second hash decides its bin, its first one its rank there.
        cell = text * BINS + (mix(hashes) >> np.uint64(32)).astype(np.int64) % BINS
        order = np.lexsort((hashes, cell))
        cells = cell[order]
        place = np.arange(len(cells))
        rank = place - np.maximum.accumulate(np.where(np.append(True, cells[1:] != cells[:-1]), place, 0))
        chosen = np.sort(order[rank < TUPLE])  # text order again
        chosen = chosen[np.argsort(cell[chosen], kind="stable")]
        cells = cell[chosen]
        heads = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        value = hashes[chosen].copy()
        second = np.ones(len(chosen), dtype=bool)
        second[heads] = False
        value[second] = mix(value[second] + _STEP)  # the order within a tuple counts
        tuples = mix(np.add.reduceat(value, heads))
        out.reshape(-1)[start * BINS + cells[heads]] = np.maximum(tuples >> np.uint64(32), 1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of bins in which two sketches agree, of those filled in either; 1 if both are empty."""
    filled = (a != 0) | (b != 0)
    agree = ((a == b) & filled).sum(axis=1)
    return np.where(filled.any(axis=1), agree / np.maximum(filled.sum(axis=1), 1), 1.0)


def to_text(sketches: np.ndarray) -> list[str]:
    """Each sketch as hexadecimal digits, eight for each bin."""
    return [row.astype(">u4").tobytes().hex() for row in sketches]
