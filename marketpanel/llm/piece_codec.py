"""SentencePiece BPE encoding and decoding with whole-batch merge rounds.

The distinct words of a batch lie end to end in one flat symbol array.  Each round looks
up the rank of every neighbouring pair, takes the best rank of each word with a segmented
minimum, merges those pairs from the left in all words at once and closes the gaps.  A word
leaves the array when none of its pairs is a piece.  The ids are those the sentencepiece
library gives for models of type BPE with byte fallback and identity normalisation.

Defined results: a NULL or empty text has no piece (only the end id, if asked for).
Repeated rows are encoded like any others.  Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.words import slices, spaced_words

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_STARTS = {SPACE, "\n"}
_NONE = np.iinfo(np.int64).max

# Words whose encoding a worker keeps; beyond it the store starts afresh.
REMEMBERED_WORDS = 300_000


class PieceCodec:
    """Encoder and decoder for one serialized model."""

    def __init__(self, model_proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        size = model.vocab_size()
        self.end_id = model.eos_id()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)])
        self._byte_id = {int(p[3:5], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        normal = {p: i for i, p in enumerate(pieces) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("pieces that span several words are not supported")
        if model.normalize(" a  ﬁ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ":
            raise ValueError("only models with identity normalisation and a space prefix are supported")
        # Characters inside pieces that are no pieces themselves also take part in merges.
        symbols = dict(normal)
        for piece in normal:
            for char in piece:
                symbols.setdefault(char, size + len(symbols))
        self._outside = max(symbols.values()) + 1  # symbol of any other character: this plus its code point
        self._of_char = np.arange(0x110000, dtype=np.int64) + self._outside
        for text, symbol in symbols.items():
            if len(text) == 1:
                self._of_char[ord(text)] = symbol
        scores = np.array([model.get_score(i) for i in range(size)])
        order = {s: r for r, s in enumerate(sorted(set(scores.tolist()), reverse=True))}
        rank = np.array([order[s] for s in scores.tolist()])
        # A piece may merge everywhere in a word at once if every piece it can grow into ranks behind it.
        alone = np.ones(size, dtype=bool)
        pairs = {}
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32) | right] = i
                    for part in (left, right):
                        if part < size and rank[i] <= rank[part]:
                            alone[part] = False
        self._keys = np.array(sorted(pairs), dtype=np.int64)
        self._made = np.array([pairs[k] for k in self._keys.tolist()], dtype=np.int64)
        self._rank, self._alone = rank, alone
        self._bytes = [b""] * size
        for piece, i in normal.items():
            self._bytes[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self._byte_id.items():
            self._bytes[i] = bytes([byte])
        self._char = {s: t for t, s in symbols.items() if s >= size}
        self._size, self._labels = size, [str(i) for i in range(size)]
        self._breaks_alone = all(p in "\r\n" for p in normal if "\n" in p)
        self._known: dict[str, tuple[str, int, bytes]] = {}

    def _pairs(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each symbol at ``at`` makes with its right neighbour, and the rank of that piece."""
        right = np.minimum(at + 1, len(symbol) - 1)
        key = (symbol[at] << 32) | symbol[right]
        found = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        fits = (self._keys[found] == key) & (word[at] == word[right]) & (right > at)
        made = self._made[found]
        return made, np.where(fits, self._rank[made], _NONE)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of all words, end to end, and how many each word has."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        symbol, word = self._of_char[codes], np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        made, rank = self._pairs(symbol, word, np.arange(len(symbol)))
        while len(symbol):
            firsts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, firsts), np.diff(np.append(firsts, len(word))))
            ended = least == _NONE
            if ended.any():
                done.append((word[ended], symbol[ended]))
            chosen = np.flatnonzero((rank == least) & ~ended)
            if not len(chosen):
                break
            # Of overlapping pairs, every second one from the left; a piece that may grow merges once.
            place = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(np.append(True, np.diff(chosen) > 1), place, 0))
            first_in_word = np.append(True, word[chosen[1:]] != word[chosen[:-1]])
            chosen = chosen[((place - run_start) % 2 == 0) & (self._alone[made[chosen]] | first_in_word)]
            symbol[chosen] = made[chosen]
            keep = ~ended
            keep[chosen + 1] = False
            moved = np.cumsum(keep) - 1
            symbol, word, made, rank = symbol[keep], word[keep], made[keep], rank[keep]
            merged, touched = moved[chosen], np.zeros(len(symbol), dtype=bool)
            touched[merged] = touched[np.maximum(merged - 1, 0)] = True
            changed = np.flatnonzero(touched)
            made[changed], rank[changed] = self._pairs(symbol, word, changed)
        words_of, symbols_of = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(words_of, kind="stable")
        return symbols_of[order], np.bincount(words_of, minlength=len(words))

    def _ids(self, symbol: int) -> list[int]:
        """The id of a piece, or the byte ids of a character that is none."""
        if symbol < self._size:
            return [symbol]
        char = self._char.get(symbol) or chr(symbol - self._outside)
        return [self._byte_id[b] for b in char.encode("utf-8", "surrogatepass")]

    def _words(self, text: str | None) -> list[str]:
        """Parts of a text that no merge crosses.  Those without a leading space or line break stand for one with a space."""
        if not text:
            return []
        text = text.replace(SPACE, " ")
        words = spaced_words(text) if self._breaks_alone and "\r" not in text else None
        return words or _WORD.findall(SPACE + text.replace(" ", SPACE))

    def _learn(self, words: Iterable[str]) -> None:
        new = [w for w in set(words) if w not in self._known]
        if not new:
            return
        symbols, counts = self.merge([w if w[0] in _STARTS else SPACE + w for w in new])
        symbols, end, labels = symbols.tolist(), 0, self._labels
        for word, count in zip(new, counts.tolist(), strict=True):
            own, end = symbols[end : end + count], end + count
            ids = own if max(own) < self._size else [i for s in own for i in self._ids(s)]
            self._known[word] = (" ".join([labels[i] for i in ids]), len(ids), self._decode_raw(ids))

    def _decode_raw(self, ids: Iterable[int]) -> bytes:
        """Bytes of the ids, the prefix space included."""
        return b"".join([self._bytes[i] for i in ids])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``: without the prefix space; control ids are silent."""
        return self._decode_raw(ids).removeprefix(b" ").decode("utf-8", "replace")

    def encode_batch(self, texts: Sequence[str | None]) -> Iterator[tuple[str, int, str]]:
        """For each text: its ids as decimals joined by a space, their number, and the decoded text."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        split = [self._words(text) for text in texts]
        self._learn(chain.from_iterable(split))
        for words in split:
            if words:
                ids, counts, raw = zip(*map(self._known.__getitem__, words), strict=True)
                yield " ".join(ids), sum(counts), b"".join(raw).removeprefix(b" ").decode("utf-8", "replace")
            else:
                yield "", 0, ""


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_and_decode(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                      add_end: bool = True) -> DataFrame:
    """``doc_id, ids, n_tokens, decoded`` for every row of ``df``.

    ``ids`` holds the decimal ids joined by single spaces, ending with the end id if
    ``add_end``; ``decoded`` is the text that the ids stand for.  The model file is read
    here and travels to the tasks as a broadcast value of its own fixed size.
    """
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(model.value)
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in slices(texts):
                rows = list(codec.encode_batch(texts[start:stop]))
                out = pd.DataFrame(rows, columns=["ids", "n_tokens", "decoded"])
                if add_end:
                    out["ids"] = [f"{ids} {codec.end_id}".lstrip() for ids in out["ids"]]
                    out["n_tokens"] += 1
                out.insert(0, "doc_id", batch["doc_id"].values[start:stop])
                yield out

    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids string, n_tokens long, decoded string"
    return rows.mapInPandas(run, schema)
