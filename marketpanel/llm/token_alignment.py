"""Align the tokens of a byte-level and a SentencePiece BPE tokenizer by the bytes they cover.

Both tokenizers cut a text at the same byte offsets now and then.  A dictionary per tokenizer
maps the offset where each token ends to the token's index; the sorted offsets found in both
slice the two id lists into groups.  The last two tokens of a group end together: they are
linked.  White space before a word is never joined to what precedes it, so a worker aligns
each distinct word (with the white space before it) once.

Two linked tokens end alike, so one is the tail of the other.  Hence there are no more kinds of
links than bytes in both vocabularies, whatever the size of the corpus, and their counts fit
in every task.

Defined results: NULL and empty texts have no tokens, nor have texts that one of the tokenizers
does not keep byte for byte.  Repeated rows count like any others.  An empty table gives an empty
result.  Extra columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketpanel.llm.words import slices
from marketpanel.session import ensure_checkpoint_dir

SPACE = "▁"
# White space by its Unicode property.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Words and characters that a worker remembers; beyond either it starts afresh.
REMEMBERED_WORDS, REMEMBERED_CHARS = 300_000, 16 << 20


def byte_alphabet() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself if visible, else the next from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers, and what is known of the words met so far."""

    def __init__(self, tokenizer_json: str, model_proto: bytes):
        spec = json.loads(tokenizer_json)
        pre = spec["pre_tokenizer"] or {}
        if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True) or spec["normalizer"]:
            raise ValueError("only byte-level tokenizers without a normalizer or prefix space are supported")
        # One task has one core; the library would start a thread for each core of the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        alphabet = byte_alphabet()
        self._a_bytes = {i: bytes([alphabet[c] for c in token]) for token, i in self._a.get_vocab(with_added_tokens=False).items()
                         if all(c in alphabet for c in token)}
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that span several words are not supported")
        # A word with the white space before it.  Some pieces end in white space, a carriage return for
        # one: a word goes on behind such a character.
        joined = re.escape("".join(set(re.findall(f"[{_WHITE}]", "".join(p[1:] for p in pieces)))))
        goes_on = f"(?:[{joined}][{_WHITE}]*[^{_WHITE}]*)*" if joined else ""
        self._word = re.compile(f"[{_WHITE}]*[^{_WHITE}]+{goes_on}|[{_WHITE}]+")
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self._a_length = np.zeros(max(self._a_bytes) + 1, dtype=np.int64)
        self._a_length[list(self._a_bytes)] = list(map(len, self._a_bytes.values()))
        self._b_length = np.array(list(map(len, self._b_bytes)))
        # Each id as text, with the mark that follows it inside a group, after its A ids, and after its B ids.
        ids = range(max(len(self._a_length), len(pieces)))
        self._inner, self._last_a, self._last_b = (np.array([f"{i}{mark}" for i in ids], dtype=object) for mark in ",|;")
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._groups: list[str] = []
        self._chars = 0
        self._sizes = np.empty((0, 4), dtype=np.int64)  # tokens of either kind, groups, and whether bytes were lost
        self._links, self._firsts = np.empty(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def _lost(self, word: str, a: list[int], b: list[int]) -> bool:
        """Whether either tokenizer changed the word's bytes."""
        return not b"".join([self._a_bytes[i] for i in a]) == b"".join([self._b_bytes[i] for i in b]) == word.encode()

    def _align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Align ids that cover the same bytes: where each group ends in ``b``, its link, and all ids as text.

        The text parts are in the order of the groups, each id followed by its mark.
        """
        a_ends = dict(zip(np.cumsum(self._a_length[a]).tolist(), range(1, len(a) + 1)))
        b_ends = dict(zip(np.cumsum(self._b_length[b]).tolist(), range(1, len(b) + 1)))
        common = sorted(a_ends.keys() & b_ends.keys())
        to_a = np.fromiter(map(a_ends.__getitem__, common), dtype=np.int64, count=len(common))
        to_b = np.fromiter(map(b_ends.__getitem__, common), dtype=np.int64, count=len(common))
        # A group's A ids stand behind all earlier B ids, its B ids behind its own A ids.
        parts = np.empty(len(a) + len(b), dtype=object)
        a_text, b_text = self._inner[a], self._inner[b]
        a_text[to_a - 1], b_text[to_b - 1] = self._last_a[a[to_a - 1]], self._last_b[b[to_b - 1]]
        parts[np.arange(len(a)) + np.repeat(np.append(0, to_b)[:-1], np.diff(to_a, prepend=0))] = a_text
        parts[np.arange(len(b)) + np.repeat(to_a, np.diff(to_b, prepend=0))] = b_text
        return to_b, a[to_a - 1] << 32 | b[to_b - 1], parts.tolist()

    def _learn(self, words: Iterable[str]) -> None:
        if len(self._number) > REMEMBERED_WORDS or self._chars > REMEMBERED_CHARS:
            self._forget()
        new = [w for w in set(words) if w not in self._number]
        if not new:
            return
        of_a = [e.ids for e in self._a.encode_batch_fast(new, add_special_tokens=False)]
        # The library puts a space before each text but the empty one: the word's own, or one to be taken off again.
        of_b = self._b.encode([w.removeprefix(" ") for w in new], num_threads=1)
        space = [self._b.piece_to_id(SPACE)]
        of_b = [b[1:] if word[0] != " " else b or space for word, b in zip(new, of_b, strict=True)]
        lost = list(map(self._lost, new, of_a, of_b))
        if any(lost):
            of_a, of_b = ([[] if gone else ids for gone, ids in zip(lost, kind, strict=True)] for kind in (of_a, of_b))
        n_a, n_b = (np.fromiter(map(len, kind), dtype=np.int64, count=len(new)) for kind in (of_a, of_b))
        to_b, links, parts = self._align(*(np.fromiter(chain.from_iterable(kind), dtype=np.int64) for kind in (of_a, of_b)))
        n_groups = np.diff(np.searchsorted(to_b, np.cumsum(n_b), side="right"), prepend=0)
        ends = np.cumsum(n_a + n_b).tolist()
        self._number.update(zip(new, count(len(self._groups))))
        self._groups += ["".join(parts[start:end]) for start, end in zip([0, *ends], ends)]
        self._chars += sum(map(len, new))
        self._sizes = np.concatenate([self._sizes, np.stack([n_a, n_b, n_groups, np.array(lost)], axis=1)])
        self._links = np.concatenate([self._links, links])
        self._firsts = np.append(0, np.cumsum(self._sizes[:, 2]))

    def align_batch(self, texts: Sequence[str | None]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """For each text: its tokens of either kind, groups, the groups as text, and the links as 64-bit numbers."""
        split = [self._word.findall(" " + text) if text else [] for text in texts]
        self._learn(chain.from_iterable(split))
        for words in split:
            own = list(map(self._number.__getitem__, words))
            n_a, n_b, n_groups, lost = self._sizes[own].sum(axis=0).tolist() if own else (0, 0, 0, 0)
            if lost or not own:
                yield 0, 0, 0, "", b""
                continue
            lengths = self._sizes[own, 2]
            before = np.cumsum(lengths) - lengths
            at = np.repeat(self._firsts[own] - before, lengths) + np.arange(n_groups)
            yield n_a, n_b, n_groups, "".join(map(self._groups.__getitem__, own))[:-1], self._links[at].tobytes()


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model_proto: bytes) -> Aligner:
    return Aligner(tokenizer_json, model_proto)


def align(df: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links`` for every row; A is the byte-level tokenizer, B the SentencePiece model.

    A reads the text with the space in front that B puts there itself.  ``groups`` lists the ids of
    each group as ``a1,a2|b1``, joined by semicolons.  ``links`` holds one little-endian 64-bit number
    per pair of tokens that end together: the A id in the upper half, the B id in the lower.
    """
    context = df.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        files = context.broadcast((a.read(), b.read()))
    columns = ["n_a", "n_b", "n_groups", "groups", "links"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*files.value)
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in slices(texts):
                out = pd.DataFrame(list(aligner.align_batch(texts[start:stop])), columns=columns)
                out.insert(0, "doc_id", batch["doc_id"].values[start:stop])
                yield out

    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links binary")


def count_links(aligned: DataFrame) -> DataFrame:
    """``link, n``: how often each kind of link occurs in the column ``links``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kinds, numbers = np.unique(np.frombuffer(b"".join(batch["links"]), dtype=np.int64), return_counts=True)
            yield pd.DataFrame({"link": kinds, "n": numbers})

    return aligned.select("links").mapInPandas(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose A token is the most frequent partner of their B token in the
    whole corpus, ties included; ``count_sum`` adds up the corpus counts of all links.  The rows are
    stored once in the checkpoint folder.
    """
    spark = aligned.sparkSession
    ensure_checkpoint_dir(spark)
    stored = aligned.checkpoint()
    # One row per kind of link: at most as many as the vocabularies have bytes.
    counted = count_links(stored).toPandas().sort_values("link")
    best = counted["n"] == counted.groupby(counted["link"] & 0xFFFFFFFF)["n"].transform("max")
    table = spark.sparkContext.broadcast((counted["link"].to_numpy(np.int64), counted["n"].to_numpy(np.int64), best.to_numpy(np.int64)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds, numbers, best = table.value
        for batch in batches:
            rows = []
            for links in batch["links"]:
                at = np.searchsorted(kinds, np.frombuffer(links, dtype=np.int64))
                rows.append((len(at), int(best[at].sum()), int(numbers[at].sum())))
            rated = pd.DataFrame(rows, columns=["n_links", "n_best", "count_sum"], dtype="int64")
            yield pd.concat([batch.drop(columns="links"), rated], axis=1)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema if f.name != "links")
    return stored.mapInPandas(run, f"{kept}, n_links long, n_best long, count_sum long")
