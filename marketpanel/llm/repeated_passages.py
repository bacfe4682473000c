"""Remove passages that already occur earlier in the corpus, with suffix automata of reference shards.

A window of words can only occur twice if its anchor does: the smallest hash of a short run of
words inside it.  Neighbouring windows with the same anchor form a stretch, and every stretch
goes to the shard of its anchor, so equal windows meet there.  A shard is one suffix automaton
over its stretches in corpus order.  Each state knows where its words first ended, so the
matching statistics tell for each window whether it also starts earlier.

Most repeated text is a copy of whole stretches.  Only the first document with a stretch sends
its words to the shard; in every later document that stretch is covered whole.  So what is
shuffled grows with the different texts around repeated passages, not with the number of copies.
A run of words that very many documents share with different text around it would fill one
shard.  Its windows are spread by another run inside them instead.

Defined results: a NULL or empty text has no words and loses none.  A text shorter than a
window is left alone.  Rows without an id count as the last documents.  Rows with the same id and
text count as one document, not as copies of each other; rows that share only the id are
documents of their own, in the order of a hash.  Other columns are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.slot_filter import bit_table, bit_words, contains, filled_table, slot_of
from marketpanel.llm.suffix_automaton import SuffixAutomaton
from marketpanel.llm.words import hash_runs, hash_words, mix, slices
from marketpanel.session import ensure_checkpoint_dir

WINDOW_WORDS = 20
ANCHOR_WORDS = 6

# Bits of the filters for repeated anchors, first stretches and documents with spans.  Fuller filters
# let more stretches through to the automata, which decide all the same.
ANCHOR_BITS = 1 << 25
STRETCH_BITS = 1 << 25
DOCUMENT_BITS = 1 << 23

# Windows in one stretch at most, stretches in one automaton on average, and the occurrences from
# which an anchor counts as crowded.
STRETCH_WINDOWS = 64
SHARD_STRETCHES = 1_000
CROWDED = 10_000


def window_least(runs: np.ndarray) -> np.ndarray:
    """For each window the smallest of the hashes of its runs of ``ANCHOR_WORDS`` words."""
    width = WINDOW_WORDS - ANCHOR_WORDS + 1
    if len(runs) < width:
        return runs[:0]
    least, span = runs, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    return np.minimum(least[: len(runs) - width + 1], least[width - span :])


def _whole_windows(firsts: np.ndarray, windows: int) -> np.ndarray:
    """Starts of the windows that lie within one text; ``firsts`` tells where texts begin."""
    starts = np.arange(windows)
    return starts[starts + WINDOW_WORDS <= np.repeat(firsts[1:], np.diff(firsts))[:windows]]


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct anchors of each slice of texts, and how often their words occur in it."""
    for batch in batches:
        texts = batch["text"].tolist()
        for start, stop in slices(texts):
            words, firsts = hash_words(texts[start:stop])
            runs = hash_runs(words, ANCHOR_WORDS)
            least = window_least(runs)
            anchors = np.unique(least[_whole_windows(firsts, len(least))])
            found, counts = np.unique(runs, return_counts=True)
            yield pd.DataFrame({"anchor": anchors.view(np.int64), "times": counts[np.searchsorted(found, anchors)]})


class Stretches(NamedTuple):
    """Stretches of a slice of texts: the text, the first word and window count, a hash of all windows, the shard's key."""

    text: np.ndarray
    begin: np.ndarray
    windows: np.ndarray
    content: np.ndarray
    route: np.ndarray


def find_stretches(words: np.ndarray, firsts: np.ndarray, repeated: np.ndarray, crowded: np.ndarray) -> Stretches:
    """Stretches whose anchor may occur again, by the bit table ``repeated``; ``begin`` counts from the slice's first word.

    Windows with an anchor in ``crowded`` (sorted) are routed by their largest run hash.
    """
    runs = hash_runs(words, ANCHOR_WORDS)
    least = window_least(runs)
    at = _whole_windows(firsts, len(least))
    at = at[contains(repeated, least[at].view(np.int64) % ANCHOR_BITS)]
    if not len(at):
        none = np.empty(0, dtype=np.int64)
        return Stretches(none, none, none, none, none)
    anchor = least[at]
    route = anchor
    if len(crowded):
        full = crowded[np.minimum(np.searchsorted(crowded, anchor), len(crowded) - 1)] == anchor
        if full.any():
            route = np.where(full, ~window_least(~runs)[at], anchor)
    breaks = np.flatnonzero((np.diff(at) != 1) | (anchor[1:] != anchor[:-1]) | (route[1:] != route[:-1])) + 1
    heads = np.concatenate([[0], breaks])
    offset = np.arange(len(at)) - np.repeat(heads, np.diff(np.append(heads, len(at))))
    heads = np.flatnonzero(offset % STRETCH_WINDOWS == 0)
    offset %= STRETCH_WINDOWS
    content = np.add.reduceat(mix(hash_runs(words, WINDOW_WORDS)[at] + mix(offset.astype(np.uint64))), heads)
    begin = at[heads]
    return Stretches(np.searchsorted(firsts, begin, "right") - 1, begin, np.diff(np.append(heads, len(at))), content.view(np.int64), route[heads].view(np.int64))


def _document_order(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))


def repeated_spans(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, version, begin, end``: word positions covered by a window that also starts earlier in the corpus.

    ``version`` is a hash of the text, which tells rows apart that share an id.  A missing id is
    returned as the largest long.
    """
    spark = df.sparkSession
    documents = df.select(_document_order(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    anchors = documents.select("text").mapInPandas(_anchor_rows, "anchor long, times long").groupBy("anchor").agg(F.sum("times").alias("times"))
    # The most frequent anchor of each word of the table is enough to find the crowded ones, and bounds their number.
    seen = bit_words(anchors.where("times > 1").withColumn("slot", F.pmod("anchor", F.lit(ANCHOR_BITS))),
                     F.max_by("anchor", "times").alias("top"), F.max("times").alias("times")).toArrow().to_pandas()
    crowded = np.sort(seen.loc[seen["times"] > CROWDED, "top"].to_numpy(dtype=np.int64).view(np.uint64))
    known = spark.sparkContext.broadcast((filled_table(seen, ANCHOR_BITS), crowded))

    def stretches_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, Stretches]]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in slices(texts):
                words, firsts = hash_words(texts[start:stop])
                found = find_stretches(words, firsts, *known.value)
                if len(found.begin):
                    yield batch[["doc_id", "version"]].iloc[start + found.text].reset_index(drop=True), words, firsts, found

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, _, _, found in stretches_of(batches):
            yield pd.DataFrame({"content": found.content, "doc_id": rows["doc_id"]})

    first = documents.mapInPandas(contents, "content long, doc_id long").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    owners = bit_words(first.select(F.pmod(F.col("content").bitwiseXOR(F.col("doc_id")), F.lit(STRETCH_BITS)).alias("slot")), F.count("*").alias("stretches")).toArrow().to_pandas()
    shards = int(owners["stretches"].sum()) // SHARD_STRETCHES + 1
    owned = spark.sparkContext.broadcast(filled_table(owners, STRETCH_BITS))

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, firsts, found in stretches_of(batches):
            ids = rows["doc_id"].to_numpy(dtype=np.int64)
            ends = found.begin + found.windows + WINDOW_WORDS - 1
            streamed = contains(owned.value, (found.content ^ ids) % STRETCH_BITS)
            text = [words[a:b].tobytes() if sent else None for a, b, sent in zip(found.begin.tolist(), ends.tolist(), streamed.tolist(), strict=True)]
            shift = firsts[found.text]
            out = rows.assign(shard=np.where(streamed, found.route, ids) % shards, begin=found.begin - shift, end=ends - shift, words=text)
            # Neighbouring stretches that are covered whole become one span.
            joins = np.zeros(len(out), dtype=bool)
            joins[1:] = ~streamed[1:] & ~streamed[:-1] & (found.text[1:] == found.text[:-1]) & (found.begin[1:] <= ends[:-1])
            heads = np.flatnonzero(~joins)
            out = out.iloc[heads].assign(end=(ends - shift)[np.append(heads[1:], len(joins)) - 1])
            yield out[["shard", "doc_id", "version", "begin", "end", "words"]]

    return documents.mapInPandas(routed, "shard long, doc_id long, version long, begin long, end long, words binary").groupBy("shard").applyInPandas(
        _match, "doc_id long, version long, begin long, end long")


def _match(rows: pd.DataFrame) -> pd.DataFrame:
    """Stream the stretches of one shard through its automaton in corpus order; spans without words are already decided."""
    place, columns = ["doc_id", "version", "begin"], ["doc_id", "version", "begin", "end"]
    streamed = rows["words"].notna()
    automaton = SuffixAutomaton()
    found = [
        (doc_id, version, begin + start, begin + end)
        for doc_id, version, begin, words in rows.loc[streamed, [*place, "words"]].drop_duplicates(place).sort_values(place).itertuples(index=False)
        for start, end in automaton.add(np.frombuffer(words, dtype=np.int64).tolist(), WINDOW_WORDS)
    ]
    return pd.concat([rows.loc[~streamed, columns], pd.DataFrame(found, columns=columns, dtype="int64")], ignore_index=True)


def remove_spans(df: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 counts: Sequence[str] = ("n_words", "n_removed")) -> DataFrame:
    """``df`` without the words in ``spans``; columns named in ``counts`` tell the words before and those removed.

    Columns of ``df`` with these names are replaced; with ``counts=()`` none are added.

    A text that loses words is rebuilt from the rest with single spaces; others stay as they are.
    Only documents that can have spans are shuffled to meet them.  ``spans`` is read twice.
    """
    table = bit_table(spans.select(slot_of("doc_id", DOCUMENT_BITS).alias("slot")), DOCUMENT_BITS)
    shared = df.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def touched(slot: pd.Series) -> pd.Series:
        return pd.Series(contains(shared.value, slot.to_numpy(dtype=np.int64)))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def clean(text: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for own, begin, end in zip(text, begins, ends, strict=True):
            words = own.encode("utf-8", "surrogatepass").split() if own else []
            if begin is None or not len(begin) or not words:
                out.append((own, len(words), 0))
                continue
            gone = np.zeros(len(words), dtype=bool)
            for a, b in zip(begin, end, strict=True):
                gone[a:b] = True
            kept = b" ".join([words[i] for i in np.flatnonzero(~gone)]).decode("utf-8", "surrogatepass")
            out.append((kept, len(words), int(gone.sum())))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    key, version, none = "__spans_of", "__version", F.array().cast("array<bigint>")
    lists = spans.groupBy(F.col("doc_id").alias(key), F.col("version").alias(version)).agg(F.collect_list(F.struct("begin", "end")).alias("__spans"))
    marked = df.withColumn("__id", _document_order(id_col)).withColumn("__maybe", touched(slot_of("__id", DOCUMENT_BITS)))
    met = marked.where("__maybe").join(lists, (F.col("__id") == F.col(key)) & (F.xxhash64(text_col) == F.col(version)), "left").withColumns(
        {"__begin": F.coalesce("__spans.begin", none), "__end": F.coalesce("__spans.end", none)}).drop(key, version, "__spans")
    whole = marked.where("not __maybe").withColumns({"__begin": none, "__end": none})
    result = met.unionByName(whole).withColumn("__clean", clean(F.col(text_col), F.col("__begin"), F.col("__end")))
    sizes = {name: F.col(f"__clean.{size}") for name, size in zip(counts, ("n_words", "n_removed"), strict=False)}
    return result.withColumns({text_col: F.col("__clean.text"), **sizes}).drop("__id", "__maybe", "__begin", "__end", "__clean")


def remove_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             counts: Sequence[str] = ("n_words", "n_removed")) -> DataFrame:
    """``df`` without passages that occur earlier, by ascending id and position; see ``remove_spans``."""
    ensure_checkpoint_dir(df.sparkSession)
    return remove_spans(df, repeated_spans(df, id_col, text_col).checkpoint(), id_col, text_col, counts)
