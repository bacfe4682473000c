"""Quality rules as a ledger: each rule is evaluated once, and its outcome is one bit.

``measure`` makes one pass over the texts.  ``record`` turns the measurements into a bit mask
of failed rules.  Policies are sets of rules with a version name; applying or comparing them
needs only bitwise operations on the stored mask, never the texts.

Defined results: a NULL or empty text has zero for every measurement.  Repeated rows are
recorded one by one.  An empty table gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.words import hash_runs, hash_words, slices

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

#: Rule name -> condition on the measurements under which a document fails it.
#: The order fixes the bits: append new rules, never reorder.
RULES: dict[str, str] = {
    "too_short": "n_words < 10",
    "repeats_itself": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "shouting": "10 * n_upper > 3 * n_letters",
    "many_exclamations": "10 * n_exclamations > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 25 * n_words",
}

#: Versioned policies: the rules that a document must not fail.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("too_short", "repeats_itself"),
    "v2": tuple(RULES),
}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_upper", "n_exclamations")


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of five words found at least twice in ``words``."""
    windows = hash_runs(words, WINDOW)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    begins = np.zeros(len(words) + 1, dtype=np.int64)
    found = np.zeros(len(windows), dtype=bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    np.add.at(begins, np.flatnonzero(found), 1)
    np.add.at(begins, np.flatnonzero(found) + WINDOW, -1)
    return int((np.cumsum(begins) > 0).sum())


def _measure_text(text: str | None, words: np.ndarray) -> tuple[int, ...]:
    if not text:
        return (0,) * len(_COUNTS)
    raw = text.encode("utf-8", "surrogatepass")
    spaces = sum(map(raw.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    lines = [line for line in raw.split(b"\n") if line.split(None, 1)]
    upper = len(raw) - len(raw.translate(None, _UPPER))
    lower = len(raw) - len(raw.translate(None, _LOWER))
    return (len(words), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words), upper + lower, upper, raw.count(b"!"))


_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))


def measure(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the measurements that rules refer to, for every row of ``df``.

    Words are runs of anything but space and ``\\t \\n \\v \\f \\r``.  ``n_repeat_words`` counts the
    words in five-word windows that occur twice or more in their text.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = batch["text"].tolist(), []
            for start, stop in slices(texts):
                words, firsts = hash_words(texts[start:stop])
                rows += [_measure_text(text, words[firsts[i] : firsts[i + 1]]) for i, text in enumerate(texts[start:stop])]
            out = pd.DataFrame(rows, columns=list(_COUNTS), dtype="int64")
            out.insert(0, "doc_id", batch["doc_id"].values)
            yield out

    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in _COUNTS)
    return rows.mapInPandas(run, schema)


def record(measured: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Add ``failures``: bit i is set where the i-th rule fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, condition in enumerate(rules.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measured.withColumn("failures", mask)


def policy_mask(names: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the named rules."""
    order = list(rules)
    return sum(1 << order.index(name) for name in set(names))


def passes(names: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Whether a ledger row fails none of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(names, rules)).cast("long")) == 0


def ablations(ledger: DataFrame, names: Sequence[str], rules: Mapping[str, str] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    The ledger shrinks to one row per distinct mask before any rule is looked at.
    """
    masks = ledger.select(F.col("failures").bitwiseAND(F.lit(policy_mask(names, rules)).cast("long")).alias("mask")).groupBy("mask").count()
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    each = masks.select("mask", "count", F.posexplode(F.array(*map(F.lit, rules))).alias("bit", "rule")).where(F.col("rule").isin(list(names)))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return each.groupBy("rule").agg(
        total(F.col("mask").bitwiseAND(bit) != 0).alias("n_failed"), total(F.col("mask") == bit).alias("n_only_this_rule")
    )
