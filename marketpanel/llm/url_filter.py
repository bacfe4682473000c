"""URL filter: explicit host and path rules first, then a classifier over the words in the address.

Host names glue words together (``cheappills``), so each host label is split by a unigram
Viterbi search over word frequencies before a multinomial naive Bayes model scores the
words of host and path.  Both models come from the table itself: word frequencies from the
addresses' delimited words and a caller's text column, class frequencies from addresses
that hold one of a few seed words.

Defined results: a NULL url, or one without ``://``, has an empty host and path, matches no
rule and is allowed.  An empty table gives an empty result.  Repeated rows are judged alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of publicly listed blocking categories: gambling, adult, pharmacy spam, ads and malware.
BLOCKED_SEEDS = ("adult", "ads", "bets", "casino", "malware", "phishing", "pills", "poker", "porn", "spam", "viagra", "xxx")

# At most this many distinct words, the most frequent ones, travel to the tasks as the model.
VOCABULARY = 50_000

_PART = re.compile(r"[a-z]+")


def host_of(url: Column) -> Column:
    """Host between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Path from behind the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path-prefix``) that fits a host, or its parent domain, and path."""
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


class WordModel:
    """Word segmentation from word counts, and class scores from ``word -> (allowed, blocked)`` counts."""

    def __init__(self, words: dict[str, int]):
        total = sum(words.values()) + 1
        self._cost = {w: math.log(total / n) for w, n in words.items()}
        self._unknown = 2 * math.log(total) + 2
        self._longest = max(map(len, words), default=1)
        self._ratio: dict[str, float] = {}
        self._parts: dict[str, list[str]] = {}

    def learn_classes(self, counts: dict[str, tuple[int, int]]) -> None:
        """Smoothed log ratios of the words' shares in blocked and allowed addresses."""
        allowed, blocked = (sum(c[i] for c in counts.values()) + len(counts) + 1 for i in (0, 1))
        self._ratio = {w: math.log((b + 1) / blocked) - math.log((a + 1) / allowed) for w, (a, b) in counts.items()}

    def segment(self, name: str) -> list[str]:
        """The most probable split of glued words; unknown letters cost more than any known word."""
        if name in self._parts:
            return self._parts[name]
        best, cut = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = [(best[end - 1] + self._unknown, end - 1)]
            for start in range(max(0, end - self._longest), end):
                cost = self._cost.get(name[start:end])
                if cost is not None:
                    options.append((best[start] + cost, start))
            cost, start = min(options)
            best.append(cost)
            cut.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[cut[end] : end])
            end = cut[end]
        if len(self._parts) > VOCABULARY:
            self._parts.clear()
        self._parts[name] = words[::-1]
        return self._parts[name]

    def words(self, host: str, path: str) -> list[str]:
        """Segmented words of all host labels but the last (the top-level domain), then the path's words."""
        labels = _PART.findall(host.rpartition(".")[0])
        return [w for label in labels for w in self.segment(label)] + _PART.findall(path.lower())

    def score(self, host: str, path: str) -> float:
        """Log odds that an address is to be blocked, with even prior odds; 0 if no word is known."""
        return sum(self._ratio.get(w, 0.0) for w in self.words(host, path))


def fit_word_model(pages: DataFrame, seeds: Sequence[str] = BLOCKED_SEEDS, vocabulary: int = VOCABULARY) -> WordModel:
    """Count words over all rows of ``pages`` (columns ``host``, ``path``, ``prose``) and fit the model.

    Which words exist is read from prose, paths and hyphenated host names, not from names
    that may be glued.  Addresses with a seed word are the examples of what to block.
    """
    hyphenated = F.array_join(F.regexp_extract_all("host", F.lit(r"([a-z]+(?:-[a-z]+)+)"), 1), " ")
    parts = F.split(F.lower(F.concat_ws(" ", hyphenated, "path", "prose")), "[^a-z]+")
    words = pages.select(F.explode(parts).alias("word")).where("word <> ''").groupBy("word").count()
    top = words.orderBy(F.desc("count"), "word").limit(vocabulary)
    model = WordModel(dict.fromkeys(seeds, 1) | {r["word"]: r["count"] for r in top.toLocalIterator()})
    shared, blocking = pages.sparkSession.sparkContext.broadcast(model), frozenset(seeds)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[tuple[str, bool]] = Counter()
            for host, path in zip(batch["host"], batch["path"], strict=True):
                own = shared.value.words(host, path)
                found.update(zip(own, repeat(not blocking.isdisjoint(own))))
            yield pd.DataFrame([(w, 0 if b else n, n if b else 0) for (w, b), n in found.items()], columns=["word", "allowed", "blocked"])

    classes = pages.select("host", "path").mapInPandas(count, "word string, allowed long, blocked long").groupBy("word").agg(
        F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    top = classes.orderBy(F.desc(F.col("allowed") + F.col("blocked")), "word").limit(vocabulary)
    model.learn_classes({r.word: (r.allowed, r.blocked) for r in top.toLocalIterator()})
    return model


def judge_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str], id_col: str = "page_id", url_col: str = "url",
               text: Column | None = None, threshold: float = 1.0) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    The longest fitting rule decides; without one, a score (log odds) above ``threshold`` blocks.
    """
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"),
                          (F.lit(None).cast("string") if text is None else text).alias("prose"))
    model = fit_word_model(parsed)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [shared.value.score(h, p) for h, p in zip(batch["host"], batch["path"], strict=True)]
            yield batch.assign(score=np.array(scores, dtype=float))

    rows = parsed.drop("prose")
    schema = f"page_id {rows.schema['page_id'].dataType.simpleString()}, host string, path string, score double"
    rule = matching_rule(F.col("host"), F.col("path"), [*block, *allow])
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(list(block))).otherwise(F.col("score") > threshold)
    return (
        rows.mapInPandas(run, schema).withColumn("rule", rule)
        .withColumn("verdict", F.when(blocked, "block").otherwise("allow"))
        .select("page_id", "host", "path", "rule", "verdict", "score")
    )
