"""Secret scans: an index of letter triples finds the few texts a rule can match at all.

Each rule's regular expression implies a Boolean query over three-byte sequences: literal
runs must all occur, alternatives are joined by OR.  Every slice of texts gets an inverted
index of just the triples that some query names; intersecting its postings leaves
candidates, and only those are searched with the expression itself.  A rule without any
mandatory triple is run over all texts.

Defined results: a NULL or empty text has no spans.  Matches of one kind never overlap;
those of different kinds may.  Repeated rows are scanned alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.words import slices

#: A query in conjunctive form: every inner set must share a triple with the text.
Query = frozenset[frozenset[bytes]]
_EVERYTHING: Query = frozenset()


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and how long a group of the match must be to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    @cached_property
    def query(self) -> Query:
        """Mandatory triples of the pattern, lower-cased: the index ignores case."""
        return _query(list(parser.parse(self.pattern)))

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Leftmost matches that do not overlap, less those that are too short."""
        return [m.span() for m in self.regex.finditer(text) if len(m.group(self.group)) >= self.least]


# The hexadecimal and access-key patterns name their least length, which finds the same
# spans as dropping shorter runs afterwards, without a match for every short run.
RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, any_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _triples(literal: str) -> Query:
    raw = literal.lower().encode()
    return frozenset(frozenset([raw[i : i + 3]]) for i in range(len(raw) - 2))


def _either(queries: Sequence[Query]) -> Query:
    """Any one of ``queries`` holds; each is represented by one of its clauses, which is implied."""
    if not all(queries):
        return _EVERYTHING
    return frozenset([frozenset().union(*(min(q, key=lambda c: (len(c), sorted(c))) for q in queries))])


def _query(items: list) -> Query:
    """Triples implied by a parsed expression: literal runs by AND, alternatives by OR."""
    found, literal = set(), ""
    for op, value in items:
        if op is ops.LITERAL and value < 128:
            literal += chr(value)
            continue
        found |= _triples(literal)
        literal = ""
        if op is ops.SUBPATTERN:
            found |= _query(list(value[3]))
        elif op is ops.BRANCH:
            found |= _either([_query(list(branch)) for branch in value[1]])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
            found |= _query(list(value[2]))
    return frozenset(found | _triples(literal))


class TripleIndex:
    """Postings of the triples that the rules' queries name, for one slice of texts at a time."""

    def __init__(self, rules: Sequence[SecretRule]):
        wanted = sorted({t for rule in rules for clause in rule.query for t in clause})
        self._number = {t: i for i, t in enumerate(wanted)}
        self._slot = np.full(1 << 24, -1, dtype=np.int16)
        for triple, i in self._number.items():
            self._slot[int.from_bytes(triple, "big")] = i

    def postings(self, texts: Sequence[str]) -> np.ndarray:
        """Row i tells which of ``texts`` hold the i-th triple in any case."""
        raw = [text.encode("utf-8", "surrogatepass") for text in texts]
        buffer = np.frombuffer(b"\n\n".join([*raw, b"", b""]).lower(), dtype=np.uint8).astype(np.int32)
        slot = self._slot[(buffer[:-2] << 16) | (buffer[1:-1] << 8) | buffer[2:]]
        at = np.flatnonzero(slot >= 0)
        ends = np.cumsum([len(r) + 2 for r in raw])
        table = np.zeros((len(self._number), len(texts)), dtype=bool)
        table[slot[at], np.searchsorted(ends, at, side="right")] = True
        return table

    def candidates(self, rule: SecretRule, table: np.ndarray) -> np.ndarray:
        """Texts that satisfy the rule's query; all of them if it has none."""
        hit = np.ones(table.shape[1], dtype=bool)
        for clause in rule.query:
            hit &= table[[self._number[t] for t in clause]].any(axis=0)
        return np.flatnonzero(hit)


def scan_texts(texts: Sequence[str | None], index: TripleIndex, rules: Sequence[SecretRule]) -> list[list[tuple[str, int, int]]]:
    """``(kind, start, end)`` of every secret in each text, by start, then by the rules' order."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for first, last in slices(texts):
        part = [text or "" for text in texts[first:last]]
        table = index.postings(part)
        for order, rule in enumerate(rules):
            for i in index.candidates(rule, table).tolist():
                found[first + i] += [(start, order, end) for start, end in rule.spans(part[i])]
    return [[(rules[order].kind, start, end) for start, order, end in sorted(own)] for own in found]


def find_secrets(df: DataFrame, rules: Sequence[SecretRule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive) for every row of ``df``."""
    rules = tuple(rules)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = TripleIndex(rules)
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in own] for own in scan_texts(batch["text"].tolist(), index, rules)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long>>"
    return rows.mapInPandas(run, schema)


def redact_secrets(df: DataFrame, rules: Sequence[SecretRule] = RULES, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``df`` with every secret in ``text_col`` replaced by ``mark``; overlapping ones by a single mark."""
    rules = tuple(rules)

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = TripleIndex(rules)
        for series in texts:
            plain = series.tolist()
            out = []
            for text, own in zip(plain, scan_texts(plain, index, rules), strict=True):
                if own:
                    parts, done = [], 0
                    for _, start, end in own:
                        if start >= done:
                            parts += [text[done:start], mark]
                        done = max(done, end)
                    text = "".join([*parts, text[done:]])
                out.append(text)
            yield pd.Series(out, dtype=object)

    return df.withColumn(text_col, clean(F.col(text_col)))
