"""Document quality from its passages: multiple-instance learning with gated attention.

Labels describe whole documents, while junk often fills only parts of them.  Every passage
(64 words) is encoded from its byte and byte-pair frequencies; a gated attention layer
learns from the document labels which passages matter, and the weighted passage
representation gives the score.  The model is small and is fitted on a bounded sample of
labelled documents; scoring runs over every passage of every text.

Defined results: a NULL or empty text is scored as one passage without content.  Without
labels of both classes every document gets the share of good labels (0.5 without labels).
Repeated rows get equal scores.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.words import SLICE_BYTES, is_space, slices

PASSAGE_WORDS = 64
FEATURES = 512
HIDDEN = 24
ATTENTION = 12
EPOCHS = 40

# The fitting sample: labelled documents at most, and bytes of text that one of them may have.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_TEXT_BYTES = 1 << 18

# Bytes that are counted at a time.
COUNTED_BYTES = 1 << 16

# Which of 256 hashed features each pair of bytes counts for.
_FIRST, _SECOND = np.divmod(np.arange(1 << 16), 256)
_PAIR = ((_FIRST * 37 + _SECOND) * 0x9E3779B1 >> 12 & 255).astype(np.uint8)


def _counts(number: np.ndarray, value: np.ndarray, count: int) -> np.ndarray:
    """How often each passage has each of 256 values, counted in sections, as that takes many times their size."""
    found = np.zeros(count * 256, dtype=np.float32)
    for at in range(0, len(value), COUNTED_BYTES):
        own = number[at : at + COUNTED_BYTES]
        first, last = int(own[0]), int(own[-1]) + 1
        place = (own - first).astype(np.int64) * 256 + value[at : at + COUNTED_BYTES]
        found[first * 256 : last * 256] += np.bincount(place, minlength=(last - first) * 256)
    return found.reshape(count, 256)


def passage_features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Byte and hashed byte-pair frequencies of all passages, and the text each belongs to."""
    raw = [(text or "").encode("utf-8", "surrogatepass") + b"\n" for text in texts]
    buffer = np.frombuffer(b"".join(raw), dtype=np.uint8)
    lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
    space = is_space(buffer)
    ends = np.cumsum(lengths)
    word = np.cumsum(np.append(False, space[1:] & ~space[:-1]), dtype=np.int32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    inside = word - word[ends - lengths][owner]
    # The white space that ends a text's last word belongs to that word's passage.
    passage = np.maximum(inside - space, 0) // PASSAGE_WORDS
    new = np.append(True, (passage[1:] != passage[:-1]) | (owner[1:] != owner[:-1]))
    number = np.cumsum(new, dtype=np.int32) - 1
    count = int(number[-1]) + 1
    both = np.hstack([_counts(number, buffer, count), _counts(number[:-1], _PAIR[buffer[:-1].astype(np.uint16) << 8 | buffer[1:]], count)])
    total = np.bincount(number, minlength=count)[:, None]
    return np.sqrt(both / np.maximum(total, 1)), owner[new]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and classifier; ``owner`` arrays group passages by document."""

    def __init__(self, base_rate: float, seed: int = 1):
        draw = np.random.default_rng(seed).normal
        self.base_rate = base_rate
        self.mean = self.scale = np.zeros(FEATURES, dtype=np.float32)
        self.p = {
            "encode": draw(0, FEATURES**-0.5, (FEATURES, HIDDEN)), "shift": np.zeros(HIDDEN),
            "value": draw(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)), "gate": draw(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)),
            "weight": draw(0, ATTENTION**-0.5, ATTENTION), "out": draw(0, HIDDEN**-0.5, HIDDEN), "bias": np.zeros(1),
        }
        self.fitted = False

    def _encode(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.p["encode"] + self.p["shift"])

    def _pool(self, h: np.ndarray, owner: np.ndarray, documents: int) -> dict[str, np.ndarray]:
        p = self.p
        value, gate = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
        energy = np.exp(np.clip((value * gate) @ p["weight"], -30, 30))
        weight = energy / np.bincount(owner, energy, documents)[owner]
        pooled = np.zeros((documents, HIDDEN))
        np.add.at(pooled, owner, weight[:, None] * h)
        return {"h": h, "value": value, "gate": gate, "weight": weight, "pooled": pooled, "score": _sigmoid(pooled @ p["out"] + p["bias"])}

    def _gradients(self, x: np.ndarray, owner: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self._pool(self._encode(x), owner, len(label))
        error = (f["score"] - label) / len(label)
        to_pooled = np.outer(error, p["out"])[owner]
        reward = (to_pooled * f["h"]).sum(axis=1)
        mean = np.bincount(owner, f["weight"] * reward, len(label))[owner]
        to_energy = f["weight"] * (reward - mean)
        to_both = np.outer(to_energy, p["weight"])
        to_value = to_both * f["gate"] * (1 - f["value"] ** 2)
        to_gate = to_both * f["value"] * f["gate"] * (1 - f["gate"])
        to_h = f["weight"][:, None] * to_pooled + to_value @ p["value"].T + to_gate @ p["gate"].T
        before = to_h * (1 - f["h"] ** 2)
        return {
            "encode": x.T @ before, "shift": before.sum(axis=0), "value": f["h"].T @ to_value, "gate": f["h"].T @ to_gate,
            "weight": (f["value"] * f["gate"]).T @ to_energy, "out": f["pooled"].T @ error, "bias": error.sum(keepdims=True),
        }

    def fit(self, x: np.ndarray, owner: np.ndarray, label: np.ndarray, epochs: int = EPOCHS, batch: int = 64) -> AttentionModel:
        """Adam over batches of whole documents; ``owner`` must rise from 0, and ``x`` is standardized in place."""
        self.mean, self.scale = x.mean(axis=0), 1 / (x.std(axis=0) + 0.02)
        x -= self.mean  # in place: the features are most of the memory that fitting takes
        x *= self.scale
        first = np.searchsorted(owner, np.arange(len(label) + 1))
        rng, step = np.random.default_rng(2), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for epoch in range(epochs):
            order = rng.permutation(len(label))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                step += 1
                rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in chosen])
                own = np.repeat(np.arange(len(chosen)), first[chosen + 1] - first[chosen])
                for k, g in self._gradients(x[rows], own, label[chosen]).items():
                    g = g + 1e-4 * self.p[k]
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    rate = 0.004 * (1 - epoch / epochs)
                    self.p[k] = self.p[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.fitted = True
        return self

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of a good label for each text."""
        if not self.fitted:
            return np.full(len(texts), self.base_rate)
        out = [np.empty(0)]
        for start, stop in slices(texts):
            # Encoding in sections bounds the feature matrix, however long a text is.
            sections, owners = [], []
            for i, text in enumerate(texts[start:stop]):
                text = text or ""
                sections += [text[at : at + SLICE_BYTES] for at in range(0, max(len(text), 1), SLICE_BYTES)]
                owners += [i] * (len(sections) - len(owners))
            parts = []
            for first, last in slices(sections):
                x, owner = passage_features(sections[first:last])
                parts.append((self._encode((x - self.mean) * self.scale), np.array(owners[first:last])[owner]))
            h, owner = (np.concatenate(x) for x in zip(*parts, strict=True))
            out.append(self._pool(h, owner, stop - start)["score"])
        return np.concatenate(out)


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample: int = SAMPLE_DOCUMENTS) -> AttentionModel:
    """Fit on up to ``sample`` labelled documents, drawn by the hash of their ids."""
    key = F.xxhash64(F.col(id_col).cast("string"))
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).orderBy(key, id_col)
        .select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label")).limit(sample).dropDuplicates(["doc_id"])
    )
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = (
        texts.join(F.broadcast(chosen), "doc_id").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_TEXT_BYTES)
        .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id", "text").limit(sample).toPandas()
    )
    label = rows["label"].to_numpy(dtype=float)
    model = AttentionModel(float(label.mean()) if len(label) else 0.5)
    if len(set(label.tolist())) < 2:
        return model
    found, owners = [], []
    for start, stop in slices(rows["text"].tolist()):
        x, owner = passage_features(rows["text"].tolist()[start:stop])
        found.append(x)
        owners.append(owner + start)
    return model.fit(np.concatenate(found), np.concatenate(owners), label)


def score_quality(documents: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row of ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": shared.value.score(batch["text"].tolist())})

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(documents: DataFrame, model: AttentionModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` whose score reaches ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(text.tolist()))

    return documents.where(score(F.col(text_col)) >= threshold)
