"""Text quality from attention over passages.

A document is a bag of passages of which only the whole has a label. Each passage
is encoded from counts that describe its writing, whatever its language. A gated
attention layer, learnt from the documents' labels, weighs the passages, and the
weighted sum is scored. All passages of a text take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
HIDDEN = 12
#: Labelled documents used for fitting, at most: the driver holds a few numbers for each of their passages.
FIT_DOCUMENTS = 6000
_SIGNS = "|!?#$%&*<>{}[]=_~^\\/@"
N_FEATURES = 13


def passages(text: str | None) -> np.ndarray:
    """A row of features for each run of 64 words; a text without words has one row of zeros."""
    words = (text or "").split()
    rows = []
    for at in range(0, len(words), PASSAGE_WORDS):
        run = words[at : at + PASSAGE_WORDS]
        n, joined = len(run), " ".join(run)
        signs = sum(map(joined.count, _SIGNS))
        plain = sum(map(str.isalpha, run))
        rows.append(
            (
                len(set(run)) / n, sum(map(eq, run, run[1:])) / n, sum(map(eq, run, run[2:])) / n,
                sum(map(str.isupper, run)) / n, sum(map(str.istitle, run)) / n, plain / n,
                sum(map(str.isdigit, run)) / n, min(signs / n, 4), min(joined.count("|") / n, 2),
                joined.count(".") / n, joined.count(",") / n, min(len(joined) / n, 20) / 10, np.log(n) / 5,
            )
        )
    return np.array(rows or [(0.0,) * N_FEATURES], np.float64)


@dataclass
class AttentionModel:
    """encode -> gated attention -> logistic score; fitted with Adam on whole bags."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, seed: int = 7) -> AttentionModel:
        rows = np.concatenate(bags)
        rng = np.random.default_rng(seed)
        d, h = rows.shape[1], HIDDEN
        shapes = {"encode": (d, h), "bias": (h,), "tanh": (h, h), "gate": (h, h), "attend": (h,), "score": (h,), "base": (1,)}
        start = {k: rng.normal(0, 0.3, s) if len(s) > 1 or k in ("attend", "score") else np.zeros(s) for k, s in shapes.items()}
        model = cls(rows.mean(axis=0), rows.std(axis=0) + 1e-3, start)
        first = {k: np.zeros(s) for k, s in shapes.items()}
        second = {k: np.zeros(s) for k, s in shapes.items()}
        t = 0
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(bags), 256):
                batch = order[at : at + 256]
                t += 1
                for k, g in model.gradients([bags[i] for i in batch], labels[batch]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    step = first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.999**t)) + 1e-8)
                    model.weights[k] = model.weights[k] - 0.01 * step
        return model

    def forward(self, bags: list[np.ndarray]) -> tuple:
        w, sizes = self.weights, np.array([len(b) for b in bags])
        starts = np.cumsum(sizes) - sizes
        x = np.clip((np.concatenate(bags) - self.mean) / self.scale, -8, 8)
        code = np.tanh(x @ w["encode"] + w["bias"])
        tanh, gate = np.tanh(code @ w["tanh"]), 1 / (1 + np.exp(-code @ w["gate"]))
        logit = (tanh * gate) @ w["attend"]
        high = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), sizes))
        share = high / np.repeat(np.add.reduceat(high, starts), sizes)
        bag = np.add.reduceat(share[:, None] * code, starts)
        return sizes, starts, x, code, tanh, gate, share, bag, 1 / (1 + np.exp(-(bag @ w["score"] + w["base"])))

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        return self.forward(bags)[-1]

    def gradients(self, bags: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        sizes, starts, x, code, tanh, gate, share, bag, p = self.forward(bags)
        out = (p - labels) / len(labels)
        d_bag = np.repeat(out[:, None] * w["score"], sizes, axis=0)
        d_share = (d_bag * code).sum(axis=1)
        d_logit = share * (d_share - np.repeat(np.add.reduceat(share * d_share, starts), sizes))
        d_both = d_logit[:, None] * w["attend"]
        d_tanh, d_gate = d_both * gate * (1 - tanh**2), d_both * tanh * gate * (1 - gate)
        d_code = share[:, None] * d_bag + d_tanh @ w["tanh"].T + d_gate @ w["gate"].T
        d_in = d_code * (1 - code**2)
        grads = {
            "encode": x.T @ d_in, "bias": d_in.sum(axis=0), "tanh": code.T @ d_tanh, "gate": code.T @ d_gate,
            "attend": (tanh * gate).T @ d_logit, "score": bag.T @ out, "base": out.sum(keepdims=True),
        }
        return {k: g + 1e-4 * w[k] for k, g in grads.items()}


def fit_quality(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> AttentionModel | None:
    """Fit on labelled rows (doc_id, quality) of ``docs``.

    Beyond ``fit_documents`` labels, those whose ids have the smallest hashes are
    used. Rows without a label, an id or a text don't count; repeated labels count
    once. Without a labelled text there is no model.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [passages(t).astype("<f8").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())], ["doc_id", "quality", "rows"])

    table = texts.select("doc_id", F.col("quality").cast("int").alias("quality"), "text").mapInArrow(
        described, "doc_id long, quality int, rows binary"
    )
    bags = sorted(table.collect(), key=lambda r: (r["doc_id"], r["rows"]))
    if not bags:
        return None
    return AttentionModel.fit(
        [np.frombuffer(r["rows"], "<f8").reshape(-1, N_FEATURES) for r in bags], np.array([float(r["quality"]) for r in bags])
    )


def with_quality(docs: DataFrame, model: AttentionModel | None, name: str = "score") -> DataFrame:
    """Add ``name``, from 0 to 1, higher for better texts; without a model every text has 0.5."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out: list[float] = []
        for at in range(0, len(texts), 256):
            part = [passages(t) for t in texts.slice(at, 256).to_pylist()]
            out.extend(model.scores(part) if model else [0.5] * len(part))
        return pa.array(out, pa.float64())

    return docs.withColumn(name, score("text"))
