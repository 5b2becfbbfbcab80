"""A quality classifier that learns which passages of a text matter.

A text is cut into passages of 64 words.  Each passage is described by its byte
frequencies and how its words repeat, and encoded by a small layer.  Labels
exist only for whole documents, so the model learns gated attention over
passages along with everything else (attention-based multiple-instance
learning): a document's score comes from the attention-weighted mean of its
encoded passages.

Training uses at most ``TRAINING_DOCUMENTS`` labelled documents, chosen by a
hash of their ids, with at most ``TRAINING_PASSAGES`` passages together (about
50 MB), and runs on Spark's driver in NumPy.  Scoring covers every
passage of every text and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.llm.corpus import WORD_PATTERN, documents, text_or_empty
from staryard.sources.tables import read_table

PASSAGE_WORDS = 64
FEATURES = 256 + 4
TRAINING_DOCUMENTS = 6_000
TRAINING_PASSAGES = 100_000
THRESHOLD = 0.7
HIDDEN, GATE = 24, 12
HELD_OUT_FOLD, FOLDS = 2, 4


def passage_features(text: str) -> np.ndarray:
    """One row of features for each passage; an empty text has one row of zeros."""
    words = text.split()
    starts = range(0, len(words), PASSAGE_WORDS)
    out = np.zeros((max(1, len(starts)), FEATURES), dtype=np.float32)
    for row, start in zip(out, starts, strict=False):
        passage = words[start : start + PASSAGE_WORDS]
        data = np.frombuffer(" ".join(passage).encode("utf-8", "replace"), dtype=np.uint8)
        row[:256] = np.sqrt(np.bincount(data, minlength=256) / len(data))
        row[256] = len(set(passage)) / len(passage)
        row[257] = len(set(passage)) / PASSAGE_WORDS
        row[258] = np.log1p(len(data) / len(passage))
        row[259] = len(passage) / PASSAGE_WORDS
    return out


@dataclass
class AttentionModel:
    """Weights: encoder ``e``/``eb``, attention ``v``, gate ``u``, attention output ``a``, classifier ``w``/``b``."""

    mean: np.ndarray
    spread: np.ndarray
    p: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        sizes = np.diff(np.append(starts, len(x)))
        x = (x - self.mean) / self.spread
        h = np.tanh(x @ p["e"] + p["eb"])
        t, g = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-(h @ p["u"])))
        s = (t * g) @ p["a"]
        s = np.exp(s - np.repeat(np.maximum.reduceat(s, starts), sizes))
        weight = s / np.repeat(np.add.reduceat(s, starts), sizes)
        z = np.add.reduceat(weight[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ p["w"] + p["b"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "weight": weight, "z": z, "score": score, "sizes": sizes}

    def gradients(self, f: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, n = self.p, len(labels)
        d = (f["score"] - labels) / n
        dz = np.repeat(d[:, None] * p["w"], f["sizes"], axis=0)
        pull = (dz * f["h"]).sum(axis=1)
        average = np.repeat(np.add.reduceat(pull * f["weight"], starts), f["sizes"])
        ds = f["weight"] * (pull - average)
        dt = ds[:, None] * p["a"] * f["g"] * (1 - f["t"] ** 2)
        dg = ds[:, None] * p["a"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["weight"][:, None] * dz + dt @ p["v"].T + dg @ p["u"].T) * (1 - f["h"] ** 2)
        return {
            "w": f["z"].T @ d,
            "b": d.sum(),
            "a": (f["t"] * f["g"]).T @ ds,
            "v": f["h"].T @ dt,
            "u": f["h"].T @ dg,
            "e": f["x"].T @ dh,
            "eb": dh.sum(axis=0),
        }


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int = 1200, batch: int = 64, seed: int = 7) -> AttentionModel:
    """Fits the model to documents' passages by Adam.  With one label only, every score is that label's share."""
    random = np.random.default_rng(seed)
    shapes = {"e": (FEATURES, HIDDEN), "v": (HIDDEN, GATE), "u": (HIDDEN, GATE), "a": (GATE,), "w": (HIDDEN,)}
    p = {k: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for k, shape in shapes.items()}
    p |= {"eb": np.zeros(HIDDEN, np.float32), "b": np.zeros((), np.float32)}
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999))
    p["b"] = np.float32(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        p["w"] = np.zeros(HIDDEN, np.float32)
        return AttentionModel(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32), p)
    n = sum(map(len, bags))
    mean = sum(bag.sum(axis=0, dtype=np.float64) for bag in bags) / n
    spread = np.sqrt(sum(np.square(bag - mean).sum(axis=0) for bag in bags) / n) + 0.01
    model = AttentionModel(mean.astype(np.float32), spread.astype(np.float32), p)
    first = {k: np.zeros_like(x) for k, x in p.items()}
    second = {k: np.zeros_like(x) for k, x in p.items()}
    epochs, step = -(-steps * batch // len(bags)), 0
    for epoch in range(epochs):
        rate = 0.004 * (1 - epoch / epochs)
        order = random.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            own = [bags[i] for i in chosen]
            starts = np.cumsum([0, *map(len, own[:-1])])
            grads = model.gradients(model.forward(np.concatenate(own).astype(np.float32), starts), starts, labels[chosen])
            step += 1
            for k, g in grads.items():
                g = g + 1e-4 * p[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                move = rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                p[k] = (p[k] - move).astype(np.float32)
    return model


def held_out(id_col: str | Column = "doc_id") -> Column:
    """Whether a document belongs to the quarter that is never trained on."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def within_budget(sizes: list[int], budget: int) -> list[bool]:
    """Which items to take, in order, so that their sizes don't exceed ``budget`` together; one that doesn't fit is skipped."""
    taken = []
    for size in sizes:
        taken.append(size <= budget)
        budget -= size if taken[-1] else 0
    return taken


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Trains on the labelled documents outside the held-out quarter, at most ``most`` of them.

    Their passages are counted first, so that very long texts never reach the driver.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out())
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: passage_features(t).astype(np.float16).tobytes())

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``most`` pairs of numbers
    passages = F.floor(F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN)) / PASSAGE_WORDS) + 1
    counted = labelled.select("doc_id", passages.alias("n")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    fitting = [r["doc_id"] for r, fits in zip(counted, within_budget([r["n"] for r in counted], TRAINING_PASSAGES), strict=True) if fits]
    # From an Arrow table: a Python list would start Python workers of another kind, which stay in memory beside the rest.
    used = docs.sparkSession.createDataFrame(pa.table({"doc_id": pa.array(fitting, pa.int64())}))
    rows = (
        labelled.join(F.broadcast(used), "doc_id", "left_semi")
        .select("doc_id", "quality", features(text_or_empty("text")).alias("features"))
        .toPandas()
        .sort_values("doc_id")
    )
    bags = [np.frombuffer(f, np.float16).reshape(-1, FEATURES) for f in rows["features"]]  # half precision until used
    return train(bags, rows["quality"].to_numpy(dtype=np.float32))


def quality_score(model: AttentionModel) -> Callable[[Column], Column]:
    """A column function scoring texts without NULLs from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = []
            for at in range(0, len(texts), 256):
                bags = [passage_features(t) for t in texts.iloc[at : at + 256]]
                starts = np.cumsum([0, *map(len, bags[:-1])])
                scores.append(model.forward(np.concatenate(bags), starts)["score"])
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return score


def score_documents(docs: DataFrame, model: AttentionModel, threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    Only the text is scored.  A NULL text counts as empty, and an empty text
    gets a score too.  Repeated rows get equal scores.  Other columns are ignored.
    """
    score = quality_score(model)
    return docs.select("doc_id", held_out().alias("held_out"), score(text_or_empty("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    docs = documents(spark, tables_dir)
    return score_documents(docs, fit_quality_model(docs, read_table(spark, tables_dir, "labels")))
