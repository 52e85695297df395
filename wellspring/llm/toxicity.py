"""Toxicity scores of whole documents from a factorization machine over hashed terms."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.session import checkpointed

SEPARATORS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
PIECE = 5  # bytes of a term
TRAINING_DOCUMENTS = 8_000  # labelled documents fitted at most, half of them toxic where there are as many


def hashed_terms(word: bytes) -> list[int]:
    """32-bit hashes of a word's terms: the word, and its overlapping pieces with a space at either end.

    Pieces recognise a stem in all its inflections and compounds.
    """
    padded = b" " + word + b" "
    pieces = {padded[i : i + PIECE] for i in range(len(padded) - PIECE + 1)}
    return [xxhash.xxh32_intdigest(term) for term in {padded, *pieces}]


def _words(text: bytes | None) -> set[bytes]:
    return set((text or b"").lower().translate(SEPARATORS).split())


def _document_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        terms = [np.array(list({h for word in _words(text) for h in hashed_terms(word)}), np.int64) for text in batch["text"]]
        yield pd.DataFrame({"toxic": batch["toxic"], "terms": terms})


def informative_terms(documents: DataFrame, least: int = 5) -> DataFrame:
    """The terms in at least ``least`` documents whose share of documents differs between the classes.

    It must differ more than that of the luckiest of as many random terms would.
    """
    size = {r["toxic"]: r["count"] for r in documents.groupBy("toxic").count().collect()}  # two classes
    n_toxic, n_clean = max(1, size.get(1, 0)), max(1, size.get(0, 0))
    counts = documents.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("seen"), F.sum("toxic").alias("in_toxic"))
    counts = checkpointed(counts)
    luckiest = math.sqrt(2 * math.log(max(2, counts.count())))
    share = F.least(F.col("seen") / (n_toxic + n_clean), F.lit(1 - 1e-9))
    error = F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    difference = F.abs(F.col("in_toxic") / n_toxic - (F.col("seen") - F.col("in_toxic")) / n_clean)
    return counts.where((F.col("seen") >= least) & (difference >= error * luckiest)).select("term")


@dataclass(frozen=True)
class FactorizationMachine:
    """log-odds = bias + sum of the terms' weights + sum over pairs of terms of the product of their factors."""

    terms: np.ndarray  # sorted hashes of the terms that have weights
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, at: np.ndarray) -> float:
        """Score of the set of terms at the given places."""
        v = self.factors[at]
        total = v.sum(axis=0)
        return float(self.bias + self.weights[at].sum() + 0.5 * (total @ total - np.einsum("ij,ij->", v, v)))


def fit(documents: list[np.ndarray], labels: np.ndarray, rank: int = 8, epochs: int = 30, rate: float = 0.05, decay: float = 1e-4, seed: int = 3) -> FactorizationMachine:
    """Fit on sets of hashed terms by mini-batches of AdaGrad steps.

    Both classes count alike, so a score of one half separates them however rare toxic documents are. With documents
    of one class only, nothing is learned and all scores are one half.
    """
    if len(np.unique(labels)) < 2:
        return FactorizationMachine(np.empty(0, np.uint32), 0.0, np.empty(0), np.empty((0, rank)))
    lengths = np.fromiter(map(len, documents), np.int64, len(documents))
    flat = np.concatenate([*documents, np.empty(0, np.uint32)])
    found, place = np.unique(flat, return_inverse=True)
    toxic = labels == 1
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    starts = np.concatenate([[0], np.cumsum(lengths)])
    n = len(found)
    rng = np.random.default_rng(seed)
    w, v, bias = np.zeros(n), rng.normal(0, 0.01, (n, rank)), 0.0
    gw, gv, gb = np.full(n, 1e-8), np.full((n, rank), 1e-8), 1e-8
    importance = np.where(toxic, 0.5 / n_toxic, 0.5 / n_clean) * len(labels)
    for _ in range(epochs):
        order = rng.permutation(len(documents))
        for begin in range(0, len(order), 256):
            chosen = order[begin : begin + 256]
            sizes = starts[chosen + 1] - starts[chosen]
            doc = np.repeat(np.arange(len(chosen)), sizes)
            t = place[np.repeat(starts[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            factors = v[t]
            total = np.stack([np.bincount(doc, factors[:, k], len(chosen)) for k in range(rank)], axis=1)
            pairs = 0.5 * ((total**2).sum(1) - np.bincount(doc, (factors**2).sum(1), len(chosen)))
            odds = bias + np.bincount(doc, w[t], len(chosen)) + pairs
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic[chosen]) * importance[chosen] / len(chosen)
            used, to = np.unique(t, return_inverse=True)
            dw = np.bincount(to, error[doc], len(used)) + decay * w[used]
            push = error[doc][:, None] * (total[doc] - factors)
            dv = np.stack([np.bincount(to, push[:, k], len(used)) for k in range(rank)], axis=1) + decay * v[used]
            gw[used] += dw**2
            gv[used] += dv**2
            gb += error.sum() ** 2
            w[used] -= rate * dw / np.sqrt(gw[used])
            v[used] -= rate * dv / np.sqrt(gv[used])
            bias -= rate * error.sum() / gb**0.5
    return FactorizationMachine(found, bias, w, v)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never learned: a fifth, by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Fit on at most ``documents`` labelled documents outside the held-out fifth.

    The sample is fixed: of each class, the documents with the smallest hashed ids. Labels other than
    0 and 1 and labels without a document are ignored. Without labels of both classes all scores are one half.
    Only the informative terms of each document reach the driver, however long the texts are.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").where(~held_out("labelled"))
    known = known.distinct().withColumn("turn", F.xxhash64("labelled", F.lit(5)))
    sample = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy("turn", "labelled").limit(documents // 2)
        sample = part if sample is None else sample.union(part)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
    # Its terms are counted, then chosen: the texts are read and hashed once.
    terms = checkpointed(rows.select("toxic", "text").mapInPandas(_document_terms, "toxic int, terms array<long>"))
    chosen = np.array([row["term"] for row in informative_terms(terms).collect()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(chosen)

    def only_chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [np.intersect1d(found, shared.value).astype(np.uint32).tobytes() for found in batch["terms"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": kept})

    found = terms.mapInPandas(only_chosen, "toxic int, terms binary").collect()
    # In a fixed order, so that the same documents give the same model however they are spread over tasks.
    found.sort(key=lambda row: (row["toxic"], bytes(row["terms"])))
    return fit([np.frombuffer(row["terms"], np.uint32) for row in found], np.array([row["toxic"] for row in found], np.int64))


class _Places(dict):
    """Places in the model of each word's terms; most words have none. The memory it holds is bounded."""

    LIMIT = 250_000

    def __init__(self, terms: np.ndarray):
        self.known = {int(t): i for i, t in enumerate(terms)}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = tuple(self.known[h] for h in hashed_terms(word) if h in self.known)
        return value


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with ``toxicity``, the probability in 0..1 that each whole text is toxic.

    Null and empty texts get the score of a text without known terms. An existing column
    ``toxicity`` is replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        places = _Places(fitted.terms)
        for batch in texts:
            found = ({at for word in _words(text) for at in places[word]} for text in batch)
            odds = np.fromiter((fitted.log_odds(np.array(sorted(at), np.int64)) for at in found), np.float64, len(batch))
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -700, 700))))

    return docs.withColumn("toxicity", score(F.col("text").cast("binary")))
