"""Toxicity scores by weak supervision.

Labelled documents suggest words and word stems that toxic texts use. These are dealt into
many small lexicons, which vote on each document together with a few writing patterns. No
voter is trusted: a generative label model learns from their agreement alone how often each
fires on toxic and on clean texts, and how far voters repeat each other given the class, so
that a repeated opinion counts once. Its posterior labels train a linear classifier on the
single terms, which then scores every document.

Training uses at most ``SAMPLE_ROWS`` labelled documents, the same ones at each run. The
share of held-out documents (``crc32`` of the id, modulo 3, equal to 1) is never seen.

Defined results for odd input: null and empty texts are scored by the classifier's base
rate; without usable labels every score is 0; rows that repeat an id are scored each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import read_corpus

SAMPLE_ROWS = 20_000
TERMS = 600
VOTERS = 24
# A term must stand in so many toxic texts, whatever their total, so that the words of smaller
# languages count; and chance must give it so high a toxic rate at most this often.
MIN_DOCUMENTS = 4
CHANCE = 1e-3
REJECT = 0.7
# Word beginnings of these lengths are terms as well, marked by an asterisk. The longer ones
# gather the forms of a word that is rare by itself.
STEMS = (4, 5, 6, 7, 8)
# Two words that always stand together, with their stems, are not taken for a copied text.
SAME_DOCUMENTS = 2 * (1 + len(STEMS))

_WORD = re.compile(r"[^\W\d_]+")
PATTERNS = [
    ("shouted words", re.compile(r"(?:\b[A-Z]{3,}\b\W+){4}")),
    ("repeated exclamation marks", re.compile(r"!{3,}")),
    ("letters repeated for emphasis", re.compile(r"([a-z])\1{4,}")),
    ("masked word", re.compile(r"\b[a-zA-Z]+[*@#$]+[a-zA-Z]+\b")),
]


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def terms_of(text: str | None) -> set[str]:
    """The words of a text, their stems, and the names of the patterns it shows."""
    if not text:
        return set()
    words = set(_WORD.findall(text.lower()))
    found = set(words)
    for n in STEMS:
        found.update([w[:n] + "*" for w in words if len(w) > n])
    found.update(name for name, pattern in PATTERNS if pattern.search(text))
    return found


class Classifier(NamedTuple):
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        weights = self.weights
        if self.bias == -np.inf:
            return 0.0
        total = self.bias + sum(weights[t] for t in terms_of(text) & weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def label_model(votes: np.ndarray, suspects: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the toxic class for each row of 0/1 ``votes``.

    Expectation maximisation over each voter's firing rates in both classes, begun from
    the ``suspects``. A voter that does not fire abstains; only the silence of all is
    evidence. A voter's evidence is divided by how far it moves with the others within a
    class.
    """
    silent = ~votes.any(axis=1)
    posterior = np.where(suspects, 0.9, 0.1 * prior)
    share = np.ones(votes.shape[1])
    for step in range(rounds):
        rates = []
        for p in (posterior, 1 - posterior):
            rates.append((p @ votes + 0.5 * votes.mean(axis=0) + 1e-3) / (p.sum() + 1))
        toxic, clean = np.clip(rates, 1e-5, 1 - 1e-5)
        if step >= 5:
            rest = votes - np.outer(posterior, toxic) - np.outer(1 - posterior, clean)
            spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
            together = (rest.T @ rest) / len(rest) / np.outer(spread, spread)
            np.fill_diagonal(together, 0)
            share = 1 / (1 + np.clip(together, 0, 1).sum(axis=0))
        silence = [(p @ silent + 0.1) / (p.sum() + 1) for p in (posterior, 1 - posterior)]
        evidence = votes @ (share * np.log(toxic / clean)) + silent * np.log(silence[0] / silence[1])
        now = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -40, 40)))
        if np.abs(now - posterior).max() < 1e-6:
            break
        posterior = now
    return posterior


def linear_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        move = np.linalg.solve(curve, x.T @ (p - y) + penalty * w)
        w -= move
        if np.abs(move).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """A classifier from the labelled documents that are not held out."""
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # At most sample_rows rows of two numbers are broadcast.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    terms = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(terms_of(t)), na_action=None), "array<string>")
    by_term = (sample.select("doc_id", "toxic", F.explode_outer(terms("text")).alias("term")).groupBy("term")
               .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"),
                    F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("documents")))
    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return Classifier({}, -np.inf)
    prior = totals[0] / totals[1]
    # Terms by how much more often they stand in toxic texts than chance would have it.
    rate = F.col("toxic") / F.col("n")
    surprise = F.col("toxic") * F.log(rate / prior)
    clean = F.col("n") - F.col("toxic")
    # Chernoff's bound of the binomial tail.
    significance = surprise + F.when(clean > 0, clean * F.log((1 - rate) / (1 - prior))).otherwise(0.0)
    likely = by_term.filter((F.col("toxic") >= MIN_DOCUMENTS) & (rate > (1 + prior) / 2) & (significance >= -np.log(CHANCE))
                            & F.col("term").isNotNull())
    # Many terms of exactly the same documents come from a copied text and say nothing.
    copied = likely.groupBy("documents").count().filter(F.col("count") > SAME_DOCUMENTS)
    suggested = (likely.join(copied, "documents", "left_anti")
                 .orderBy(surprise.desc(), "term").limit(TERMS).select("term").collect())
    names = [r[0] for r in suggested] + [name for name, _ in PATTERNS]
    number = {t: i for i, t in enumerate(names)}
    fired = F.pandas_udf(lambda texts: texts.map(lambda t: [number[x] for x in terms_of(t) & number.keys()], na_action=None), "array<int>")
    rows = sample.select(fired("text")).collect()
    x = np.zeros((len(rows), len(names)), np.float32)
    for i, (found,) in enumerate(rows):
        x[i, found] = 1
    words = len(suggested)
    lexicons = [x[:, i:words:VOTERS].any(axis=1) for i in range(min(VOTERS, words))]
    votes = np.stack([*lexicons, *x[:, words:].T], axis=1).astype(np.float64)
    weights, bias = linear_fit(x, label_model(votes, x[:, :words].any(axis=1), prior))
    return Classifier(dict(zip(names, weights.tolist())), bias)


def score(text: Column, classifier: Classifier) -> Column:
    """The probability that a text is toxic."""
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([classifier.score(t) for t in batch], dtype="float64")
    scores.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(scores, "double")(text)


def drop_toxic(documents: DataFrame, labels: DataFrame, reject: float = REJECT) -> DataFrame:
    """The documents scored below ``reject``, with their columns unchanged."""
    return documents.filter(score(F.col("text"), train(documents, labels)) < reject)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it was held out of training, its score and the decision."""
    documents = read_corpus(spark, root, "documents").select("doc_id", "text")
    classifier = train(documents, read_corpus(spark, root, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), classifier).alias("score"))
            .withColumn("predicted", (F.col("score") >= REJECT).cast("int")))
