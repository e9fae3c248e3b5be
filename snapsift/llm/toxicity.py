"""Toxicity by multiple-instance learning: document labels train a model of sentences.

A document is toxic if any of its sentences is.  Each sentence gets a logistic score from
its words, and noisy-or combines them: a document is clean only if all its sentences are.
The gradient of the document's label runs through that combination, so the blame settles
on the words of the sentences that explain it, and the model can point at them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import unit_hash

#: Documents of each label that a model is fitted on, at most about so many.
SAMPLE = 6_000
#: Words that the model weighs, at most.
VOCABULARY = 5000
#: Score of a sentence without telling words, on the logit scale; thousands of them stay clean together.
QUIET = -11.0
#: Share of labels that may be wrong.
NOISE = 0.02
#: A word needs so many toxic documents of the sample to be weighed.
FEWEST = 4

_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class SentenceModel:
    weights: dict[str, float]

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and chance of being toxic of each sentence with telling words."""
        found = []
        for m in _SENTENCE.finditer(text or ""):
            known = [self.weights[w] for w in set(_WORD.findall(m[0].lower())) if w in self.weights]
            if known:
                found.append((m.start(), m.end(), float(_sigmoid(QUIET + sum(known)))))
        return found

    def score(self, text: str | None) -> float:
        """The chance that any sentence is toxic."""
        return any_of(self.sentences(text))


def any_of(sentences: list[tuple[int, int, float]]) -> float:
    """Noisy-or: the chance that at least one of the sentences is toxic."""
    return 1.0 - float(np.prod([1.0 - p for _, _, p in sentences]))


def _sigmoid(z: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_sentences(texts: list[str], toxic: np.ndarray, clean_weight: float = 1.0, rounds: int = 300) -> SentenceModel:
    """Fit word weights to document labels (0 or 1) by gradient descent through noisy-or.

    Each clean document stands for ``clean_weight`` of them.
    """
    held = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic.tolist()):
        held[label].update(set(_WORD.findall(text.lower())))
    n_toxic, n_clean = int(toxic.sum()), int((1 - toxic).sum())
    lift = {w: (k / n_toxic) / ((held[0][w] + 1) / (n_clean + 1)) for w, k in held[1].items() if k >= FEWEST}
    chosen = sorted((w for w in lift if lift[w] > 3), key=lambda w: (-lift[w] * held[1][w], w))[:VOCABULARY]
    if not chosen:
        return SentenceModel({})
    column = {w: i for i, w in enumerate(chosen)}
    cells = [
        (d, s, column[w])
        for d, text in enumerate(texts)
        for s, sentence in enumerate(_SENTENCE.findall(text))
        for w in sorted(set(_WORD.findall(sentence.lower())))
        if w in column
    ]
    doc, sentence, word = np.array(cells).T
    _, first, sent = np.unique(doc * (sentence.max() + 1) + sentence, return_index=True, return_inverse=True)
    doc_of = doc[first]
    w, step, seen = np.zeros(len(chosen)), np.zeros(len(chosen)), np.zeros(len(chosen))
    for t in range(1, rounds + 1):
        p = _sigmoid(QUIET + np.bincount(sent, w[word]))
        clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-9)), len(texts)))
        said = NOISE + (1 - 2 * NOISE) * (1 - clean)
        blame = (1 - 2 * NOISE) * clean * (clean_weight * (1 - toxic) / (1 - said) - toxic / said)
        # At the start all sentences are quiet and pass on hardly any gradient, so a floor keeps them listening.
        slope = np.bincount(word, (blame[doc_of] * np.maximum(p, 0.01))[sent], len(w)) + 0.01 * w
        step, seen = 0.9 * step + 0.1 * slope, 0.99 * seen + 0.01 * slope**2
        w -= 0.3 * (step / (1 - 0.9**t)) / (np.sqrt(seen / (1 - 0.99**t)) + 1e-8)
    return SentenceModel({x: round(float(v), 4) for x, v in zip(chosen, w) if v > 0.1})


def train_toxicity(labelled: DataFrame, sample: int = SAMPLE) -> SentenceModel:
    """Fit on ``labelled`` (doc_id, text, toxic), or on about ``sample`` rows of each label, fixed by id and text.

    Rare toxic texts are thus all learned from, and each clean one of the sample counts for
    those left out.  Rows with a null text or label teach nothing, and repeated rows count once.
    Without toxic or without clean rows the model finds every text clean.
    """
    rows = labelled.where("text is not null and toxic is not null").select("doc_id", "text", (F.col("toxic") > 0).alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return SentenceModel({})
    share = F.when(F.col("toxic"), sample / counts[True]).otherwise(sample / counts[False])
    taken = rows.where(unit_hash(F.col("doc_id"), F.col("text")) < share).distinct().toPandas().sort_values(["doc_id", "text"])
    clean_weight = max(1.0, counts[False] / sample) / max(1.0, counts[True] / sample)
    return fit_sentences(taken["text"].tolist(), taken["toxic"].to_numpy().astype(int), clean_weight)


def toxicity(text: Column, model: SentenceModel, least: float = 0.5) -> Column:
    """``score``, the chance that a text is toxic, and ``sentences`` (start, end, score) that make it so.

    Those are the sentences that score at least ``least``; ``end`` is exclusive.  Null and empty
    texts score 0.
    """

    @F.pandas_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [model.sentences(t) for t in texts]
        return pd.DataFrame({"score": [any_of(f) for f in found], "sentences": [[s for s in f if s[2] >= least] for f in found]})

    return of(text)
