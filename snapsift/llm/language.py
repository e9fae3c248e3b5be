"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: how often each byte followed the one, two or
three before it.  A byte that a context has not seen costs an escape to the next shorter
context, down to all bytes being alike.  The trees are frozen after training, so the exact
code length of every known run of bytes is worked out once, for all languages, and a text
costs the sum over its bytes.  The language that encodes a text shortest is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import unit_hash

#: Bytes of context at most.
ORDER = 3
#: Texts of each language that its tree is trained on, at most about so many.
SAMPLE = 1500
#: Context of the first bytes of every text.
START = b"\n" * ORDER
#: Bytes that are scored at once.
SLICE = 1 << 20


@dataclass(frozen=True)
class Level:
    """Code lengths in bits of one context length: by run of context and byte, and of an escape by context."""

    runs: np.ndarray
    bits: np.ndarray  # [run][language]
    contexts: np.ndarray
    escapes: np.ndarray  # [context][language]


@dataclass(frozen=True)
class ContextTrees:
    languages: list[str]
    levels: list[Level]  # shortest context first

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each language needs for each text."""
        total = np.zeros((len(texts), len(self.languages)))
        data = [START + t.lower().encode("utf-8", "surrogatepass") for t in texts]
        joined, ends = np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data])
        begins = np.concatenate(([0], ends[:-1]))
        for at in range(0, len(joined), SLICE):
            part = joined[max(0, at - ORDER) : at + SLICE]
            bits = self._bits(_runs(part, ORDER))[min(at, ORDER) :]
            first = int(np.searchsorted(ends, at, "right"))
            last = int(np.searchsorted(begins, at + len(bits)))
            own = (begins[first:last, None] + np.arange(len(START)) - at).ravel()
            bits[own[(own >= 0) & (own < len(bits))]] = 0  # what stands before a text is context only
            total[first:last] += np.add.reduceat(bits, np.maximum(begins[first:last] - at, 0), axis=0, dtype=np.float64)
        return total

    def _bits(self, runs: np.ndarray) -> np.ndarray:
        out = np.zeros((len(runs), len(self.languages)), np.float32)
        left = np.arange(len(runs))
        for order in range(ORDER, -1, -1):
            level, run = self.levels[order], runs[left] & np.uint32((1 << 8 * (order + 1)) - 1)
            at, known = _find(level.runs, run)
            out[left[known]] += level.bits[at[known]]
            left, run = left[~known], run[~known]
            if not left.size:
                return out
            at, known = _find(level.contexts, run >> np.uint32(8))
            out[left[known]] += level.escapes[at[known]]
        out[left] += 8
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _runs(data: np.ndarray, order: int) -> np.ndarray:
    """For each byte, itself in the lowest eight bits and the bytes before it above; zeros before the first."""
    out = data.astype(np.uint32)
    for back in range(1, order + 1):
        out[back:] |= data[:-back].astype(np.uint32) << np.uint32(8 * back)
    return out



def fit_trees(texts: dict[str, list[str]]) -> ContextTrees:
    """Context trees of the given texts by language.

    After a context with n bytes of d kinds, a byte seen c times costs log2((n + d) / c)
    bits and an escape log2((n + d) / d).
    """
    languages = sorted(texts)
    runs = []
    for language in languages:
        data = START + START.join(t.lower().encode("utf-8", "surrogatepass") for t in texts[language])
        runs.append(_runs(np.frombuffer(data, np.uint8), ORDER))
    levels: list[Level] = []
    for order in range(ORDER + 1):
        mask = np.uint32((1 << 8 * (order + 1)) - 1)
        found = [np.unique(r & mask, return_counts=True) for r in runs]
        keys = np.unique(np.concatenate([k for k, _ in found]))
        seen = np.zeros((len(keys), len(languages)))
        for i, (k, n) in enumerate(found):
            seen[np.searchsorted(keys, k), i] = n
        contexts, of = np.unique(keys >> np.uint32(8), return_inverse=True)
        n, d = np.zeros((2, len(contexts), len(languages)))
        np.add.at(n, of, seen)
        np.add.at(d, of, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(n > 0, np.log2((n + d) / d), 0.0)
            known = np.log2((n + d)[of] / seen)
        shorter = levels[-1].bits[np.searchsorted(levels[-1].runs, keys & (mask >> np.uint32(8)))] if levels else 8.0
        bits = np.where(seen > 0, known, escapes[of] + shorter)
        levels.append(Level(keys, bits.astype(np.float32), contexts, escapes.astype(np.float32)))
    return ContextTrees(languages, levels)


def train_languages(labelled: DataFrame, sample: int = SAMPLE) -> ContextTrees | None:
    """Trees for every ``lang`` of ``labelled`` (doc_id, text, lang), from about ``sample`` of its texts each.

    Rows with a null text or language teach nothing; without any other there are no trees.
    """
    rows = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, sample / n)))
    # Rows without an id, or with the same one, are drawn by their texts, and repeated rows are drawn once.
    taken = rows.where(unit_hash(F.col("doc_id"), F.col("text")) < share[F.col("lang")]).select("lang", "doc_id", "text").distinct().toPandas()
    taken = taken.sort_values(["lang", "doc_id", "text"])
    return fit_trees({lang: part.tolist() for lang, part in taken.groupby("lang")["text"]})


def language(text: Column, trees: ContextTrees | None) -> Column:
    """``lang`` and its probability ``score`` given the code lengths.

    Null texts, texts without a letter, and all texts where there are no trees are ``und``, with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": "und", "score": 0.0}, index=range(len(texts)))
        rows = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if trees and rows:
            bits = trees.code_lengths([texts.iloc[i] for i in rows])
            best = bits.argmin(1)
            odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
            out.loc[rows, "lang"] = [trees.languages[b] for b in best]
            out.loc[rows, "score"] = 1 / odds.sum(1)
        return out

    return of(text)
