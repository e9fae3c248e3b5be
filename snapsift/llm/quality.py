"""Text quality by weak supervision: rules vote, and their accuracies are estimated together.

Each rule looks at one property of a text and votes good, votes bad or abstains.  No text
is judged by a single rule.  Expectation-maximisation over the counts of all vote patterns
estimates how often each rule votes either way on good and on bad texts, and a document is
kept if its votes make it likelier good than the threshold.  Only the pattern counts go to
the driver: at most three to the number of rules.
"""

from __future__ import annotations

from functools import cache
from itertools import product
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift.plans.session import saved

from .shared import with_row

SPACES = "\x20\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Length of the word windows whose repeats count.
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED = 30  # per cent of the words

#: property: votes good up to the first bound, bad from the second, and abstains between them.
RULES = {
    "symbols_per_word": (0.05, 0.2),
    "upper_share": (0.25, 0.5),
    "clustered_share": (0.05, 0.3),
    "odd_word_share": (0.15, 0.4),
    "repeated_share": (0.05, 0.25),
    "echo_share": (0.03, 0.2),
    "duplicate_line_share": (0.1, 0.4),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Chances of a good and a bad vote on good texts and on bad ones, where estimation starts.
START = np.array([[0.90, 0.02], [0.60, 0.30]])
#: Share of bad texts where estimation starts.
START_BAD = 0.1
#: Imagined texts of each kind that vote as START says; they keep rare votes from deciding alone.
PRIOR = 50.0

#: Kinds of characters.
SPACE, LETTER, UPPER, DIGIT, SIGN, SYMBOL = range(6)


@cache
def _kinds() -> np.ndarray:
    """The kind of every character below the last, which stands for all from there on."""

    def kind(c: str) -> int:
        if c in SPACES:
            return SPACE
        if c in SYMBOLS:
            return SYMBOL
        return UPPER if c.isupper() else DIGIT if c.isdigit() else SIGN if c in punctuation else LETTER

    return np.fromiter(map(kind, map(chr, range(1 << 16))), np.uint8)


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that a text has twice or more, the first included.

    ``ids`` holds a 64-bit hash for each word.
    """
    n = len(ids) - window + 1
    if n < 2:
        return 0
    factors = np.random.default_rng(0).integers(1, 1 << 62, window, np.uint64) * np.uint64(2) + np.uint64(1)
    hashes = np.zeros(n, np.uint64)
    for k in range(window):
        hashes += ids[k : k + n] * factors[k]
    ordered = np.sort(hashes)
    repeats = ordered[1:][ordered[1:] == ordered[:-1]]
    if not repeats.size:
        return 0
    begins = np.isin(hashes, repeats).astype(np.int64)
    covers = np.zeros(len(ids) + 1, np.int64)
    covers[:n] += begins
    covers[window:] -= begins
    return int(np.count_nonzero(np.cumsum(covers)[:-1]))


def measure(text: str | None) -> tuple[float, ...]:
    """COUNTS and the properties that RULES name, of one text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    if not n:
        return (0,) * (len(COUNTS) + len(RULES))
    ids = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    repeated = repeated_words(ids)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    repeated_lines = len(lines) - len(set(lines))

    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = _kinds()[np.minimum(codes, 0xFFFF)]
    n_space, n_lower, n_upper, _, _, n_symbols = np.bincount(kinds, minlength=6).tolist()
    signs = kinds >= SIGN
    inside = kinds != SPACE
    begins = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    per_word = lambda flags: np.add.reduceat(flags, begins, dtype=np.int64)
    odd = (per_word(signs) > 1) | (per_word((kinds == LETTER) | (kinds == UPPER)) == 0)
    return (
        n, len(text) - n_space, n_symbols, repeated_lines, repeated,
        n_symbols / n, n_upper / max(n_lower + n_upper, 1), np.count_nonzero(signs[1:] & signs[:-1]) / n,
        np.count_nonzero(odd) / n, repeated / n, np.count_nonzero(ids[1:] == ids[:-1]) / n, repeated_lines / len(lines),
    )


def measures(text: Column) -> Column:
    kinds = [f"{c} long" for c in COUNTS] + [f"{c} double" for c in RULES]

    @F.pandas_udf(", ".join(kinds))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[*COUNTS, *RULES])

    return of(text)


def pattern() -> Column:
    """All votes as one number: a digit in base three for each rule, 0 abstains, 1 good, 2 bad."""
    digits = [F.when(F.col(c) <= good, 1).when(F.col(c) >= bad, 2).otherwise(0) * 3**k for k, (c, (good, bad)) in enumerate(RULES.items())]
    return sum(digits[1:], digits[0])


def estimate(counts: dict[int, int], rounds: int = 200) -> np.ndarray:
    """The chance that a text is good, for every vote pattern, by expectation-maximisation.

    Rules vote independently of each other once it is known whether a text is good.
    """
    votes = np.array([p[::-1] for p in product(range(3), repeat=len(RULES))])
    n = np.array([counts.get(i, 0) for i in range(len(votes))], float)
    start = np.array([[1 - p.sum(), *p] for p in START])  # [bad text?][vote]
    chance = np.repeat(start[:, None], len(RULES), 1)  # [bad text?][rule][vote]
    bad, rule = START_BAD, np.arange(len(RULES))
    for _ in range(rounds):
        likely = np.log(chance)[:, rule, votes].sum(2) + np.log([[1 - bad], [bad]])
        good = 1 / (1 + np.exp(np.clip(likely[1] - likely[0], -700, 700)))
        before = chance.copy()
        for kind, share in enumerate((good, 1 - good)):
            weight = n * share
            for vote in range(3):
                chance[kind, :, vote] = (weight @ (votes == vote) + PRIOR * start[kind, vote]) / (weight.sum() + PRIOR)
        bad = (n @ (1 - good) + PRIOR * START_BAD) / (n.sum() + PRIOR)
        if np.abs(chance - before).max() < 1e-6:
            break
    return good


def voted(docs: DataFrame) -> DataFrame:
    """``docs`` with COUNTS and ``votes``, the vote pattern, for every row.

    Null and empty texts have no words.  Columns of these names that ``docs`` has are replaced.
    """
    rows = docs.drop(*COUNTS, *RULES, "measures", "votes", "base_failed", "good", "kept")
    return rows.withColumn("measures", measures(F.col("text"))).select("*", "measures.*").withColumn("votes", pattern()).drop("measures", *RULES)


def judge_votes(rows: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """``rows`` with ``base_failed``, ``good`` (0 to 1) and ``kept`` in place of ``votes``.

    ``base_failed`` marks texts with fewer than 20 words, or more than 30 per cent of their
    words in repeated windows; they are never kept.  Repeated rows are judged alike.
    ``rows`` is read twice: to count the vote patterns, and for the result.
    """
    counts = {r["votes"]: r["count"] for r in rows.groupBy("votes").count().collect()}
    good = F.array(*map(F.lit, estimate(counts).tolist()))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = rows.withColumn("good", good[F.col("votes")]).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("good") >= keep_from)).drop("votes")


def keep_good(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are worth keeping, with their own columns."""
    # Measuring texts takes longer than storing them, and the votes are read twice.
    votes = saved(voted(with_row(docs, "text")).drop("text"), "votes")
    return judge_votes(votes, keep_from).where("kept").select("row.*")


def judge_quality(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """``docs`` with COUNTS and the columns of `judge_votes` for every row."""
    return judge_votes(voted(docs), keep_from)
