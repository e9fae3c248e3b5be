"""Secrets in texts: fixed patterns, and a character network for what they miss.

Three patterns find assigned passwords and tokens, cloud access keys and long hex strings.
Every other run of mixed letters, digits or cases is a candidate.  A small convolutional
network reads its characters with the text around it and says how likely it is a secret.

By default it learns from invented secrets and harmless runs, and from secrets that the
patterns find in any of the documents, put where other candidates stand, so that it can't lean on the words that the patterns need.  What the
patterns miss may be a secret or not: candidates that look like known secrets to a
network that hasn't seen them are left out when the final one is trained.  Scores are calibrated on findings that
the network has not seen, and the threshold is the highest that still finds a given share of
their secrets.
"""

from __future__ import annotations

import logging
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift.plans.session import saved

from .shared import with_row

log = logging.getLogger(__name__)

#: What each kind looks like, and the fewest characters of the value or key.
PATTERNS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A | re.I), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: Words of which a text needs one to hold an assigned secret.
_ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: The same runs as those of the hex pattern that are long enough.
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")
#: Runs with a digit, or with a capital after a small letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*+[0-9]|[A-Z0-9+/_.=-]*+[a-z][a-z0-9+/_.=-]*+[A-Z])[A-Za-z0-9+/_.=-]{8,}+")
BEFORE, AFTER = 24, 8

#: Findings of each label that a network is trained on by default, at most.
FINDINGS = 3000
#: Disguised copies of known secrets that are added where there are fewer secrets.
DISGUISED = 1000
#: Invented secrets, and as many harmless runs, that a network learns from beside those of the documents.
MADE_UP = 500
RECALL = 0.95
FEWEST = 20
FILTERS, WIDTH, CODES = 16, 5, 8

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the patterns find, by start and then kind as listed."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGNED):
        pattern, group, fewest = PATTERNS["assign"]
        found += [("assign", *m.span()) for m in pattern.finditer(text) if len(m[group]) >= fewest]
    if "AKIA" in text:
        pattern, group, fewest = PATTERNS["access"]
        found += [("access", *m.span()) for m in pattern.finditer(text) if len(m[group]) >= fewest]
    found += [("hex", *m.span()) for m in _LONG_HEX.finditer(text)]
    return sorted(found, key=lambda s: s[1])  # stable: kinds stay in order


def known_secrets(text: str, spans: list[tuple[str, int, int]]) -> list[str]:
    """The secrets in what the patterns found, without the words that gave them away, if they could be candidates."""
    values = [PATTERNS["assign"][0].match(text, a, b)[2] if kind == "assign" else text[a:b] for kind, a, b in spans]
    return [v for v in values if candidates(v) == [(0, len(v))]]


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of 8 and more characters that hold letters and digits, or small letters and then capitals."""
    return [m.span() for m in CANDIDATE.finditer(text) if re.search("[A-Za-z]", m[0])]


def _overlaps(start: int, end: int, spans: list[tuple[str, int, int]]) -> bool:
    return any(a < end and start < b for _, a, b in spans)


def in_context(text: str, start: int, end: int) -> str:
    """A candidate between its surroundings, which are padded to a fixed length."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE) + text[start:end] + text[end : end + AFTER].ljust(AFTER)


@dataclass
class SecretNetwork:
    """Character codes, one convolution with its maximum over the text, and a logistic output."""

    codes: np.ndarray  # [character][CODES]
    filters: np.ndarray  # [WIDTH * CODES][FILTERS]
    offsets: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0  # finds nothing
    #: Share of secrets among the unseen findings that reach the threshold.
    precision: float = float("nan")

    @classmethod
    def fresh(cls, seed: int = 0) -> SecretNetwork:
        draw = np.random.default_rng(seed).normal
        return cls(draw(0, 0.5, (129, CODES)), draw(0, 0.2, (WIDTH * CODES, FILTERS)), np.zeros(FILTERS), draw(0, 0.3, FILTERS))

    def _forward(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        longest = max(map(len, texts))
        chars = np.frombuffer("".join(t.ljust(longest) for t in texts).encode("utf-32-le", "surrogatepass"), "<u4")
        chars = np.minimum(chars, 128).reshape(len(texts), longest)
        windows = np.lib.stride_tricks.sliding_window_view(self.codes[chars], WIDTH, axis=1)
        windows = windows.transpose(0, 1, 3, 2).reshape(len(texts), longest - WIDTH + 1, WIDTH * CODES)
        hidden = windows @ self.filters + self.offsets
        at = hidden.argmax(1)
        top = np.take_along_axis(hidden, at[:, None], 1)[:, 0]
        return chars, windows, at, np.maximum(top, 0)

    def logits(self, texts: list[str]) -> np.ndarray:
        out = np.empty(len(texts))
        order = np.argsort([len(t) for t in texts], kind="stable")
        i = 0
        while i < len(order):  # long candidates go in smaller batches
            part = order[i : i + max(1, 65_536 // len(texts[order[min(i + 255, len(order) - 1)]]))][:256]
            out[part] = self._forward([texts[k] for k in part])[3] @ self.output + self.bias
            i += len(part)
        return out

    def chances(self, texts: list[str]) -> np.ndarray:
        return _sigmoid(self.scale * self.logits(texts) + self.shift)

    def train(self, texts: list[str], secret: np.ndarray, rounds: int = 12, seed: int = 0) -> None:
        """Adam on batches of 64; half the time the surroundings are blanked, so that the characters count too."""
        rng = np.random.default_rng(seed)
        names = ("codes", "filters", "offsets", "output")
        mean = {n: np.zeros_like(getattr(self, n)) for n in names}
        square = {n: np.zeros_like(getattr(self, n)) for n in names}
        t = 0
        for _ in range(rounds):
            for part in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 64)):
                t += 1
                batch = [_blanked(texts[k]) if rng.random() < 0.5 else texts[k] for k in part]
                chars, windows, at, top = self._forward(batch)
                error = (_sigmoid(top @ self.output + self.bias) - secret[part]) / len(part)
                back = np.outer(error, self.output) * (top > 0)
                rows = np.arange(len(part))[:, None]
                seen = windows[rows, at]  # [text][filter][WIDTH * CODES]
                slope = {"output": top.T @ error, "offsets": back.sum(0), "filters": np.einsum("tf,tfx->xf", back, seen)}
                to_codes = (back[:, :, None] * self.filters.T).reshape(len(part), FILTERS, WIDTH, CODES)
                slope["codes"] = np.zeros_like(self.codes)
                np.add.at(slope["codes"], chars[rows[:, :, None], at[:, :, None] + np.arange(WIDTH)], to_codes)
                self.bias -= 0.05 * error.sum()
                for n in names:
                    mean[n] = 0.9 * mean[n] + 0.1 * slope[n]
                    square[n] = 0.999 * square[n] + 0.001 * slope[n] ** 2
                    getattr(self, n)[...] -= 0.01 * (mean[n] / (1 - 0.9**t)) / (np.sqrt(square[n] / (1 - 0.999**t)) + 1e-8)

    def calibrate(self, texts: list[str], secret: np.ndarray, recall: float = RECALL) -> None:
        """Fit scores to the share of secrets among unseen findings, then set the threshold."""
        z = self.logits(texts)
        for _ in range(500):
            error = _sigmoid(self.scale * z + self.shift) - secret
            self.scale = max(0.05, self.scale - 0.1 * float((error * z).mean()))
            self.shift -= 0.1 * float(error.mean())
        chances = _sigmoid(self.scale * z + self.shift)
        found = np.sort(chances[secret == 1])
        self.threshold = float(found[int((1 - recall) * len(found))])
        self.precision = float(secret[chances >= self.threshold].mean())


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _blanked(text: str) -> str:
    return " " * BEFORE + text[BEFORE:-AFTER] + " " * AFTER


def _disguised(text: str, rng: np.random.Generator) -> str:
    """The finding with other letters and digits in its secret, often shortened: no secret is bound to its characters."""
    secret = text[BEFORE:-AFTER]
    secret = secret[: max(8, int(rng.integers(8, 41)))]
    letters, digits = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    drawn = [str(rng.choice(list(letters if c.isalpha() else digits))) if c.isalnum() else c for c in secret]
    return text[:BEFORE] + "".join(drawn) + text[-AFTER:]


def train_network(findings: pd.DataFrame, recall: float = RECALL) -> SecretNetwork:
    """Train on ``text`` (see `in_context`) and ``secret`` (1, 0, or null if not known); every fourth finding of a label calibrates.

    Of the findings not known, those that score like secrets teach nothing and the others
    count as harmless.  With too few findings of either kind the network finds nothing,
    which is logged as a warning.
    """
    network = SecretNetwork.fresh()
    label = findings["secret"].to_numpy(float, na_value=np.nan)
    secret = (label == 1).astype(float)
    if min(secret.sum(), len(secret) - secret.sum()) < FEWEST:
        log.warning("Secrets are found by patterns only: %d known secrets and %d other findings to learn from, %d of each are needed",
                    secret.sum(), len(secret) - secret.sum(), FEWEST)
        return network
    rng = np.random.default_rng(0)
    texts = findings["text"].tolist()
    kept_back = np.zeros(len(texts), bool)
    for known in (0, 1):
        kept_back[np.flatnonzero(secret == known)[3::4]] = True
    secrets = np.repeat(np.flatnonzero(secret), max(1, DISGUISED // int(secret.sum())))
    texts += [_disguised(texts[i], rng) for i in secrets]
    kept_back = np.concatenate((kept_back, kept_back[secrets]))
    label, secret = (np.concatenate((x, np.ones(len(secrets)))) for x in (label, secret))

    def fit(network: SecretNetwork, used: np.ndarray) -> None:
        upper = [texts[i].upper() for i in used if secret[i]]  # secrets stay secrets in capitals
        network.train([texts[i] for i in used] + upper, np.concatenate((secret[used], np.ones(len(upper)))))

    used = ~kept_back
    unknown = np.isnan(label)
    alike = np.zeros(len(texts), bool)
    for half in (0, 1) if unknown.any() else ():  # each half is judged by a network that hasn't learned from it
        judged = unknown & (np.cumsum(unknown) % 2 == half)
        judge = SecretNetwork.fresh()
        fit(judge, np.flatnonzero(used & ~judged))
        score = judge.logits(texts)
        alike |= judged & (score >= np.quantile(score[kept_back & (secret == 1)], 1 - recall))
    used &= ~alike
    fit(network, np.flatnonzero(used))
    rest = np.flatnonzero(kept_back)
    network.calibrate([texts[i] for i in rest], secret[rest], recall)
    log.info("Secrets by network: threshold %.3g finds %.0f %% of unseen secrets; of the unseen findings that reach it, at least %.1f %% are secrets",
             network.threshold, 100 * recall, 100 * network.precision)
    return network


def made_up_findings(each: int = MADE_UP, seed: int = 0) -> pd.DataFrame:
    """Invented secrets and harmless runs, ``each`` of both, in invented surroundings.

    Secrets are random characters of the alphabets that keys and passwords use.  Harmless runs
    are compound names, file names, dates, versions, addresses and numbers with units.
    """
    rng = random.Random(seed)
    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [small + small.upper() + digits, small + small.upper() + digits + "+/", small + small.upper() + digits + "_-", digits + small, digits + "abcdef"]
    word = lambda: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") + rng.choice(["", "", "n", "r", "s"]) for _ in range(rng.randrange(1, 4)))
    number = lambda most: str(rng.randrange(most))
    harmless = [
        lambda: "".join(word().capitalize() for _ in range(3)), lambda: word() + word().capitalize() + word().capitalize(),
        lambda: f"{word()}_{number(3000)}.{rng.choice(['pdf', 'png', 'txt', 'csv'])}", lambda: f"{word()}-{number(10**4)}-{word()}",
        lambda: f"20{rng.randrange(10, 40)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}T{rng.randrange(10, 24)}", lambda: f"v{number(9)}.{number(20)}.{number(99)}-{word()}",
        lambda: f"www.{word()}{number(99)}.example.com", lambda: f"{word()}.{number(99)}", lambda: f"{number(10**7)}{rng.choice(['km', 'EUR', 'kWh'])}",
        lambda: f"{word().upper()}-{number(10**6)}", lambda: f"/{word()}/{word()}/{number(10**5)}", lambda: f"mail{number(99)}.{word()}.{rng.choice(['com', 'org'])}",
    ]

    def finding(secret: bool) -> str:
        while True:
            run = "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(10, 41))) if secret else rng.choice(harmless)()
            if candidates(run) == [(0, len(run))] and not pattern_spans(run):
                text = " ".join(word() for _ in range(8)) + (f" {word()}.{number(99)}@" if run.startswith("mail") else " ")
                return in_context(f"{text}{run} {word()} {word()}", len(text), len(text) + len(run))

    return pd.DataFrame({"text": [finding(i < each) for i in range(2 * each)], "secret": np.repeat([1.0, 0.0], each)})


def labelled_findings(docs: DataFrame, most: int = FINDINGS) -> pd.DataFrame:
    """Known secrets (``secret`` 1) and candidates that the patterns miss (null) of all documents, at most ``most`` of each.

    Both are drawn by hash from the different ones.  The secrets stand in surroundings of
    the candidates, without the words that the patterns need.
    """

    def lowest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Each task passes on no more findings than could be drawn from it.
        kept: tuple[dict, dict] = {}, {}
        for batch in batches:
            for text in batch["text"].dropna():
                base = pattern_spans(text)
                for value in known_secrets(text, base):
                    kept[1][xxhash.xxh64_intdigest(value) >> 1] = " " * BEFORE + value + " " * AFTER
                for a, b in candidates(text):
                    if not _overlaps(a, b, base):
                        place, key = in_context(text, a, b), xxhash.xxh64_intdigest(text[a:b]) >> 1
                        kept[0][key] = min(place, kept[0].get(key, place))
                for found in kept:
                    if len(found) > 4 * most:
                        for key in sorted(found)[most:]:
                            del found[key]
        for known, found in enumerate(kept):
            keys = sorted(found)[:most]
            yield pd.DataFrame({"known": known, "key": np.array(keys, np.int64), "text": pd.Series([found[k] for k in keys], dtype=object)})

    found = saved(docs.select("text").mapInPandas(lowest, "known int, key long, text string"), "findings")
    found = found.groupBy("known", "key").agg(F.min("text").alias("text"))
    secrets, others = (found.where(F.col("known") == known).orderBy("key").limit(most).toPandas()["text"].tolist() for known in (1, 0))
    places = [others[i % len(others)] for i in range(len(secrets))] if others else secrets
    secrets = [place[:BEFORE] + s[BEFORE:-AFTER] + place[-AFTER:] for s, place in zip(secrets, places)]
    return pd.DataFrame({"text": secrets + others, "secret": [1.0] * len(secrets) + [np.nan] * len(others)})


def _spans(texts: pd.Series, network: SecretNetwork) -> list[list[tuple]]:
    """Spans (kind, start, end, score) of each text by start: those of the patterns, and kind ``model``."""
    spans, places, contexts = [], [], []
    for row, text in enumerate(texts):
        base = pattern_spans(text or "")
        spans.append([(*s, 1.0) for s in base])
        for a, b in candidates(text or ""):
            if not _overlaps(a, b, base):
                places.append((row, a, b))
                contexts.append(in_context(text, a, b))
    if contexts:
        for (row, a, b), chance in zip(places, network.chances(contexts).tolist()):
            if chance >= network.threshold:
                spans[row].append(("model", a, b, chance))
    return [sorted(s, key=lambda x: x[1]) for s in spans]


def _learned(docs: DataFrame, findings: pd.DataFrame | None = None) -> SecretNetwork:
    """The network trained on ``findings``, by default those of ``docs`` and invented ones."""
    if findings is None:
        findings = pd.concat([labelled_findings(docs), made_up_findings()], ignore_index=True)
    return train_network(findings)


def secret_spans(text: Column, network: SecretNetwork) -> Column:
    """Spans (kind, start, end, score) by start: those of the patterns, and kind ``model``."""

    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(_spans(texts, network))

    return of(text)


def find_secrets(docs: DataFrame, findings: pd.DataFrame | None = None) -> DataFrame:
    """``docs`` with ``secrets``, the spans of each text; null and empty texts have none.

    ``findings`` are labelled ones to train on; by default those of the documents and invented
    ones, so that small tables have a network too.  A column named ``secrets`` is replaced.
    """
    return docs.withColumn("secrets", secret_spans(F.col("text"), _learned(docs, findings)))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; ``n_chars``, if there, follows the new text.

    Texts are searched and masked in one call, so a task needs one Python worker.  With two, the
    second would stay on and fill its memory in the jobs that follow.
    """
    network = _learned(docs)

    def of(text: str | None, found: list[tuple]) -> str | None:
        parts, at = [], 0
        for _, start, end, _ in found:
            if end > at:
                parts += [text[at:start], mask] if start >= at else []
                at = end
        return text if not parts else "".join(parts) + text[at:]

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series(map(of, texts, _spans(texts, network)), dtype=object)

    rows = with_row(docs, "text").withColumn("masked", masked("text"))
    row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("masked").cast(docs.schema["n_chars"].dataType))
    return rows.select(row.alias("row")).select("row.*")
