"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Documents are tokenized where they lie.  Only the number of pieces of each length goes to
the driver: at most as many numbers as a sequence has tokens.  Best-fit decreasing then
runs over these counts, placing all pieces of one length at once, and yields a plan of
slots.  Every piece finds its slot by its rank within its length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched
from operator import add
from string import punctuation
from typing import TYPE_CHECKING
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.plans.session import saved

if TYPE_CHECKING:
    from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: Token that ends each document.
END = 1
SEQUENCE = 4096
#: Bytes of pieces of one length that one task ranks, and what a piece takes beside its token ids.
SHARD_BYTES, PIECE_BYTES = 64 << 20, 640
#: Distinct words whose tokens a task remembers.
WORDS_KEPT = 500_000
#: New words whose tokens are looked up in one call, and characters of text that are split into words together.
WORDS_AT_ONCE, CHARS_AT_ONCE = 10_000, 8_000_000
#: Signs that may close a word; ">" also closes the names of special tokens, which must stay whole.
SIGNS = punctuation.replace(">", "")
#: Words of these letters, if small, are single units that the vocabulary neither changes nor splits.
LETTERS = re.compile("[a-zß-öø-ɏά-ώа-џ]+")

PIECE = "piece: int, start: long, length: long, ids_crc32: long"


class _Tokenizer:
    """Token ids of texts as little-endian bytes, put together from those of their words.

    The vocabulary drops white space, never joins tokens across it and ignores case.  New
    words of small letters go straight to its merge rules, all others through every step of
    it, many in one call.
    """

    def __init__(self, path: str) -> None:
        vocabulary = _vocabulary(path)
        self.encode, self.merge = vocabulary.encode, vocabulary.model.tokenize
        self.byte_letters = _byte_letters()
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _merged(self, word: str) -> bytes:
        units = word if word.isascii() else word.encode().decode("latin-1").translate(self.byte_letters)
        return array("I", [token.id for token in self.merge(units)]).tobytes()

    def _of_words(self, words: list[str]) -> Iterator[bytes]:
        # Closing signs after a letter or digit are tokens of their own, so words are looked up without them.
        stems = [word if (stem := word.rstrip(SIGNS)) == word or not stem[-1:].lower()[-1:].isalnum() else stem for word in words]
        closing = [word[len(stem) :] for word, stem in zip(words, stems)]
        parts = {*stems, *closing} - {""}
        plain = {part for part in parts if LETTERS.fullmatch(part) and part.islower()}
        known = {"": b""} | dict(zip(plain, map(self._merged, plain)))
        for some in batched(parts - plain, WORDS_AT_ONCE):
            found = self.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = 4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(some)), "right")
            known.update((part, ids[a:b]) for part, a, b in zip(some, [0, *ends.tolist()], ends.tolist()))
        return map(add, map(known.__getitem__, stems), map(known.__getitem__, closing))

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text and its end token, four bytes each."""
        some, chars = [], 0
        for text in texts:
            some.append(text or "")
            chars += len(some[-1])
            if chars >= CHARS_AT_ONCE:
                yield from self._ids(some)
                some, chars = [], 0
        yield from self._ids(some)

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        split = pc.split_pattern(pa.array([_cased_down(text).replace("\n", " ") for text in texts], pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        at = pc.index_in(words, self.words)
        new = words.filter(at.is_null())
        ids = pa.concat_arrays([self.ids, pa.array(self._of_words(new.to_numpy(zero_copy_only=False).tolist()), self.ids.type, size=len(new))])
        at = pc.replace_with_mask(at, at.is_null(), pa.array(np.arange(len(self.ids), len(ids)), at.type))
        of_words = ids.take(at)
        # A full memory starts again with the words at hand.
        full = len(ids) > WORDS_KEPT
        self.words, self.ids = (words, of_words) if full else (pa.concat_arrays([self.words, new]), ids)
        of_texts = pa.ListArray.from_arrays(split.offsets, of_words.take(coded.indices))
        for text in pc.binary_join(of_texts, pa.scalar(b"", ids.type)):
            yield text.as_py() + END.to_bytes(4, "little")


def _cased_down(text: str) -> str:
    """``text`` in lower case, unless that could change its tokens.

    A capital sigma depends on the letters around it, and small letters join with accents
    that capitals stay apart from.
    """
    small = text.lower()
    return small if "\u03a3" not in text and is_normalized("NFC", small) else text


def _byte_letters() -> dict[int, str]:
    """The letters that stand for bytes in the vocabulary, but for bytes that stand for themselves."""
    from tokenizers.pre_tokenizers import ByteLevel

    letters = sorted(ByteLevel.alphabet())
    others = (byte for byte in range(256) if chr(byte) not in letters)
    return dict(zip(others, (letter for letter in letters if ord(letter) > 255)))


@lru_cache(1)
def _vocabulary(path: str) -> Tokenizer:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def pieces(text: Column, tokenizer_dir: str | None = None, sequence: int = SEQUENCE, with_ids: bool = False) -> Column:
    """The pieces of a document, each but the last as long as a sequence; ``ids`` only if asked for."""
    folder = tokenizer_dir

    @F.pandas_udf(f"array<struct<{PIECE}{', ids: array<int>' * with_ids}>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # Python workers outlive their tasks, so the words that one remembers must go with the task.
        tokenizer = _Tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))

        def of(ids: bytes) -> list[tuple]:
            step = 4 * sequence
            parts = [ids[i : i + step] for i in range(0, len(ids), step)]
            own = lambda part: (np.frombuffer(part, "<i4"),) * with_ids
            return [(k, k * sequence, len(part) // 4, zlib.crc32(part), *own(part)) for k, part in enumerate(parts)]

        for texts in batches:
            yield pd.Series(map(of, tokenizer(texts)), dtype=object)

    return cut(text)


def plan_slots(counts: dict[int, int], sequence: int = SEQUENCE) -> np.ndarray:
    """Slots for ``counts[length]`` pieces of each length, by best-fit decreasing.

    Each row is a run of slots (length, first rank, first sequence, offset): pieces of that
    length from that rank on go to consecutive sequences at that offset.  Sequences with
    equal room are kept as runs, so the work and the plan depend on the lengths, not on the
    number of documents.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, how many)
    slots, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            best = min((free for free in room if free >= length), default=None)
            if best is None:
                best, per = sequence, sequence // length
                fresh = -(-left // per)
                room[best] = [(opened, fresh)]
                opened += fresh
            first, n = room[best].pop()
            if n > left:
                room[best].append((first + left, n - left))
                n = left
            if not room[best]:
                del room[best]
            slots.append((length, rank, first, sequence - best))
            if best > length:
                room.setdefault(best - length, []).append((first, n))
            rank, left = rank + n, left - n
    return np.array(slots, np.int64).reshape(-1, 4)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Place every piece of every document (``doc_id``, ``text``) in a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, and the piece's token ``ids`` if asked for.  Null and empty texts consist of the end token.  Repeated rows are packed
    one by one.  The vocabulary is read from ``tokenizer_dir``, by default the folder that
    the environment variable TOKENIZER_DIR names on the executors.
    """
    cut = docs.select("doc_id", F.explode(pieces(F.col("text"), tokenizer_dir, sequence, with_ids)).alias("p"))
    cut = saved(cut.select("doc_id", "p.*"), "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    slots = plan_slots(counts, sequence)

    # A length's pieces are dealt over shards of bounded size; a shard's ranks follow those of the shards before it.
    piece_bytes = PIECE_BYTES + 4 * F.col("length") * int(with_ids)
    shards = F.floor(max(counts.values(), default=0) * piece_bytes / SHARD_BYTES) + 1
    cut = cut.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), shards))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = cut.groupBy("length", "shard").count().select(
        "length", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32")
    ranked = cut.withColumn("rank", F.row_number().over(within) - 1).join(firsts, ["length", "shard"])

    by_rank = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    begins = dict(zip(*np.unique(by_rank[:, 0], return_index=True)))
    ends = dict(zip(begins, [*list(begins.values())[1:], len(by_rank)]))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        row = np.empty(len(ranks), np.int64)
        for length, at in lengths.groupby(lengths).indices.items():
            a, b = begins[length], ends[length]
            row[at] = a + np.searchsorted(by_rank[a:b, 1], ranks.to_numpy()[at], "right") - 1
        run = by_rank[row]
        return pd.DataFrame({"sequence_id": run[:, 2] + ranks.to_numpy() - run[:, 1], "offset": run[:, 3]})

    placed = ranked.withColumn("slot", slot("length", F.col("first") + F.col("rank")))
    ids = ["ids"] * with_ids
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset", *ids)
