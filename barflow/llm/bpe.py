"""Byte-level byte-pair encoding of texts, and decoding of the ids.

A text becomes an array of code points, each mapped to a class (letter, number, white
space, other).  The splitter is an automaton whose state after a character depends on that
character's class alone, so its transition functions are constants and any run of them
composes to the last one: the scan over a text reduces to comparing each class with its
neighbour, for all characters at once.  The slices between boundaries are merged pair by
pair in order of rank, with a cache of merged slices.  The decoder looks up each id's bytes in
the list of vocabulary entries and joins them.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.common import documents

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
# Code points of the Unicode property White_Space, as first and last of each range.
WHITE_SPACE = [(0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
               (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
               (0x3000, 0x3000)]
# English contraction endings that form a slice of their own after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Merged slices a worker keeps, some 200 octets each; beyond it the cache starts anew.
CACHE_ENTRIES = 500_000
# Slices of more octets than this are merged one by one with a queue.
LONG_PIECE = 100
# Characters of text whose new slices are merged together.
GROUP_CHARS = 1_000_000
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """The class of every code point."""
    major = "".join(unicodedata.category(chr(c))[0] for c in range(0x110000))
    codes = np.frombuffer(major.encode(), dtype=np.uint8)
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    table[codes == ord("L")] = LETTER
    table[codes == ord("N")] = NUMBER
    for first, last in WHITE_SPACE:
        table[first:last + 1] = SPACE
    return table


def boundaries(text: str) -> np.ndarray:
    """Start of every slice of ``text``, then its length."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(points):
        return np.zeros(1, dtype=np.int64)
    kinds = class_table()[points]
    starts = np.empty(len(points) + 1, dtype=bool)
    starts[0] = starts[-1] = True
    changed = kinds[1:] != kinds[:-1]
    starts[1:-1] = changed
    # The last white space before a word stands alone, or joins the word if it is a space.
    last = np.flatnonzero(changed & (kinds[:-1] == SPACE))
    starts[last] = True
    starts[last[points[last] == 32] + 1] = False
    for at in np.flatnonzero(points[:-1] == 39).tolist():
        if starts[at] and kinds[at + 1] == LETTER:
            for ending in CONTRACTIONS:
                if text.startswith(ending, at + 1):
                    starts[at + 1] = False
                    starts[at + 1 + len(ending)] = True
                    break
    return np.flatnonzero(starts)


class Vocabulary:
    """Ranks of byte strings, their allowed merges, and a cache from slices to packed ids."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank)
                          for token, rank in (line.split() for line in file if line.strip())}
        self.none = max(self.ranks.values()) + 1
        self.entries = [b""] * self.none
        for token, rank in self.ranks.items():
            self.entries[rank] = token
        self.octets = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        merges = sorted((self.ranks[token[:i]] * self.none + self.ranks[token[i:]], rank)
                        for token, rank in self.ranks.items() for i in range(1, len(token))
                        if token[:i] in self.ranks and token[i:] in self.ranks)
        self.pairs, self.merged = np.array(merges, dtype=np.int64).T.copy()
        self.cache: dict[str, bytes] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair; ``none`` for pairs that don't merge."""
        wanted = left * self.none + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], self.none)

    def merge_long(self, piece: bytes) -> list[int]:
        """Ids of one long slice, by a queue of its pairs in order of rank and position."""
        ids = self.octets[np.frombuffer(piece, dtype=np.uint8)].tolist()
        size = len(ids)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        rank = self.ranks.get
        span = list(range(1, size + 1))  # end of the part that starts at each position
        queue = [(r, i) for i in range(size - 1)
                 if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            merged, at = heapq.heappop(queue)
            right = after[at]
            if ids[at] < 0 or right >= size or rank(piece[at:span[right]]) != merged:
                continue
            ids[at], ids[right] = merged, -1
            span[at], after[at] = span[right], after[right]
            if after[at] < size:
                before[after[at]] = at
                if (r := rank(piece[at:span[after[at]]])) is not None:
                    heapq.heappush(queue, (r, at))
            if before[at] >= 0 and (r := rank(piece[before[at]:span[at]])) is not None:
                heapq.heappush(queue, (r, before[at]))
        return [i for i in ids if i >= 0]

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of many short slices: each round merges every slice's pair of lowest
        rank, leftmost on ties, until no slice has a pair that merges."""
        ids = self.octets[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(piece) for piece in pieces])
        done_ids, done_owner = [], []
        while len(ids):
            ranks = np.full(len(ids), self.none)
            inside = np.flatnonzero(owner[1:] == owner[:-1])
            ranks[inside] = self.pair_ranks(ids[inside], ids[inside + 1])
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(first, len(ids)))
            least = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            over = least == self.none
            done_ids.append(ids[over])
            done_owner.append(owner[over])
            hits = np.flatnonzero((ranks == least) & ~over)
            hits = hits[np.concatenate(([True], owner[hits[1:]] != owner[hits[:-1]]))
                        ] if len(hits) else hits
            ids[hits] = ranks[hits]
            stay = ~over
            stay[hits + 1] = False
            ids, owner = ids[stay], owner[stay]
        all_owner = np.concatenate(done_owner)
        order = np.argsort(all_owner, kind="stable")
        packed = np.concatenate(done_ids)[order].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(all_owner, minlength=len(pieces)))
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def learn(self, pieces: set[str]) -> None:
        """Put the ids of all ``pieces`` into the cache."""
        if len(self.cache) + len(pieces) > CACHE_ENTRIES:
            self.cache = {}
        new = [piece for piece in pieces if piece not in self.cache]
        raw = [piece.encode("utf-8", "replace") for piece in new]
        short = [i for i, piece in enumerate(raw) if len(piece) <= LONG_PIECE]
        if short:
            self.cache.update(zip((new[i] for i in short),
                                  self.merge_all([raw[i] for i in short])))
        for piece, octets in zip(new, raw):
            if len(octets) > LONG_PIECE:
                self.cache[piece] = np.array(self.merge_long(octets), dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        for group in grouped(texts):
            slices = []
            for text in group:
                at = boundaries(text).tolist()
                slices.append([text[a:b] for a, b in zip(at, at[1:])])
            self.learn(set().union(*slices))
            ids = self.cache
            for pieces in slices:
                yield b"".join([ids[piece] for piece in pieces])

    def decode(self, packed: bytes) -> bytes:
        entries = self.entries
        return b"".join([entries[i] for i in np.frombuffer(packed, dtype="<u4").tolist()])


def grouped(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in runs of about ``GROUP_CHARS`` characters, whole texts each."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def row_groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.Series, list[str]]]:
    """Ids and texts of some rows at a time, so that results of long texts don't pile up."""
    for batch in batches:
        first = 0
        for texts in grouped([text or "" for text in batch["text"]]):
            yield batch["id"].iloc[first:first + len(texts)].reset_index(drop=True), texts
            first += len(texts)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode(df: DataFrame, ranks_path: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``(id, ids, decoded)`` per row: the text's token ids, packed as unsigned 32-bit
    integers in little-endian order, and the bytes that they decode to.

    ``ranks_path`` is a file of base64 tokens with their ranks on the machine that starts
    the job; it is sent to the executors.  Null and empty texts have no ids.  Repeated rows
    each return a row; an empty table gives an empty result.
    """
    return _encoded(df, ranks_path, id_col, text_col, digest=False)


def encode_digests(df: DataFrame, ranks_path: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)``: digests of what ``encode`` returns."""
    return _encoded(df, ranks_path, id_col, text_col, digest=True)


def _encoded(df: DataFrame, ranks_path: str, id_col: str, text_col: str,
             digest: bool) -> DataFrame:
    df.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabulary(SparkFiles.get(name))
        for row_ids, texts in row_groups(batches):
            ids = list(words.encode(texts))
            if digest:
                yield pd.DataFrame({
                    "id": row_ids, "n_tokens": [len(x) // 4 for x in ids],
                    "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                    "decoded_sha256": [hashlib.sha256(words.decode(x)).hexdigest() for x in ids],
                })
            else:
                yield pd.DataFrame({"id": row_ids, "ids": ids,
                                    "decoded": [words.decode(x) for x in ids]})

    columns = ("n_tokens long, ids_sha256 string, decoded_sha256 string" if digest
               else "ids binary, decoded binary")
    return df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
                     ).mapInPandas(run, f"id long, {columns}")


def ranks_file(folder: str | None = None) -> str:
    """The multilingual rank file of a tokenizer folder (``TOKENIZER_DIR`` unless given)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    return encode_digests(documents(spark, folder), ranks_file()).withColumnRenamed(
        "id", "doc_id")
