"""Finds passages of benchmark items in training documents.

Each task indexes its share of the documents as FM-indexes: the words' Burrows-Wheeler
transform in a wavelet matrix, with every ``SAMPLED``-th suffix position kept.  All passages
are searched backwards, word by word and all at once, in the index; the matching rows walk
to the next kept position, and the spans found are merged.  Texts are never shuffled.

Words that no passage holds only part the text, and so do the ends of documents.  A stretch
between them that is shorter than the shortest passage can't hold one and isn't indexed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.common import cut, documents
from barflow.tables import load

WINDOW_WORDS = 10
SHARD_WORDS = 1 << 20
SAMPLED = 8
# Most characters of benchmark texts that are searched for in one pass over the documents.
BLOCK_CHARS = 32_000_000
PIECE_BYTES = 1 << 22

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127
                   else 32 for i in range(256))
TEXT_END = b"\xff"  # no UTF-8 text holds this byte
FOUND = "n_words long, spans array<struct<first: int, last: int>>, items array<string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Passages:
    """The distinct windows of benchmark items as rows of word numbers, and their items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        windows: dict[tuple, set] = {}
        for name, text in items:
            own = words(text)
            for at in range(max(len(own) - window, 0) + 1 if own else 0):
                windows.setdefault(tuple(own[at:at + window]), set()).add(name)
        # Number 0 is for all other words.
        self.number = {w: i for i, w in enumerate(sorted({w for p in windows for w in p}), 1)}
        self.size = np.array([len(p) for p in windows], dtype=np.int64)
        self.items = [tuple(names - {None}) for names in windows.values()]
        self.word = np.zeros((len(windows), window), dtype=np.int64)
        for row, passage in zip(self.word, windows):
            row[-len(passage):] = [self.number[w] for w in passage]

    def numbered(self, texts: list[str | None]) -> np.ndarray:
        """The texts' words as numbers, each text followed by -1."""
        number = {**self.number, TEXT_END: -1}
        joined = b"".join((t or "").encode("utf-8", "replace") + b" \xff " for t in texts)
        joined, at, out = joined.translate(WORD_BYTES), 0, []
        while at < len(joined):
            end = joined.find(b" ", at + PIECE_BYTES)
            piece = joined[at:end if end > 0 else len(joined)].split()
            out.append(np.fromiter(map(number.get, piece, repeat(0)), np.int32, len(piece)))
            at = end if end > 0 else len(joined)
        return np.concatenate(out)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix positions in order, by prefix doubling; each 0 counts as a letter of its own, so
    that no comparison goes beyond one.  The text ends with 0."""
    parts = text == 0
    rank = np.where(parts, np.cumsum(parts) - 1, text + parts.sum())
    bits = int(rank.max() + 1).bit_length()
    wide, size, known = np.append(rank, 0), len(text), 1
    key = rank.copy()
    while (known + 1) * bits <= 62:  # as many words at once as a number holds
        key = (key << bits) | wide[np.minimum(np.arange(size) + known, size)]
        known += 1
    order = np.argsort(key)
    rows, tied = np.arange(size), key[order]
    rank = np.empty(size, dtype=np.int64)
    while len(rows):
        # A group of equal suffixes is ranked by its first row.
        new = np.concatenate(([True], tied[1:] != tied[:-1]))
        first = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
        rank[order[rows]] = first
        alone = new & np.append(new[1:], True)
        rows, first = rows[~alone], first[~alone]
        if len(rows):
            held = order[rows]
            tied = first * size + rank[np.minimum(held + known, size - 1)]
            by = np.argsort(tied)
            order[rows], tied = held[by], tied[by]
            known *= 2
    return order


class FMIndex:
    """Backward search and location of word sequences in a text of numbers that ends with 0."""

    def __init__(self, text: np.ndarray, letters: int):
        order = suffix_order(text)
        before = text[order - 1]
        before[order == 0] = 0
        # Walks never pass a 0, so the positions that follow one are kept as well.
        self.kept = (order % SAMPLED == 0) | (before == 0)
        self.kept_rank = np.cumsum(self.kept) - 1
        self.position = order[self.kept]
        self.start = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=letters))))
        self.tiers = []
        for bit in reversed(range(int(letters).bit_length())):
            zero = (before >> bit) & 1 == 0
            self.tiers.append((bit, np.concatenate(([0], np.cumsum(zero, dtype=np.int32)))))
            before = np.concatenate((before[zero], before[~zero]))
        self.base = self._rank(np.arange(letters), np.zeros(letters, dtype=np.int64))

    def _rank(self, letter: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, zeros in self.tiers:
            before = zeros[row]
            row = np.where((letter >> bit) & 1 == 0, before, zeros[-1] + row - before)
        return row

    def step(self, letter: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row that ``letter`` put before the suffixes above ``row`` leads to."""
        return self.start[letter] + self._rank(letter, row) - self.base[letter]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per phrase (right-aligned, 0 for no word) the first and last row of its matches."""
        low, high = self.start[phrases[:, -1]], self.start[phrases[:, -1] + 1]
        for at in range(phrases.shape[1] - 2, -1, -1):
            live = np.flatnonzero((phrases[:, at] > 0) & (low < high))
            letter = phrases[live, at]
            low[live], high[live] = self.step(letter, low[live]), self.step(letter, high[live])
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """The text positions of index rows."""
        row, steps = row.copy(), np.zeros(len(row), dtype=np.int64)
        walking = np.flatnonzero(~self.kept[row])
        while len(walking):
            at, letter = row[walking], np.zeros(len(walking), dtype=np.int64)
            for bit, zeros in self.tiers:
                before, one = zeros[at], zeros[at + 1] == zeros[at]
                letter |= one.astype(np.int64) << bit
                at = np.where(one, zeros[-1] + at - before, before)
            row[walking] = self.start[letter] + at - self.base[letter]
            steps[walking] += 1
            walking = walking[~self.kept[row[walking]]]
        return self.position[self.kept_rank[row]] + steps


def occurrences(text: np.ndarray, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(position, passage)`` of all passages in numbered words, shard by shard."""
    if not len(passages.size):
        return
    shortest, longest = int(passages.size.min()), int(passages.size.max())
    ends = np.flatnonzero(text <= 0)
    length = np.diff(ends, prepend=-1)
    held = np.flatnonzero(np.repeat(length > shortest, length))
    for at in range(0, len(held), SHARD_WORDS):
        # Shards overlap by less than a passage, so none is cut.
        own = held[at:at + SHARD_WORDS + longest - 1]
        index = FMIndex(np.append(np.maximum(text[own], 0), 0).astype(np.int64),
                        len(passages.number) + 1)
        low, high = index.search(passages.word)
        many = high - low
        passage = np.repeat(np.arange(len(many)), many)
        row = np.arange(len(passage)) + np.repeat(low - np.cumsum(many) + many, many)
        yield own[index.locate(row)], passage


def merged_spans(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate(([0], hit.view(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _searcher(block, window: int) -> Callable:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        passages = Passages(block.value, window)
        for batch in batches:
            text = passages.numbered(batch["text"].tolist())
            ends = np.flatnonzero(text == -1)
            begins = np.concatenate(([0], ends[:-1] + 1))
            edges, pairs = np.zeros(len(text) + 1, dtype=np.int64), [np.zeros(0, dtype=np.int64)]
            for position, passage in occurrences(text, passages):
                edges += np.bincount(position, minlength=len(edges))
                edges -= np.bincount(position + passages.size[passage], minlength=len(edges))
                pairs.append(np.unique(np.searchsorted(ends, position) * len(passages.size)
                                       + passage))
            hit = np.cumsum(edges[:-1]) > 0
            items: dict[int, set] = {}
            for pair in np.concatenate(pairs).tolist():
                row, passage = divmod(pair, len(passages.size))
                items.setdefault(row, set()).update(passages.items[passage])
            out = {"n_words": ends - begins, "spans": [], "items": []}
            for row, (first, last, spans, named) in enumerate(zip(
                    begins.tolist(), ends.tolist(), batch["spans"], batch["items"])):
                known = [(s["first"], s["last"]) for s in spans]
                if hit[first:last].any() or known:
                    own = hit[first:last].copy()
                    for a, b in known:
                        own[a:b] = True
                    known = list(zip(*(x.tolist() for x in merged_spans(own))))
                out["spans"].append([{"first": a, "last": b} for a, b in known])
                out["items"].append(sorted(items.get(row, set()).union(named)))
            yield batch.assign(**out)
    return search


def benchmark_passages(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document ``id, text, n_words``, the merged ``spans`` of words that lie in a passage of
    the benchmark, and the ids of the ``items`` concerned, as sorted texts.

    A passage is ``window_words`` consecutive words of an item, or a shorter item as a whole.
    Spans count words from 0, the end exclusive.  Null and empty texts have no words, on either
    side; an item with a null id marks spans but isn't named.  Repeated documents each get
    their row, and repeated items count once.  An empty benchmark marks nothing.

    The benchmark is sent to the tasks in blocks of about ``block_chars`` characters, each of
    which takes a pass over the documents; all common benchmarks together fit into one.
    """
    spark = df.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    state = df.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias(
            "n_words"), F.array().cast("array<struct<first: int, last: int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"))
    schema = f"id {df.schema[id_col].dataType.simpleString()}, text string, {FOUND}"
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        held = spark.sparkContext.broadcast([tuple(r) for r in own.toLocalIterator()])
        state = state.mapInPandas(_searcher(held, window_words), schema)
        if block < blocks - 1:
            state = cut(state)
    return state


def uncontaminated(df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``id, text`` of the documents that hold no passage of the benchmark."""
    return benchmark_passages(df, benchmark, **options).where(F.size("spans") == 0).select(
        "id", "text")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in passages of the benchmark, and the items they are from."""
    found = benchmark_passages(documents(spark, folder), load(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
