"""Toxicity of texts, read through the ways in which abuse is disguised.

A noisy channel turns letters into look-alike digits and signs, repeats them and spaces them
out.  A disguised word is decoded by Viterbi search over the lattice of its possible readings
under a character model, whose trigram counts come from the whole corpus.  The restored words
are then scored with all others.

Scores rest on word beginnings learned from labelled texts.  A beginning's rate in toxic and
in clean texts gives the log odds of a text of some length that holds it some times; the
strongest evidence of a text decides.  Long texts are weighed whole and by every passage of
``PASSAGE`` words, so clean words around a toxic passage don't hide it.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.common import ROW, cut, documents
from barflow.tables import load

# Letters that digits and signs stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Costs of the channel, in nats: a look-alike read as a letter or left out, a repeated letter, a
# sign between letters.
LOOK_ALIKE, LEFT_OUT, REPEAT, SIGN = 1.0, 15.0, 0.3, 0.7
# Symbols of the character model: 0 for a word's edge, a to z, the Latin letters from U+00DF to
# U+00FF, and one for all other letters.
SYMBOLS = 61
OTHER_LETTER = SYMBOLS - 1

THRESHOLD = 0.3
# Labelled texts that the word beginnings are learned from: at most so many of each class.
TOXIC_SAMPLE, CLEAN_SAMPLE = 2_000, 6_000
# Toxic texts that a word beginning must occur in to count; of 2, 3 and 5 it made the fewest
# errors in cross-validation.
LEAST_TEXTS = 2
SHORTEST, LONGEST = 4, 8
# Words of the passages that long texts are weighed by.
PASSAGE = 1_000
BINS = 1 << 21
CACHE_ENTRIES = 200_000

DISGUISED = re.compile(r"[^\W\d_].*[\d@$!|+*._-]|[\d@$!|+].*[^\W\d_]|([^\W\d_])\1\1", re.DOTALL)
SPACED = re.compile(r"(?<![^\s])[^\W_](?:[ .*_-]{1,3}[^\W_](?![^\W_])){2,}")
EDGES = "\"#%&'()*,-./:;<=>?[\\]^_`{}~"


def symbol_table() -> np.ndarray:
    """The character model's symbol of each code point below U+0250, lower case."""
    table = np.zeros(0x250, dtype=np.int64)
    for point in range(0x250):
        char = chr(point).lower()
        if char.isalpha():
            code = ord(char[0])
            table[point] = (code - 96 if 97 <= code <= 122 else
                            code - 0xDF + 27 if 0xDF <= code <= 0xFF else OTHER_LETTER)
    return table


TABLE = symbol_table()


def symbols(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.where(points < len(TABLE), TABLE[np.minimum(points, len(TABLE) - 1)], OTHER_LETTER)


def letter_trigrams(df: DataFrame, text_col: str = "text") -> np.ndarray:
    """Counts of all letter trigrams in all texts, by the model's symbols."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS ** 3, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                if text:
                    s = np.concatenate(([0, 0], symbols(text), [0]))
                    np.add.at(total, (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], 1)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": seen, "n": total[seen]})

    found = df.select(F.col(text_col).alias("text")).mapInPandas(
        count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS ** 3)
    counts[found["trigram"].to_numpy(dtype=np.int64)] = found["n"]
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of each symbol after two others, smoothed by the bigrams."""
    pairs = counts.sum(axis=0) + 0.1
    backed = pairs / pairs.sum(axis=1, keepdims=True)
    mixed = (counts + 5 * backed[None]) / (counts.sum(axis=2, keepdims=True) + 5)
    return -np.log(mixed)


def restore(disguised: str, costs: np.ndarray) -> str:
    """The likeliest word behind ``disguised``."""
    best = {(0, 0): (0.0, "")}
    previous = ""

    for char in disguised:
        after: dict = {}

        def reach(state: tuple, cost: float, text: str, found: dict = after) -> None:
            if state not in found or cost < found[state][0]:
                found[state] = (cost, text)

        readings = [(char, 0.0)] if char.isalpha() else [
            (letter, LOOK_ALIKE) for letter in LOOK_ALIKES.get(char, "")]
        for (a, b), (cost, text) in best.items():
            for letter, price in readings:
                symbol = int(symbols(letter)[0])
                total = cost + price + costs[a, b, symbol]
                reach((b, symbol), total, text + letter)
            if char == previous:
                reach((a, b), cost + REPEAT, text)
            elif not char.isalpha():
                reach((a, b), cost + (LEFT_OUT if readings else SIGN), text)
        best, previous = after, char
    return min((cost + costs[a, b, 0], text) for (a, b), (cost, text) in best.items())[1]


def beginnings(word: str) -> list[str]:
    """A word's beginnings, and the word itself marked by its end; short words count whole only."""
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)] + [word + "$"]


class Reader:
    """Splits texts into words, disguised ones restored."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs
        self.known: dict[str, tuple[str, ...]] = {}

    def word(self, token: str) -> tuple[str, ...]:
        found = self.known.get(token)
        if found is None:
            bare = token.strip(EDGES).rstrip("!$@|+")
            found = (bare,) if bare else ()
            if found and DISGUISED.search(bare):
                found += (restore(bare, self.costs),)
            if len(self.known) >= CACHE_ENTRIES:
                self.known = {}
            self.known[token] = found
        return found

    def restored(self, text: str | None) -> list[str]:
        """The words of a text, each read once."""
        return [w for token in (text or "").lower().split() for w in self.word(token)[-1:]]

    def spaced(self, lowered: str) -> Iterator[tuple[int, str]]:
        """Words in spaced-out letters, each with the number of tokens before its passage; as their
        edges are lost, any letter may begin one of four letters or more.  A shorter one counts
        only where no other single letter stands beside it."""
        place = end = 0
        for match in SPACED.finditer(lowered):
            place += len(lowered[end:match.start()].split())
            end = match.start()
            letters = restore(re.sub(r"[ .*_-]", "", match[0]), self.costs)
            for at in range(max(1, len(letters) - SHORTEST + 1)):
                yield place, letters[at:at + LONGEST]


@dataclass
class Evidence:
    """What one occurrence of a word beginning adds to a text's log odds, and what a word costs."""

    gain: float
    rate: float

    def weigh(self, places: list[int], words: int) -> float:
        """The log odds of a text of ``words`` words that holds the beginning at ``places``, or of
        its strongest passage."""
        whole = len(places) * self.gain - words * self.rate
        if words <= PASSAGE:
            return whole
        places = sorted(places)
        first = most = 0
        for last, place in enumerate(places):
            while place - places[first] >= PASSAGE:
                first += 1
            most = max(most, last - first + 1)
        return max(whole, most * self.gain - PASSAGE * self.rate)


def length(words: list[str]) -> int:
    """A text's length for the rates of word beginnings: short words are evidence, but not counted."""
    return sum(len(word) >= SHORTEST for word in words)


def _bins(words: Iterable[str]) -> np.ndarray:
    return np.array([zlib.crc32(b.encode()) % BINS for w in words for b in beginnings(w)],
                    dtype=np.int64)


def _count_bins(sample: DataFrame, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins of word beginnings that are ten times as frequent in toxic texts, in order, with their
    rates among the words of the toxic texts that hold them and among all words of clean texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(costs)
        totals = np.zeros((4, BINS + 1), dtype=np.int64)
        texts, toxic, held, clean = totals
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                words = reader.restored(text)
                size = length(words)
                bins, times = np.unique(_bins(words), return_counts=True)
                if label:
                    texts[bins] += 1
                    toxic[bins] += times
                    held[bins] += size
                else:
                    clean[bins] += times
                    clean[BINS] += size
        seen = np.flatnonzero(totals.any(axis=0))
        yield pd.DataFrame({"bin": seen, "texts": texts[seen], "toxic": toxic[seen],
                            "held": held[seen], "clean": clean[seen]})

    counts = cut(sample.mapInPandas(
        count, "bin long, texts long, toxic long, held long, clean long").groupBy("bin").agg(
        *[F.sum(name).alias(name) for name in ("texts", "toxic", "held", "clean")]))
    clean_words = 1 + sum(r["clean"] for r in counts.where(F.col("bin") == BINS).collect())
    high, low = F.col("toxic") / F.col("held"), (F.col("clean") + 0.5) / clean_words
    telling = counts.where((F.col("bin") < BINS) & (F.col("texts") >= LEAST_TEXTS)
                           & (high >= 10 * low)).select(
        "bin", high.alias("high"), low.alias("low")).toPandas().sort_values("bin")
    return tuple(telling[name].to_numpy() for name in ("bin", "high", "low"))


def learn(sample: DataFrame, costs: np.ndarray) -> dict[str, Evidence]:
    """Word beginnings that tell toxic texts from clean ones, chosen to cover the toxic texts.

    ``sample`` has the columns ``text`` and ``label`` (1 toxic, 0 clean).  Its texts are read where
    they lie; the driver sees only which texts a telling beginning reveals.

    Beginnings are first counted in bins, so memory doesn't grow with the vocabulary.  Then the
    one that reveals most texts not yet covered is taken, again and again, each clean text that
    it would reveal counting against it.  Beginnings that many toxic texts share and hardly any
    clean one are all taken, for texts that hold only one of them.
    """
    sample = cut(sample.select(F.monotonically_increasing_id().alias("number"), "text", "label"))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return {}
    bins, high, low = _count_bins(sample, costs)
    if not len(bins):
        return {}
    rates = sample.sparkSession.sparkContext.broadcast((bins, high, low))

    def evidence(beginning: str) -> Evidence | None:
        bins, high, low = rates.value
        wanted = zlib.crc32(beginning.encode()) % BINS
        at = int(np.searchsorted(bins, wanted))
        if at == len(bins) or bins[at] != wanted:
            return None
        return Evidence(math.log(high[at] / low[at]), float(high[at] - low[at]))

    def reveal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(costs)
        for batch in batches:
            out = []
            for number, text, label in zip(batch["number"], batch["text"], batch["label"]):
                words = reader.restored(text)
                size = length(words)
                places = defaultdict(list)
                for at, word in enumerate(words):
                    for beginning in beginnings(word):
                        places[beginning].append(at)
                for beginning, held in places.items():
                    found = evidence(beginning)
                    if found and found.weigh(held, size) > 1:
                        out.append((number, label, beginning))
            yield pd.DataFrame(out, columns=["number", "label", "beginning"])

    against = 10 * sizes[1] / sizes[0] * F.count(F.when(F.col("label") == 0, 1))
    revealed = sample.mapInPandas(reveal, "number long, label int, beginning string").groupBy(
        "beginning").agg(F.collect_list(F.when(F.col("label") == 1, F.col("number"))).alias("texts"),
                         against.alias("against")).where(
        (F.size("texts") >= LEAST_TEXTS) & (F.col("against") <= 0.5 * F.size("texts"))).collect()
    covers = {r["beginning"]: set(r["texts"]) for r in revealed}
    wrong = {r["beginning"]: r["against"] for r in revealed}
    queue = [(wrong[b] - len(found), len(b), b) for b, found in covers.items()]
    heapq.heapify(queue)
    left = set().union(*covers.values())
    chosen = {b for b, found in covers.items()
              if len(found) >= max(5, 0.1 * sizes[1]) and wrong[b] <= 0.1 * len(found)}
    while queue:
        count, size, beginning = heapq.heappop(queue)
        now = len(covers[beginning] & left)
        if now < LEAST_TEXTS:
            continue
        if wrong[beginning] - now > count:
            heapq.heappush(queue, (wrong[beginning] - now, size, beginning))
            continue
        chosen.add(beginning)
        left -= covers[beginning]
    return {b: evidence(b) for b in chosen}


class Scorer:
    """Scores texts from 0 to 1 by their strongest evidence."""

    def __init__(self, costs: np.ndarray, evidence: dict[str, Evidence], prior: float):
        self.reader = Reader(costs)
        self.evidence = evidence
        self.prior = math.log(prior / (1 - prior))
        self.hits: dict[str, tuple[str, ...]] = {}

    def found(self, token: str) -> tuple[str, ...]:
        hits = self.hits.get(token)
        if hits is None:
            hits = tuple(b for word in self.reader.word(token) for b in set(beginnings(word))
                         if b in self.evidence)
            if len(self.hits) >= CACHE_ENTRIES:
                self.hits = {}
            self.hits[token] = hits
        return hits

    def score(self, text: str | None) -> float:
        lowered = (text or "").lower()
        tokens = lowered.split()
        places = defaultdict(list)
        for at, hits in enumerate(map(self.found, tokens)):
            for beginning in hits:
                places[beginning].append(at)
        for at, word in self.reader.spaced(lowered):
            for beginning in beginnings(word):
                if beginning in self.evidence:
                    places[beginning].append(at)
        best = max((self.evidence[b].weigh(held, len(tokens)) for b, held in places.items()),
                   default=-3.0)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, max(best, -3.0) + self.prior))))


def train(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Scorer:
    """A scorer for the texts of ``df``, learned from those that ``labels`` names.

    ``labels`` has ``id_col`` and ``label_col`` (1 toxic, 0 clean; others are ignored).  The
    character model counts all texts.  Of labelled texts, a sample that is the same at every
    run is read: at most ``TOXIC_SAMPLE`` and ``CLEAN_SAMPLE``.
    """
    costs = letter_costs(letter_trigrams(df, text_col))
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        "id is not null and label in (0, 1)").dropDuplicates(["id"])
    order = F.xxhash64("id"), F.col("id")
    drawn = marked.where("label = 1").orderBy(*order).limit(TOXIC_SAMPLE).union(
        marked.where("label = 0").orderBy(*order).limit(CLEAN_SAMPLE))
    sample = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(drawn), "id").select("text", F.col("label").cast("int").alias("label"))
    share = marked.agg(F.avg("label")).first()[0]
    return Scorer(costs, learn(sample, costs), min(max(share or 0.0, 0.01), 0.5))


def score(df: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text",
          carry: bool = False) -> DataFrame:
    """``(id, score)`` per row, and with ``carry`` the whole input row in the column ``ROW``.

    Null and blank texts get the low score of texts without evidence, and so do all texts if
    no labels were there to learn from.  Repeated rows each return a row; an empty table gives
    an empty result.
    """
    shared = df.sparkSession.sparkContext.broadcast((scorer.reader.costs, scorer.evidence))
    prior = 1 / (1 + math.exp(-scorer.prior))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Scorer(*shared.value, prior)
        for texts in batches:
            yield texts.map(own.score)

    rows = [F.struct("*").alias(ROW)] if carry else []
    return df.select(F.col(id_col).alias("id"), scored(F.col(text_col)).alias("score"), *rows)


def acceptable(df: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``df`` whose texts score below ``threshold``."""
    return score(df, scorer, id_col, text_col, carry=True).where(
        F.col("score") < threshold).select(f"{ROW}.*")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from learning: a quarter of all, by checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def learned_scorer(spark: SparkSession, folder: str, df: DataFrame) -> Scorer:
    """A scorer for ``df`` from a dataset folder's ``labels``, less those held out."""
    return train(df, load(spark, folder, "labels").where(~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, whether its label was held out, and the decision."""
    df = documents(spark, folder)
    return score(df, learned_scorer(spark, folder, df)).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
