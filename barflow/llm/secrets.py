"""Secrets in texts: known forms by pattern, and random-looking tokens by a test battery.

Tokens of letters and digits are tested for randomness under the encoding that their
characters suggest.  The alphabet falls into three parts.  The battery adds up the
chi-squared statistic of the parts' counts, the squared score of a runs test on the sequence
of parts, and that of the serial correlation of neighbouring characters; for random tokens
the sum follows a chi-squared distribution with four degrees of freedom.

Short tokens depart from randomness less clearly than long ones, and a corpus holds many.
So tokens of about the same length are judged together: the Benjamini-Hochberg procedure over
all their p-values finds those that are ordinary text, and the others are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.common import cut, documents

# Known forms: pattern, group whose length counts, least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
KINDS = [*PATTERNS, "random"]
CANDIDATE = r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[0-9+/]*[A-Za-z])[A-Za-z0-9+/]{20,}"

# Encodings: pattern of a token, characters of the three parts of the alphabet.  Where letters
# have one case only, those that are frequent in words form a part.
ENCODINGS = [
    (r"^[0-9a-f]+$", "01234", "56789", "abcdef"),
    (r"^[0-9A-F]+$", "01234", "56789", "ABCDEF"),
    (r"^[0-9a-z]+$", "0123456789", "acdehilnorstu", "bfgjkmpqvwxyz"),
    (r"^[0-9A-Z]+$", "0123456789", "ACDEHILNORSTU", "BFGJKMPQVWXYZ"),
    (r"^[0-9A-Za-z+/]+$", "0123456789+/", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
     "abcdefghijklmnopqrstuvwxyz"),
]
FALSE_DISCOVERIES = 0.05
P_BINS = 300


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Start, end, kind number and text of every match whose ``group`` is long enough."""
    # What a split leaves out are the matches, so lengths of both give the positions.
    full = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.zip_with(full, F.split(text, pattern, -1), lambda m, gap: F.struct(
        F.length(gap).alias("gap"), F.length(m).alias("size")))
    walked = F.aggregate(
        sizes, F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<int>)").alias("all")),
        lambda s, x: F.struct((s["end"] + x["gap"] + F.coalesce(x["size"], F.lit(0))).alias("end"),
                              F.concat(s["all"], F.array(s["end"] + x["gap"])).alias("all")))["all"]
    spans = F.transform(F.arrays_zip(full.alias("m"), judged.alias("g"), F.slice(
        walked, 1, F.size(full)).alias("s")), lambda x: F.struct(
        x["s"].alias("start"), (x["s"] + F.length(x["m"])).alias("end"),
        F.lit(KINDS.index(kind)).alias("kind"), x["m"].alias("token"), x["g"].alias("judged")))
    kept = F.transform(F.filter(spans, lambda x: F.length(x["judged"]) >= least),
                       lambda x: x.dropFields("judged"))
    none = F.expr("cast(array() as array<struct<start int, end int, kind int, token string>>)")
    return F.when(text.rlike(pattern), kept).otherwise(none)


def _parts(token: Column, encoding: tuple) -> tuple[Column, Column]:
    """The token as a sequence of its alphabet's parts a, b and c, and its characters' numbers."""
    _, *parts = encoding
    alphabet = "".join(parts)
    names = "".join(name * len(part) for name, part in zip("abc", parts))
    numbers = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double"))
    return F.translate(token, alphabet, names), numbers


def randomness(token: Column) -> Column:
    """The p-value of ``token`` being random text in the encoding that its characters suggest."""
    result = F.lit(None).cast("double")
    for encoding in reversed(ENCODINGS):
        pattern, *parts = encoding
        total = sum(map(len, parts))
        shares = [len(part) / total for part in parts]
        sequence, numbers = _parts(token, encoding)
        n = F.length(token).cast("double")
        count = [F.length(F.regexp_replace(sequence, f"[^{name}]", "")) for name in "abc"]
        uniform = sum((c - n * p) * (c - n * p) / (n * p) for c, p in zip(count, shares))
        same, cube = sum(p**2 for p in shares), sum(p**3 for p in shares)
        changes = F.size(F.regexp_extract_all(sequence, F.lit("a+|b+|c+"), F.lit(0))) - 1
        spread = (n - 1) * same * (1 - same) + 2 * (n - 2) * (cube - same**2)
        runs = (changes - (n - 1) * (1 - same)) / F.sqrt(spread)
        middle, wide = (total + 1) / 2, (total**2 - 1) / 12
        products = F.zip_with(F.slice(numbers, 1, F.size(numbers) - 1),
                              F.slice(numbers, 2, F.size(numbers) - 1),
                              lambda a, b: (a - middle) * (b - middle))
        serial = F.aggregate(products, F.lit(0.0), lambda s, x: s + x) / (wide * F.sqrt(n - 1))
        half = (uniform + runs * runs + serial * serial) / 2
        result = F.when(token.rlike(pattern), F.exp(-half) * (1 + half)).otherwise(result)
    return result


def _length_class(token: Column) -> Column:
    """Lengths within a quarter of a doubling fall together."""
    return F.floor(4 * F.log2(F.length(token).cast("double"))).cast("int")


def ordinary_limits(tokens: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``(length_class, limit)`` from ``(length_class, bin)`` rows, one per token.

    Tokens whose bin is ``limit`` or more are ordinary text, random tokens among them being at
    most the share ``rate``.  A bin holds the p-values from 10 ** (-(bin + 1) / 10) to
    10 ** (-bin / 10), of which the larger counts.
    """
    counts = tokens.groupBy("length_class", "bin").count()
    own = Window.partitionBy("length_class")
    ranked = counts.withColumn("rank", F.sum("count").over(
        own.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "all", F.sum("count").over(own))
    return ranked.where(F.pow(F.lit(10.0), -F.col("bin") / 10) <= rate * F.col("rank")
                        / F.col("all")).groupBy("length_class").agg(F.min("bin").alias("limit"))


def find_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` per row: start, end (exclusive), kind and token of every secret, in order.

    Positions count code points.  The kinds are ``assign`` (a value given to a name like
    "password"), ``access`` (cloud access key ids), ``hex`` (32 or more hexadecimal digits) and
    ``random`` (tokens of 20 or more letters and digits, both present, that pass the battery and
    lie in no span of the other kinds).  Null texts count as empty.  Repeated rows each return a
    row; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(*[_spans(text, kind, *rule) for kind, rule in PATTERNS.items()])
    drawn = df.select(F.col(id_col).cast("long").alias("id"), known.alias("known"),
                      _spans(text, "random", CANDIDATE, 0, 20).alias("tokens"))
    free = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (
        (t["start"] < k["end"]) & (k["start"] < t["end"]))))
    tested = cut(drawn.withColumn("tokens", free).withColumn("tokens", F.transform(
        "tokens", lambda t: F.struct(
            t.alias("span"), _length_class(t["token"]).alias("length_class"),
            F.least(F.lit(P_BINS), F.floor(-10 * F.log10(F.greatest(
                randomness(t["token"]), F.lit(1e-30))))).cast("int").alias("bin")))))
    limits = ordinary_limits(tested.select(F.explode("tokens").alias("t")).select(
        "t.length_class", "t.bin"))
    # At most four rows per doubling of a token's length.
    limit = {r["length_class"]: r["limit"] for r in limits.collect()}
    limit_map = F.create_map(*[F.lit(x) for pair in ({-1: 0} | limit).items() for x in pair])
    random = F.transform(F.filter("tokens", lambda t: t["bin"] < F.coalesce(
        F.element_at(limit_map, t["length_class"]), F.lit(P_BINS + 1))), lambda t: t["span"])
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return tested.select("id", F.transform(
        F.array_sort(F.transform(F.concat("known", random), lambda s: F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
            s["token"].alias("token")))),
        lambda s: F.struct(s["start"].alias("start"),
                           s["end"].alias("end"), F.get(names, s["kind"]).alias("kind"),
                           s["token"].alias("token"))).alias("spans"))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets of each known form, a digest of their places, and all places."""
    found = find_secrets(documents(spark, folder))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long) as n_{kind}")
              for kind in PATTERNS]
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(F.col("id").alias("doc_id"), *counts,
                        F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
