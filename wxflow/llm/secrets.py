"""Finding credentials in documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxflow.llm.common import documents, saved

#: Kinds of secrets with a known form, in the order in which spans of one start are listed:
#: pattern, the group whose length counts, and the fewest characters it must have.
KNOWN_FORMS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Strings long enough for the randomness tests.
STRINGS = r"[A-Za-z0-9+/_-]{20,}"
#: Encodings from the narrowest to the widest: form, and the digits in order of their value.
ENCODINGS = [
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^(?=.*[a-z])(?=.*[A-Z])", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: Share of random strings among those discarded as not random.
DISCOVERY_RATE = 0.05
#: Steps between 0 and 1 to which p-values are rounded up.
STEPS = 10_000


def found_spans(text: Column, pattern: str, group: int, shortest: int) -> Column:
    """Code point spans (``start``, ``end``, ``found``) of the pattern's leftmost non-overlapping matches.

    Matches whose ``group`` has fewer than ``shortest`` characters are dropped.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.split(text, pattern, -1)
    matches = F.arrays_zip(whole.alias("found"), part.alias("part"), between.alias("before"))
    spans = F.aggregate(
        F.slice(matches, 1, F.size(whole)),
        F.struct(
            F.lit(0).alias("at"),
            F.expr("CAST(array() AS array<struct<start:int,end:int,found:string,part:string>>)").alias("spans"),
        ),
        lambda state, m: F.struct(
            (state["at"] + F.length(m["before"]) + F.length(m["found"])).alias("at"),
            F.array_append(
                state["spans"],
                F.struct(
                    (state["at"] + F.length(m["before"])).alias("start"),
                    (state["at"] + F.length(m["before"]) + F.length(m["found"])).alias("end"),
                    m["found"].alias("found"),
                    m["part"].alias("part"),
                ),
            ).alias("spans"),
        ),
        lambda state: state["spans"],
    )
    kept = F.transform(
        F.filter(spans, lambda s: F.length(s["part"]) >= shortest),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found")),
    )
    none = F.expr("CAST(array() AS array<struct<start:int,end:int,found:string>>)")
    return F.when(F.rlike(text, F.lit(pattern)), kept).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """The chance of a standard normal value above z >= 0 (Abramowitz and Stegun, 26.2.17)."""
    t = 1 / (1 + 0.2316419 * z)
    weights = [0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429]
    return F.exp(-z * z / 2) * 0.3989422804014327 * reduce(lambda s, w: (s + w) * t, reversed(weights), F.lit(0.0))


def randomness(string: Column) -> Column:
    """The p-value of a string under the hypothesis that its digits are drawn at random.

    The encoding is the narrowest that has all its characters; a string without
    both letters and digits has none, and no p-value. The least p-value of
    three tests counts, times three: a chi-squared test for an even use of the
    alphabet, a test on the number of runs of low and high digits, and one on
    the correlation of neighbours. Small means not random.
    """
    alphabet = F.coalesce(*(F.when(F.rlike(string, F.lit(form)), F.lit(digits)) for form, digits in ENCODINGS))
    alphabet = F.when(F.rlike(string, F.lit("[0-9]")) & F.rlike(string, F.lit("[A-Za-z]")), alphabet)
    plain = F.translate(string, "-_", "+/")

    def tests(given: Column) -> Column:
        size, n = F.length(given["alphabet"]), F.size(given["digits"])
        add = lambda total, x: total + x
        total = lambda values: F.aggregate(values, F.lit(0.0), add)
        uses = F.transform(
            F.array_distinct(given["digits"]), lambda d: F.size(F.filter(given["digits"], lambda x: x == d)).cast("double")
        )
        squared = size / n * total(F.transform(uses, lambda u: u * u)) - n
        uneven = (squared - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        # Digits follow each other in pairs.
        pairs = F.arrays_zip(F.slice(given["digits"], 1, n - 1).alias("a"), F.slice(given["digits"], 2, n - 1).alias("b"))
        high = F.size(F.filter(given["digits"], lambda d: d >= size / 2)).cast("double")
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] >= size / 2) != (p["b"] >= size / 2)))
        expected = 2 * high * (n - high) / n + 1
        spread = F.sqrt((expected - 1) * (expected - 2) / (n - 1))
        few_runs = F.when(spread > 0, F.abs(runs - expected) / spread).otherwise(F.sqrt(n.cast("double")))
        mean = total(F.transform(given["digits"], lambda d: d.cast("double"))) / n
        variance = total(F.transform(given["digits"], lambda d: (d - mean) * (d - mean)))
        together = total(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean)))
        linked = F.when(variance > 0, F.abs(together / variance + 1 / n) * F.sqrt(n.cast("double"))).otherwise(9.0)
        return F.least(
            F.lit(1.0),
            3 * _upper_tail(F.greatest(F.lit(0.0), uneven)),
            6 * _upper_tail(few_runs),
            6 * _upper_tail(linked),
        )

    digits = F.transform(F.split(plain, ""), lambda c: F.call_function("instr", alphabet, c) - 1)
    given = F.array(F.struct(alphabet.alias("alphabet"), digits.alias("digits")))
    return F.when(alphabet.isNotNull(), F.element_at(F.transform(given, tests), 1))


def _length_class(length: Column) -> Column:
    """Strings of similar length, whose tests have similar power: one class for each doubling."""
    return F.floor(F.log2(length)).cast("int")


def discard_limits(strings: DataFrame) -> dict[int, float]:
    """For each length class, the largest p-value at which a string is discarded as not random.

    Benjamini and Hochberg's procedure over all strings of the class, so that
    of those discarded at most DISCOVERY_RATE are random ones. P-values are
    counted in STEPS steps, which bounds what any task holds; there are as many
    classes as doublings of the longest string.
    """
    counts = strings.groupBy("length_class", F.ceil(F.col("p") * STEPS).alias("step")).agg(F.count("*").alias("n"))
    of_class = Window.partitionBy("length_class")
    ranked = counts.select(
        "length_class",
        (F.col("step") / STEPS).alias("p"),
        F.sum("n").over(of_class.orderBy("step")).alias("rank"),
        F.sum("n").over(of_class).alias("all"),
    )
    below = ranked.where(F.col("p") <= DISCOVERY_RATE * F.col("rank") / F.col("all"))
    return {r.length_class: r.p for r in below.groupBy("length_class").agg(F.max("p").alias("p")).collect()}


def _of_kind(spans: Column, kind: str, rank: int) -> Column:
    """The spans with their kind, so that they sort by start and then by the kind's rank."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, and ``base`` and ``random``, arrays of spans.

    ``base`` has the secrets of KNOWN_FORMS (``start``, ``rank`` of the kind,
    ``end``, ``kind``), ordered; ``random`` has strings that pass for random
    digits and overlap none of those. Offsets count code points, ends are
    exclusive. A null text counts as empty; documents without secrets have
    empty arrays; repeated rows are returned as often as they occur.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = [
        _of_kind(found_spans(whole, *form), kind, rank) for rank, (kind, form) in enumerate(KNOWN_FORMS.items())
    ]
    spans = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.array_sort(F.concat(*base)).alias("base"),
        found_spans(whole, STRINGS, 0, 0).alias("strings"),
    )
    alone = F.filter("strings", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    tested = F.transform(
        alone,
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            _length_class(s["end"] - s["start"]).alias("length_class"),
            randomness(s["found"]).alias("p"),
        ),
    )
    scanned = saved(
        spans.select("doc_id", "base", F.filter(tested, lambda s: s["p"].isNotNull()).alias("strings")), "secrets"
    )
    limits = discard_limits(scanned.select(F.inline("strings")))
    table = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else None

    def passes(s: Column) -> Column:
        if table is None:
            return F.lit(True)
        return s["p"] > F.coalesce(F.try_element_at(table, s["length_class"]), F.lit(-1.0))

    return scanned.select(
        "doc_id",
        "base",
        _of_kind(F.filter("strings", passes), "random", len(KNOWN_FORMS)).alias("random"),
    )


def _listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts by kind, a digest of the known forms, and all spans."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents(spark, tables_dir)).select(
        "doc_id",
        *(count(kind) for kind in KNOWN_FORMS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "random"))).alias("spans"),
    )
