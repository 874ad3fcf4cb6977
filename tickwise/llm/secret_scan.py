"""Secrets in texts: known formats, and strings that a battery of randomness tests tells from written text.

Everything is an expression over the text, so Spark evaluates it without leaving
the JVM and without moving texts between tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored


@dataclass(frozen=True)
class Format:
    """A known format: what matches, and how long the secret in it must be."""

    kind: str
    pattern: str
    secret: str  # the part of a match whose length counts
    least: int


FORMATS = (
    Format("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
           r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$""", 8),
    Format("access", r"AKIA[A-Z0-9]+", r"^(.*)$", 16),
    Format("hex", r"[0-9a-f]{32,}", r"^(.*)$", 32),
)
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"  # strings that the tests look at
ENCODINGS = (  # the first alphabet that has all characters of a string is its encoding
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
LENGTHS = (32, 48, 96)  # strings are compared with others of their length: below 32, 32 to 47, and so on
FALSE_DISCOVERIES = 0.01  # accepted share among the strings reported
# What written text looks like; a string counts as random where it departs from all three.
UNEVENNESS = 0.7  # letter frequencies: how far their index of coincidence lies above an even one's
CLASS_CHANGES = 0.2  # share of neighbours that differ in being a digit, lower or upper case
CORRELATION = 0.5  # of neighbouring characters' places in the alphabet
_STEPS = 8  # p-values are counted in steps of a factor exp(1 / 8)
_LOWEST = 40 * _STEPS


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)


def matches(text: Column, pattern: str) -> Column:
    """array<struct<start, end, text>> of the leftmost non-overlapping matches, in characters, end exclusive.

    Spark gives the matches and the text between them, but no positions: these are
    running sums of the lengths, taken over blocks of about the square root of their number.
    """
    def place(found: Column) -> Column:
        widths = F.zip_with(found["between"], found["match"], lambda a, b: F.char_length(a) + F.coalesce(F.char_length(b), F.lit(0)))
        block = F.ceil(F.sqrt(F.size(found["match"]))).cast("int")
        return let(F.struct(found["between"].alias("between"), found["match"].alias("match"), widths.alias("width"),
                            block.alias("block")), with_blocks)

    def with_blocks(f: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), F.floor((F.size(f["match"]) - 1) / f["block"]).cast("int")),
                           lambda b: total(F.slice(f["width"], b * f["block"] + 1, f["block"])))
        return let(F.struct(f.alias("f"), sums.alias("sums")), positions)

    def positions(g: Column) -> Column:
        f = g["f"]

        def one(match: Column, i: Column) -> Column:
            block = F.floor(i / f["block"]).cast("int")
            start = (total(F.slice(g["sums"], F.lit(1), block)) + total(F.slice(f["width"], block * f["block"] + 1, i % f["block"]))
                     + F.char_length(F.get(f["between"], i)))
            return F.struct(start.alias("start"), (start + F.char_length(match)).alias("end"), match.alias("text"))

        return F.transform(f["match"], one)

    found = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"))
    none = F.array().cast("array<struct<start:bigint,end:bigint,text:string>>")
    return F.when(text.rlike(pattern), let(found, place)).otherwise(none)


def _normal(z: Column) -> Column:
    """The normal distribution function, by its logistic approximation."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def randomness(token: Column) -> Column:
    """How unlikely written text is to look as random as this string: a p-value.

    Chi-squared distance from an even use of the alphabet, number of runs of digits,
    lower and upper case, and serial correlation, each as a score against what text would give.
    """
    def measured(s: Column) -> Column:
        n, k = F.size(s["at"]).cast("double"), F.length(s["alphabet"]).cast("double")
        uses = F.transform(F.array_distinct(s["at"]), lambda a: F.size(F.filter(s["at"], lambda b: b == a)).cast("double"))
        squares = F.aggregate(uses, F.lit(0.0), lambda a, b: a + b * b)
        chi = squares * k / n - n
        extra = n * UNEVENNESS
        even = (chi - (k - 1) - extra) / F.sqrt(2 * (k - 1 + 2 * extra))
        head, rest = F.slice(s["kind"], F.lit(1), F.size(s["kind"]) - 1), F.slice(s["kind"], F.lit(2), F.size(s["kind"]))
        changes = F.aggregate(F.zip_with(head, rest, lambda a, b: (a != b).cast("double")), F.lit(0.0), lambda a, b: a + b)
        usual = (n - 1) * CLASS_CHANGES
        runs = (usual - changes) / F.sqrt(usual * (1 - CLASS_CHANGES))
        mean = F.aggregate(s["at"], F.lit(0.0), lambda a, b: a + b) / n
        return let(F.struct(s["at"].alias("at"), mean.alias("mean"), n.alias("n"), even.alias("even"), runs.alias("runs")), combined)

    def combined(s: Column) -> Column:
        off = F.transform(s["at"], lambda a: a - s["mean"])
        spread = F.aggregate(off, F.lit(0.0), lambda a, b: a + b * b)
        pairs = F.zip_with(F.slice(off, F.lit(1), F.size(off) - 1), F.slice(off, F.lit(2), F.size(off)), lambda a, b: a * b)
        r = F.abs(F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b)) / F.greatest(spread, F.lit(1e-9))
        serial = (F.atanh(F.least(r, F.lit(0.999))) - F.atanh(F.lit(CORRELATION))) * F.sqrt(s["n"] - 3)
        # Not cut off below: however many strings a corpus has, a long random one is rare enough among them.
        return _normal(F.least((s["even"] + s["runs"] + serial) / 3 ** 0.5, F.lit(6.0)))

    def coded(t: Column) -> Column:
        alphabet = F.coalesce(*[F.when(t.rlike(pattern), letters) for pattern, letters in ENCODINGS])
        symbols = F.regexp_extract_all(t, F.lit("."), 0)
        return let(F.struct(alphabet.alias("alphabet"), symbols.alias("symbols")), lambda s: let(F.struct(
            s["alphabet"].alias("alphabet"),
            F.transform(s["symbols"], lambda c: F.instr(s["alphabet"], c).cast("double")).alias("at"),
            F.transform(s["symbols"], lambda c: F.when(c.between("0", "9"), 0).when(c.between("a", "z"), 1).otherwise(2)).alias("kind")),
            measured))

    return let(F.translate(F.rtrim(token, F.lit("=")), "-_", "+/"), coded)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row; spans is array<struct<start, end, kind, text>> by start, then kind.

    Kinds are those of ``FORMATS``, in that order, and ``random``: strings of 20
    characters or more with digits and letters, or with both cases, that pass the
    randomness tests. Which p-value is low enough is set for each range of lengths by the
    Benjamini-Hochberg rule over all strings of the corpus, so that about
    ``FALSE_DISCOVERIES`` of those reported are not random. They are only reported
    where no known format matches.

    Null and empty texts have no spans. Repeated rows each give a row. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    known = [_in_format(F.col("text"), kind) for kind in range(len(FORMATS))]
    mixed = F.filter(matches(F.col("text"), CANDIDATE), lambda m: m["text"].rlike("[0-9]") & m["text"].rlike("[A-Za-z]")
                     | m["text"].rlike("[a-z]") & m["text"].rlike("[A-Z].*[A-Z]"))
    length = lambda m: m["end"] - m["start"]
    tested = F.transform(mixed, lambda m: F.struct(
        _span(m, len(FORMATS)).alias("span"),
        sum(((length(m) >= limit).cast("int") for limit in LENGTHS), F.lit(0)).alias("band"),
        F.least(F.floor(-F.log(F.greatest(randomness(m["text"]), F.lit(1e-300))) * _STEPS), F.lit(_LOWEST)).cast("int").alias("step")))
    rows = stored(rows.select("id", F.concat(*known).alias("known"), tested.alias("tested")))

    counts = rows.select(F.explode("tested").alias("t")).groupBy("t.band", "t.step").count().collect()  # at most 4 * 321 rows
    limits = [discovery_step({r["step"]: r["count"] for r in counts if r["band"] == band}) for band in range(len(LENGTHS) + 1)]
    limit = F.array(*[F.lit(x) for x in limits])
    random = F.filter("tested", lambda t: (t["step"] >= F.get(limit, t["band"])) & ~F.exists(
        "known", lambda k: (k["start"] < t["span"]["end"]) & (t["span"]["start"] < k["end"])))
    spans = F.array_sort(F.concat("known", F.transform(random, lambda t: t["span"])))
    kinds = F.array(*[F.lit(f.kind) for f in FORMATS], F.lit("random"))
    return rows.select(F.col("id").alias(id_col), F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["kind"]).alias("kind"), s["text"].alias("text"))).alias("spans"))


def _in_format(text: Column, kind: int) -> Column:
    """The spans of a known format; matches with too short a secret are dropped."""
    form = FORMATS[kind]
    long = F.filter(matches(text, form.pattern),
                    lambda m: F.length(F.regexp_extract(m["text"], form.secret, 1)) >= form.least)
    return F.transform(long, lambda m: _span(m, kind))


def _span(match: Column, kind: int) -> Column:
    """Sorts by start, then kind."""
    return F.struct(match["start"].alias("start"), F.lit(kind).alias("kind"), match["end"].alias("end"), match["text"].alias("text"))


def discovery_step(counts: dict[int, int]) -> int:
    """The least step whose strings can all be reported (Benjamini-Hochberg), from the number of strings at each step."""
    tests, found, least = sum(counts.values()), 0, _LOWEST + 1
    for step in sorted(counts, reverse=True):
        found += counts[step]
        if 2.718281828459045 ** (-step / _STEPS) <= FALSE_DISCOVERIES * found / tests:
            least = step
    return least
