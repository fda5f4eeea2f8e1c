"""Secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Keys and tokens look random, while the long words of ordinary text don't. Each
long unbroken run of characters gets the alphabet of the encoding it seems to
be in, and three tests: how evenly the alphabet is used (chi-squared), how
often letters, capitals and digits take turns (runs), and whether a character
predicts the next one (serial correlation). They are combined into the chance
that an ordinary run of the same encoding looks so random: numbers hold few
letters and names in capitals few digits, so keys in a small alphabet stand out
among their like. As a large corpus holds many long runs, the accepted chance
follows from all of them: per encoding and band of lengths, the expected share
of false finds stays below a limit. All work is built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log, pi, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_path

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
LEAST_ASSIGNED = 12
LONG_RUN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

#: What joins the parts of a key, as in a UUID, or fills up its end.
JOINTS = "[-_=]"
#: Characters besides joints that a random run needs.
LEAST_RANDOM = 16
#: Encodings by their characters, the narrowest first, with the size of their alphabets. Then, for ordinary runs in
#: these characters: how often two characters are the same, and how often their kind changes from one to the next.
ENCODINGS = (("[0-9a-fA-F]*", 16, 0.1, 0.03), ("[A-Z2-7]*", 32, 0.065, 0.02), ("[0-9a-z]*", 36, 0.065, 0.05),
             ("[0-9A-Za-z]*", 62, 0.065, 0.15), (".*", 64, 0.065, 0.15))
#: Strings that lie this many deviations from uniform use or from independence are not random.
NOT_RANDOM = 4.0
FALSE_FINDS = 0.01
#: Upper ends of the length bands in which, for each encoding, false finds are held down.
BANDS = (24, 32, 48, 64, 128)
#: Chances are counted by tenths of their negative decimal logarithm.
STEPS = 10

#: Elements whose results are put together at a time; appending to a long array copies it.
BLOCK = 128


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _scanned(elements: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a running state; ``step(state, element)`` gives the next state and a result of type ``kind``.

    Results are gathered in blocks, so that the time follows the array's length.
    """

    def inner(done: Column, element: Column) -> Column:
        state, result = step(done["state"], element)
        return F.struct(state.alias("state"), F.concat(done["found"], F.array(result)).cast(f"array<{kind}>").alias("found"))

    def outer(done: Column, block: Column) -> Column:
        held = F.aggregate(block, F.struct(done["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("found")), inner)
        return _named(held, lambda h: F.struct(h["state"].alias("state"), F.concat(done["found"], F.array(h["found"])).alias("found")))

    def blocks(all: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(all), F.lit(1)), F.lit(BLOCK))
        return F.transform(places, lambda at: F.slice(all, at, F.lit(BLOCK)))

    none = F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("found"))
    return F.aggregate(_named(elements, blocks), none, outer, lambda done: F.flatten(done["found"]))


SPAN = "struct<start:int,end:int,hit:string>"


def spans(text: Column, pattern: str) -> Column:
    """Start, end (in characters, exclusive) and string of every match, leftmost first, without overlap."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    parts = F.zip_with(hits, F.slice(gaps, 1, F.greatest(F.size(gaps) - 1, F.lit(0))), lambda hit, gap: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        begin = at + part["gap"]
        end = begin + F.length(part["hit"])
        return end, F.struct(begin.alias("start"), end.alias("end"), part["hit"].alias("hit"))

    return F.when(text.rlike(pattern), _scanned(parts, F.lit(0), step, SPAN)).otherwise(F.array().cast(f"array<{SPAN}>"))


def apart(runs: Column, known: Column) -> Column:
    """The runs that overlap none of the known spans; both have ``start`` and ``end``.

    All are put in order of their start. A run overlaps a span before it if one
    reaches beyond the run's start, and a span after it if the next one starts
    before the run's end.
    """
    kind = "struct<start:int,run:int,end:int,hit:boolean>"
    listed = lambda spans, run: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(run).alias("run"), s["end"].alias("end"), F.lit(False).alias("hit")))
    marked = lambda s, hit: F.struct(s["start"].alias("start"), s["run"].alias("run"), s["end"].alias("end"), (s["hit"] | hit).alias("hit"))
    is_run = lambda s: s["run"] == 1
    ordered = F.sort_array(F.concat(listed(known, 0), listed(runs, 1)))
    forward = _scanned(ordered, F.lit(0), lambda reach, s: (F.when(is_run(s), reach).otherwise(F.greatest(reach, s["end"])), marked(s, reach > s["start"])), kind)
    backward = _scanned(F.reverse(forward), F.lit(2**31 - 1), lambda ahead, s: (F.when(is_run(s), ahead).otherwise(s["start"]), marked(s, ahead < s["end"])), kind)
    return F.filter(backward, lambda s: is_run(s) & ~s["hit"])


def _listed(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def known_secrets(text: Column) -> Column:
    """Assignments to secret names, access keys and long hex strings as ``(start, rank, kind, end)``, in order of start and kind."""
    assigned = F.filter(spans(text, ASSIGNMENT), lambda s: F.length(F.regexp_extract(s["hit"], ASSIGNMENT, 2)) >= LEAST_ASSIGNED)
    kinds = {"assign": assigned, "access": spans(text, ACCESS_KEY), "hex": spans(text, HEX)}
    found = [_listed(each, rank, kind) for rank, (kind, each) in enumerate(kinds.items())]
    return F.sort_array(F.concat(*found))


def encoding(run: Column) -> Column:
    """The place in ``ENCODINGS`` of the narrowest encoding that has all characters of the run."""
    return reduce(lambda rest, k: F.when(run.rlike(f"^{ENCODINGS[k][0]}$"), k).otherwise(rest), reversed(range(len(ENCODINGS) - 1)), F.lit(len(ENCODINGS) - 1))


def randomness(run: Column, code: Column) -> Column:
    """-log10 of the chance that an ordinary run of encoding ``code`` looks as random as this one; 0 if the run isn't random.

    ``run`` comes without joints.
    """
    n = F.length(run).cast("double")
    characters = F.split(run, "")
    alphabet, coincidence, change = (F.get(F.array(*[F.lit(float(x[k])) for x in ENCODINGS]), code) for k in (1, 2, 3))
    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0),
                          lambda total, c: total + F.pow(n - F.length(F.replace(run, c, F.lit(""))), F.lit(2.0)))
    uneven = (squares * alphabet / n - n - (alphabet - 1)) / F.sqrt(2 * (alphabet - 1))

    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))
    total, power = (F.aggregate(codes, F.lit(0.0), f) for f in (lambda t, c: t + c, lambda t, c: t + c * c))
    products = F.zip_with(codes, F.slice(codes, 2, F.length(run)), lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    ends = F.element_at(codes, 1) + F.element_at(codes, -1)
    mean = total / n
    covariance = F.aggregate(products, F.lit(0.0), lambda t, c: t + c) - mean * (2 * total - ends) + (n - 1) * mean * mean
    serial = F.try_divide(covariance, power - total * mean) * F.sqrt(n)

    pairs = n * (n - 1) / 2 * coincidence
    even = (pairs - (squares - n) / 2) / F.sqrt(pairs)
    kinds = reduce(lambda rest, x: F.regexp_replace(rest, *x), (("[a-z]", "a"), ("[A-Z]", "A"), ("[0-9]", "0"), ("[^aA0]", "-")), run)
    turns = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
    # changes are rare in ordinary runs, where the root of the deviance is closer to normal than the plain deviation
    share = turns / (n - 1)
    part = lambda seen, usual: F.when(seen > 0, seen * F.log(seen / usual)).otherwise(0.0)
    deviance = 2 * (n - 1) * (part(share, change) + part(1 - share, 1 - change))
    lively = F.signum(share - change) * F.sqrt(F.greatest(deviance, F.lit(0.0)))

    z = F.greatest((even + lively) / sqrt(2), F.lit(0.0))
    tail = (z * z / 2 + log(sqrt(2 * pi)) + F.log((z + F.sqrt(z * z + 4)) / 2)) / log(10)
    random = (uneven < NOT_RANDOM) & (F.abs(serial) < NOT_RANDOM)
    return F.when(n < LEAST_RANDOM, 0.0).when(random, tail).otherwise(0.0)


def _band(length: Column) -> Column:
    return reduce(lambda rest, k: F.when(length <= BANDS[k], k).otherwise(rest), reversed(range(len(BANDS))), F.lit(len(BANDS)))


def accepted_steps(runs: DataFrame) -> dict[int, int]:
    """Per encoding and length band, the least ``step`` (tenths of -log10) at which false finds stay below their share.

    ``runs`` has one row per run with its ``band``, which stands for both, and
    its ``step``. The result has one entry per band at most.
    """
    counts = runs.groupBy("band", "step").agg(F.count(F.lit(1)).alias("runs"))
    over = Window.partitionBy("band").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.select("*", F.sum("runs").over(over).alias("found"), F.sum("runs").over(Window.partitionBy("band")).alias("all"))
    right = F.col("all") * F.pow(F.lit(10.0), -F.col("step") / STEPS) <= F.col("found") * FALSE_FINDS
    return {r.band: r.step for r in counts.where(right).groupBy("band").agg(F.min("step").alias("step")).collect()}


def find_secrets(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of every row (default: all) and ``secrets``.

    ``secrets`` is an array of ``(start, rank, kind, end)`` in order of start
    and rank; places count characters, and the end is exclusive. Kinds are
    ``assign``, ``access``, ``hex`` and ``random``; a random run that overlaps
    a known secret isn't listed. A null text has none. Repeated rows are
    scanned alike; a column named ``secrets`` is replaced, and others may have
    any name. Very long texts, and texts with very many secrets, take time in
    proportion. What the scan finds is written once to the checkpoint folder,
    as the limit for random runs depends on all of them.
    """
    carry = [c for c in (carry or docs.columns) if c.lower() != "secrets"]
    content = F.coalesce(F.col(text), F.lit(""))
    # one step after the other, as a function over an array works its terms out wherever they are named
    runs = F.transform(spans(content, LONG_RUN), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.regexp_replace(s["hit"], JOINTS, "").alias("run")))
    runs = F.transform(runs, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["run"].alias("run"), encoding(s["run"]).alias("code")))
    runs = F.transform(runs, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), (s["code"] * (len(BANDS) + 1) + _band(s["end"] - s["start"])).alias("band"),
        F.floor(randomness(s["run"], s["code"]) * STEPS).cast("int").alias("step")))
    folder = scratch_path(docs.sparkSession, "secrets")
    carried = [F.col(f"`{c}`").alias(f"carried_{k}") for k, c in enumerate(carry)]
    docs.select(*carried, known_secrets(content).alias("known"), runs.alias("runs")).write.parquet(folder)
    scanned = docs.sparkSession.read.parquet(folder)
    accepted = accepted_steps(scanned.select(F.explode("runs").alias("r")).select("r.band", "r.step"))
    limit = lambda band: reduce(lambda rest, x: F.when(band == x[0], x[1]).otherwise(rest), accepted.items(), F.lit(None).cast("int"))
    random = F.filter("runs", lambda r: r["step"] >= limit(r["band"]))
    found = _named(random, lambda some: F.when(F.size(some) == 0, F.col("known")).otherwise(
        F.sort_array(F.concat("known", _listed(apart(some, F.col("known")), 3, "random")))))
    return scanned.select(*[f"carried_{k}" for k in range(len(carry))], found.alias("secrets")).toDF(*carry, "secrets")
