"""Quality rules whose thresholds adapt to each language and source.

Fixed base rules drop texts that are too short or mostly repeat themselves. For
everything else a threshold that suits English news fails German recipes, so
each signal's bounds come from the quantiles of its own language and source.

The quantiles come from sketches with logarithmic buckets: a value counts in
the bucket of its size, so a sketch is a table of counts and sketches merge by
adding. Any order of merging gives the same counts, hence the same thresholds
in every run. A source with few texts uses its language's merged sketch, and a
small language that of the whole corpus. All work is built-in functions.

Junk must not widen the bounds that are to reject it. Equal texts of a source
count once, so a text copied many times weighs no more than any other. And once
junk makes up more than a quarter of a group, the quartile on its side is junk
too; the quartile on the other side isn't, and limits how far off it may lie.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_path

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Neighbouring buckets differ by this factor, so quantiles are right to one per cent.
BUCKET_RATIO = 1.02
#: Texts that a sketch needs to set thresholds of its own.
LEAST_TEXTS = 100
#: A signal may lie this many times the distance from median to quartile away from the median ...
REACH = 8.0
#: ... where that distance counts as this much at least.
LEAST_SPREAD = {"word_length": 0.2, "symbols_per_word": 0.03, "duplicate_line_share": 0.07}
#: One quartile may lie this many times as far from the median as the other; what lies beyond doesn't widen the bounds.
MOST_LOPSIDED = 3.0


def _repeated_words(ordered: Column) -> Column:
    """Words covered by windows that occur more than once, given the hash and place of every window in order.

    ``ordered`` must be a plain column: functions over arrays would work out anything else again for each element.
    """
    again = F.transform(ordered, lambda x, k: F.when(
        F.get(ordered, k - 1)["hash"].eqNullSafe(x["hash"]) | F.get(ordered, k + 1)["hash"].eqNullSafe(x["hash"]), x["at"]))
    starts = F.sort_array(F.array_compact(again))
    covered = F.zip_with(starts, F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))),
                         lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``quality`` with the text's counts and ``base_failed``. A null text has no words."""
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    first = docs.select("*", F.array_remove(F.split(content, f"[{WHITE_SPACE}]+"), "").alias("_words"), lines.alias("_lines"),
                        F.regexp_count(content, F.lit(SYMBOLS)).cast("long").alias("_symbols"))
    counted = first.select(
        *[F.col(f"`{c}`") for c in docs.columns], "_symbols", F.size("_words").cast("long").alias("_n"),
        F.length(F.array_join("_words", "")).cast("long").alias("_chars"), F.size("_lines").cast("long").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("_again"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    step = 1
    while step < WINDOW:  # hashes of two words, of four, then of eight
        rest = F.slice("_hashes", step + 1, F.greatest(F.size("_hashes"), F.lit(1)))
        front = F.slice("_hashes", 1, F.greatest(F.size("_hashes") - step, F.lit(0)))
        counted = counted.withColumn("_hashes", F.zip_with(front, rest, lambda a, b: F.xxhash64(a, b)))
        step *= 2
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    placed = F.sort_array(F.transform("_hashes", lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    counted = counted.withColumn("_ordered", F.when(repeats, placed))
    counted = counted.withColumn("_repeated", F.when(F.col("_ordered").isNotNull(), _repeated_words(F.col("_ordered"))).otherwise(F.lit(0).cast("long")))
    failed = (F.col("_n") < LEAST_WORDS) | (F.col("_repeated") * 100 > F.col("_n") * MOST_REPEATED_PERCENT)
    return counted.select(*[F.col(f"`{c}`") for c in docs.columns], F.struct(
        F.col("_n").alias("n_words"), F.col("_chars").alias("word_chars"), F.col("_symbols").alias("n_symbols"),
        F.col("_again").alias("n_dup_lines"), F.col("_repeated").alias("n_repeat_words"), F.col("_n_lines").alias("n_lines"),
        failed.alias("base_failed")).alias("quality"))


def _signals() -> dict[str, Column]:
    q = F.col("quality")
    return {"word_length": F.try_divide(q["word_chars"].cast("double"), q["n_words"]),
            "symbols_per_word": F.try_divide(q["n_symbols"].cast("double"), q["n_words"]),
            "duplicate_line_share": F.try_divide(q["n_dup_lines"].cast("double"), q["n_lines"])}


def sketches(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and signal, the number of texts in each logarithmic bucket.

    Texts that failed the base rules don't count, and those with the same
    ``_digest`` and keys count once.
    """
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("signal"), F.col(name).alias("value")) for name in _signals()]))
    bucket = F.when(F.col("_s.value") > 0, F.ceil(F.log("_s.value") / log(BUCKET_RATIO)).cast("int")).otherwise(F.lit(-2**31))
    texts = scored.where(~F.col("quality.base_failed")).select(*keys, "_digest", *[value.alias(name) for name, value in _signals().items()])
    rows = texts.distinct().select(*keys, each.alias("_s"))
    return rows.groupBy(*keys, F.col("_s.signal").alias("signal"), bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("texts"))


def _bounds(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """Lower and upper bound per key and signal, with the number of texts behind them."""
    merged = sketch.groupBy(*keys, "signal", "bucket").agg(F.sum("texts").alias("texts"))
    group = Window.partitionBy(*keys, "signal")
    upto = F.sum("texts").over(group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = merged.select("*", upto.alias("_upto"), F.sum("texts").over(group).alias("_all"))
    value = F.when(F.col("bucket") == -2**31, 0.0).otherwise(F.pow(F.lit(BUCKET_RATIO), F.col("bucket") - 0.5))
    low, middle, high = (F.min(F.when(F.col("_upto") >= F.col("_all") * share, value)) for share in (0.25, 0.5, 0.75))
    found = merged.groupBy(*keys, "signal").agg(F.max("_all").alias("texts"), low.alias("_low"), middle.alias("_middle"), high.alias("_high"))
    least = reduce(lambda rest, x: F.when(F.col("signal") == x[0], x[1]).otherwise(rest), LEAST_SPREAD.items(), F.lit(0.0))
    below, above = F.col("_middle") - F.col("_low"), F.col("_high") - F.col("_middle")
    # few symbols or repeated lines are no fault, however many texts of the group have more
    down = F.when(F.col("signal") == "word_length", F.least(below, MOST_LOPSIDED * above)).otherwise(below)
    up = F.least(above, MOST_LOPSIDED * below)
    return found.select(*keys, "signal", "texts",
                        (F.col("_middle") - REACH * F.greatest(down, least)).alias("least"),
                        (F.col("_middle") + REACH * F.greatest(up, least)).alias("most"))


def thresholds(sketch: DataFrame, language: str, source: str, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """One row per language and source: the map ``bounds`` from each signal to its ``least`` and ``most``.

    Groups of fewer than ``least_texts`` texts take the bounds of their language, or else of all texts.
    """
    own, wider, widest = (_bounds(sketch, keys) for keys in ([language, source], [language], []))
    wider = wider.select(F.col(language).alias("_wide"), F.col("signal").alias("_signal"), F.struct("texts", "least", "most").alias("_wider"))
    widest = widest.select(F.col("signal").alias("_any"), F.struct("texts", "least", "most").alias("_widest"))
    rows = own.join(wider, F.col(language).eqNullSafe(F.col("_wide")) & (F.col("signal") == F.col("_signal")))
    rows = rows.join(widest, F.col("signal") == F.col("_any"))
    chosen = F.when(F.col("texts") >= least_texts, F.struct("texts", "least", "most")).when(
        F.col("_wider.texts") >= least_texts, F.col("_wider")).otherwise(F.col("_widest"))
    return rows.groupBy(F.col(language).alias("_of_language"), F.col(source).alias("_of_source")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("signal"), chosen))).alias("bounds"))


def judge(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
          carry: list[str] | None = None, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """The columns ``carry`` of every row (default: all), the struct ``quality`` and ``kept``.

    A text is kept if it passes the base rules and every signal lies within the
    bounds of its language and source. Below ``least_texts`` texts that pass the
    base rules, a source says too little about itself and goes by its language,
    and a language by the whole table. Null languages and sources are groups
    like any other. Texts are measured whole. Repeated rows are judged alike.
    Columns named ``quality`` or ``kept`` are replaced, and others may have any
    name. The measured rows are
    written once to the checkpoint folder, as thresholds need them all first.
    """
    spark = docs.sparkSession
    carry = [c for c in (carry or docs.columns) if c.lower() not in ("quality", "kept")]
    rows = docs.select(*[F.col(f"`{c}`").alias(f"carried_{k}") for k, c in enumerate(carry)], F.col(text).alias("_text"), F.col(language).alias("_language"), F.col(source).alias("_source"),
                       F.xxhash64(text).alias("_digest"))
    folder = scratch_path(spark, "quality")
    with_signals(rows, "_text").drop("_text").write.option("compression", "zstd").parquet(folder)
    scored = spark.read.parquet(folder)
    bounds = thresholds(sketches(scored, ["_language", "_source"]), "_language", "_source", least_texts)
    joined = scored.join(bounds, F.col("_language").eqNullSafe(F.col("_of_language")) & F.col("_source").eqNullSafe(F.col("_of_source")), "left")
    inside = [value.between(F.col("bounds")[name]["least"], F.col("bounds")[name]["most"]) for name, value in _signals().items()]
    kept = ~F.col("quality.base_failed") & F.coalesce(reduce(lambda a, b: a & b, inside), F.lit(True))
    return joined.select(*[f"carried_{k}" for k in range(len(carry))], "quality", kept.alias("kept")).toDF(*carry, "quality", "kept")
