"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in column expression, so texts stay in the JVM.
Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "with",
    "der", "die", "das", "und", "in", "zu", "den", "mit", "von", "für",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "est",
    "el", "los", "las", "que", "y", "del", "se", "por", "con", "para",
)

# Measure, least and greatest value that a kept text may have.
THRESHOLDS = (
    ("mean_word_length", 2.0, 20.0),
    ("symbols_per_word", 0.0, 0.1),
    ("stop_word_share", 0.02, 1.0),
    ("repeated_line_share", 0.0, 0.5),
    ("bullet_line_share", 0.0, 0.9),
    ("ellipsis_line_share", 0.0, 0.3),
)


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole``, 0 where ``whole`` is 0."""
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def covered(pairs: Column) -> Column:
    """Words inside any of the three-word windows of ``pairs`` (hash, place;
    in hash order) whose hash a neighbour shares."""
    def shared(pair: Column, i: Column) -> Column:
        # get() gives null outside the array, and null never equals.
        return F.coalesce(F.get(pairs, i - 1)["h"] == pair["h"], F.lit(False)) | F.coalesce(F.get(pairs, i + 1)["h"] == pair["h"], F.lit(False))

    places = F.sort_array(F.transform(F.filter(pairs, shared), lambda p: p["i"]))

    def extend(state: Column, i: Column) -> Column:
        return F.struct((i + 3).alias("end"), (state["n"] + i + 3 - F.greatest(i, state["end"])).alias("n"))

    return F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), extend, lambda s: s["n"])


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``df``) and the measures of its ``text``.

    A null text measures like an empty one: no words and all ratios 0.
    """
    whole = F.coalesce(df[text], F.lit(""))
    words = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), whole.alias("whole"),
                      F.array_remove(F.split(whole, SPACE), "").alias("words"),
                      F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"))
    n = F.size("words")
    windows = F.when(n >= 3, F.transform(F.slice("words", 1, F.greatest(n - 2, F.lit(0))),
                                         lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))))
    hashed = words.withColumn("windows", windows)
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    paired = hashed.withColumn("pairs", F.when(some, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    n_lines = F.size("lines")
    return paired.select(
        "row",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("whole", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (n_lines - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered(F.col("pairs")), F.lit(0)).cast("long").alias("n_repeat_words"),
        n_lines.alias("n_lines"),
        F.size(F.filter("words", lambda w: w.isin(*dict.fromkeys(STOP_WORDS)))).alias("n_stop_words"),
        F.size(F.filter("lines", lambda line: line.rlike(r"^\s*[-*•]"))).alias("n_bullet_lines"),
        F.size(F.filter("lines", lambda line: line.rlike(r"(\.\.\.|…)\s*$"))).alias("n_ellipsis_lines"),
    )


def judge(measured: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """``measured`` with ``base_failed`` (too short or mostly repeated) and
    ``kept`` (every threshold holds as well)."""
    words, lines = F.col("n_words"), F.col("n_lines")
    shares = {
        "mean_word_length": ratio(F.col("word_chars"), words),
        "symbols_per_word": ratio(F.col("n_symbols"), words),
        "stop_word_share": ratio(F.col("n_stop_words"), words),
        "repeated_line_share": ratio(F.col("n_dup_lines"), lines),
        "bullet_line_share": ratio(F.col("n_bullet_lines"), lines),
        "ellipsis_line_share": ratio(F.col("n_ellipsis_lines"), lines),
    }
    passed = reduce(and_, (shares[name].between(low, high) for name, low, high in thresholds))
    failed = (words < 50) | (100 * F.col("n_repeat_words") > 50 * words)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & passed)


def keep_good(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text passes all rules.

    A filter on the verdict would be pushed below the steps that share their
    results, and so repeat them for every word; a generator stays above them.
    """
    return judge(measure(df, text)).select(F.inline(F.when(F.col("kept"), F.array("row"))))
