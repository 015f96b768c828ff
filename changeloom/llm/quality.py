"""Quality rules for texts, measured and judged in one projection of built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Words of a window that counts as repeated if it occurs twice (hashed in three doublings).
WINDOW = 8

#: Common function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "and", "of", "to", "in", "a", "is", "that", "it", "for", "was", "with", "be", "on", "as", "by", "this",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "que", "qui", "est", "pour", "dans", "pas", "au",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "zu", "den", "von", "mit", "auf", "im", "sich",
    "el", "los", "las", "y", "no", "se", "por", "con", "del", "lo", "su", "para", "es", "al", "como",
]

#: Rules of the verdict: a measure must lie between the two bounds (None: open).
THRESHOLDS = [
    ("n_words", 20, None),
    ("mean_word_chars", 2, 14),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.4),
    ("repeat_word_ratio", None, 0.3),
]


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _join_neighbours(hashes: str, apart: int) -> Column:
    return F.transform(hashes, lambda h, k: F.xxhash64(h, F.get(hashes, k + apart)))


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows found twice or more, from the hash of the window at each word."""
    def covered(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda x, k: (F.get(pairs, k - 1)["hash"] == x["hash"])
                         | (F.get(pairs, k + 1)["hash"] == x["hash"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            F.array_sort(F.transform(twice, lambda x: x["at"])), start,
            lambda done, at: F.struct((at + WINDOW).alias("end"),
                                      (done["n"] + F.least(F.lit(WINDOW), at + WINDOW - done["end"])).alias("n")),
            lambda done: done["n"])

    # A one-element array gives the sorted pairs a name, so they are sorted once.
    pairs = F.array(F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at")))))
    # Few texts repeat a window; only those pay for the sort.
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.transform(pairs, covered)[0]).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures that the thresholds name, and their counts, to ``docs`` under the column ``_measures``."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) != "")
    hashes = F.slice("_hash8", 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)))
    counted = docs.withColumn("_words", words).withColumn("_lines", lines)
    counted = counted.withColumn("_hash1", F.transform("_words", lambda w: F.xxhash64(w)))
    for n in (1, 2, 4):  # hashes of 2, 4, then 8 words: each joins two neighbours of the step before
        counted = counted.withColumn(f"_hash{2 * n}", _join_neighbours(f"_hash{n}", n))
    counted = (counted.withColumn("_hashes", hashes)
               .withColumn("_repeated", _repeated_words(F.col("_hashes"))))
    n, lines = F.size("_words"), F.size("_lines")
    word_chars = F.length(_without(text, SPACES))
    symbols = F.length(text) - F.length(_without(text, SYMBOLS))
    dup_lines = lines - F.size(F.array_distinct("_lines"))
    stops = F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS + [w.capitalize() for w in STOP_WORDS])))
    measures = {
        "n_words": n, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": F.col("_repeated"), "mean_word_chars": F.try_divide(word_chars, n),
        "symbol_ratio": F.try_divide(symbols, word_chars), "stop_word_ratio": F.try_divide(stops, n),
        "dup_line_ratio": F.try_divide(dup_lines, lines), "repeat_word_ratio": F.try_divide(F.col("_repeated"), n),
    }
    # A filter on the measures stays above the generator, so they are not computed again for it.
    measured = F.struct(*[c.alias(name) for name, c in measures.items()])
    return counted.select(*[docs[c] for c in docs.columns], F.explode(F.array(measured)).alias("_measures"))


def verdict(measures: Column, thresholds: list[tuple] = THRESHOLDS) -> Column:
    """True where every measure lies within its bounds; a ratio without a base (no words) fails."""
    passes = F.lit(True)
    for name, low, high in thresholds:
        if low is not None:
            passes = passes & (measures[name] >= low)
        if high is not None:
            passes = passes & (measures[name] <= high)
    return F.coalesce(passes, F.lit(False))


def _failed(measures: Column) -> Column:
    return (measures["n_words"] < 20) | (100 * measures["n_repeat_words"] > 30 * measures["n_words"])


def judge_documents(docs: DataFrame, thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """Measure and judge every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines, n_repeat_words (words in repeated windows), base_failed (under 20
    words, or over 30 % of them in repeated windows) and kept. A null or blank
    text has no words and fails. Each row is judged alone, so repeated rows get
    equal verdicts, and an empty table gives an empty result.
    """
    m = F.col("_measures")
    counts = [m[c].cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                   "n_repeat_words")]
    return measure(docs.select("doc_id", "text")).select(
        "doc_id", *counts, _failed(m).alias("base_failed"), (~_failed(m) & verdict(m, thresholds)).alias("kept"))


def keep_good(docs: DataFrame, thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns as they were."""
    m = F.col("_measures")
    rows = docs.select(F.struct("*").alias("row"), "text")  # so that no column clashes with a measure's
    return measure(rows).filter(~_failed(m) & verdict(m, thresholds)).select("row.*")
