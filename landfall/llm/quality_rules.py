"""Quality rules: surface statistics of a text, then a hashed n-gram likelihood ratio.

Two multinomials over hashed word unigrams and bigrams are estimated, one from
trusted documents and one from the whole raw corpus. A document's verdict is the
mean log ratio of its n-grams under the two: text that looks like the trusted
part scores about zero or more, text made of n-grams that the trusted part
hardly uses scores far below. The threshold is fixed, so equal texts always get
equal verdicts.

Everything is a built-in expression. The only state shared between documents is
one array of ``BUCKETS`` log ratios, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.text import SPACE_CHARACTERS, let, words

BUCKETS = 1 << 14
# Mean log ratio per n-gram below which a document is rejected.
MIN_LOG_RATIO = -0.08
# Pseudo-count a bucket: n-grams that neither side has seen often carry little evidence.
SMOOTHING = 10.0
MIN_WORDS = 50
MAX_REPEATED_SHARE = 50
SYMBOLS = r"#*$%&|<>"


def word_hashes(tokens: Column) -> Column:
    """64-bit hash of each word; n-grams of any length are hashed from these."""
    return F.transform(tokens, lambda w: F.xxhash64(w))


def ngram_buckets(hashes: Column, buckets: int = BUCKETS) -> Column:
    """Bucket numbers of every word and of every pair of neighbouring words."""
    def bucket(h: Column) -> Column:
        return F.pmod(h, F.lit(buckets)).cast("int")

    return let(hashes, lambda h: F.concat(
        F.transform(h, lambda x: bucket(x)),
        F.transform(F.slice(h, F.lit(2), F.size(h)), lambda x, i: bucket(F.xxhash64(F.get(h, i), x)))))


def log_ratios(docs: DataFrame, trusted: Column, buckets: int = BUCKETS, smoothing: float = SMOOTHING) -> DataFrame:
    """One row with ``ratios``: the log of trusted over raw probability for each bucket.

    ``trusted`` marks the documents of the trusted side; all documents count for
    the raw side. With no trusted document the ratios are all zero.
    """
    grams = docs.select(F.coalesce(trusted, F.lit(False)).cast("long").alias("good"),
                        F.explode(ngram_buckets(word_hashes(words(F.col("text"))), buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.sum("good").alias("good"))
    dense = (docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
             .join(counts, "bucket", "left").fillna(0, ["raw", "good"]))
    gathered = dense.agg(F.sum("raw").alias("all_raw"), F.sum("good").alias("all_good"),
                         F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("cells"))
    # The trusted side is smoothed with the raw distribution, so a bucket it lacks counts against a text only
    # as far as the raw corpus has shown it often enough to expect it there.
    expected = F.col("all_good") / F.col("all_raw")
    ratio = F.transform("cells", lambda c: F.when(F.col("all_good") == 0, F.lit(0.0)).otherwise(
        F.log((c["good"] + F.lit(smoothing)) / (c["raw"] * expected + F.lit(smoothing)))))
    return gathered.select(ratio.alias("ratios"))


def mean_log_ratio(hashes: Column, ratios: Column, buckets: int = BUCKETS) -> Column:
    """Length-normalised log ratio of a text, given its word hashes; 0 for a text without words."""
    return let(ngram_buckets(hashes, buckets), lambda grams: F.when(F.size(grams) == 0, F.lit(0.0)).otherwise(
        F.aggregate(grams, F.lit(0.0), lambda total, b: total + F.get(ratios, b)) / F.size(grams)))


def repeated_words(hashes: Column) -> Column:
    """Words inside a window of three words that the text holds at least twice, the first time included.

    Most texts repeat no window, which a hash set shows in one pass. In the
    others, windows are sorted so that equal ones stand side by side.
    """
    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda p, i: F.least(F.lit(3), F.get(starts, i + 1) - p)),
                           F.lit(0).cast("long"), lambda total, x: total + x)

    def starts(windows: Column) -> Column:
        placed = F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("start")))
        return let(F.sort_array(placed), lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: (
            x["window"] == F.get(s, i - 1)["window"]) | (x["window"] == F.get(s, i + 1)["window"])), lambda x: x["start"])))

    windows = let(hashes, lambda h: F.transform(
        F.slice(h, F.lit(3), F.size(h)), lambda x, i: F.xxhash64(F.get(h, i), F.get(h, i + 1), x)))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
        let(starts(w), covered)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE_CHARACTERS))) > 0)
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def judged(docs: DataFrame, trusted: Column, min_log_ratio: float = MIN_LOG_RATIO,
           reference: DataFrame | None = None) -> DataFrame:
    """``docs`` with its surface statistics, ``log_ratio``, ``base_failed`` and ``kept``, one row per input row.

    Needs a column ``text``; other columns pass through, and ones named like an
    added column are replaced. Null and blank texts have no words and fail the
    base rules. The n-gram table comes from ``reference`` (default: ``docs``),
    on which ``trusted`` is evaluated.
    """
    source = docs if reference is None else reference
    ratios = log_ratios(source, trusted).scalar()
    statistics = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "_words")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(F.coalesce("text", F.lit("")), f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("_hashes")).alias("n_repeat_words"),
        mean_log_ratio(F.col("_hashes"), F.col("_ratios")).alias("log_ratio"))
    # The ratios come last: the optimizer then reads them in place instead of copying them into every row.
    out = (docs.withColumn("_words", words(F.col("text"))).withColumn("_hashes", word_hashes(F.col("_words")))
           .withColumn("_ratios", ratios).withColumn("_stats", statistics))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio")
    out = out.withColumns({n: F.col(f"_stats.{n}") for n in names}).drop("_words", "_ratios", "_hashes", "_stats")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return (out.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)))
