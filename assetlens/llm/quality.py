"""Quality rules: plain text statistics, then a likelihood ratio against a trusted corpus.

Word n-grams are hashed into buckets. Two multinomials over the buckets are counted, one on texts
known to be good and one on the whole corpus. The mean log-likelihood ratio of a text's n-grams
says which of the two it resembles, whatever its length; one threshold decides for every text.
Ratios shift with the size of the corpus, so the threshold comes from trusted texts that were not
counted.
Everything is an expression of built-in functions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.frames import held_out
from assetlens.operators.joins import bounded_broadcast
from assetlens.sources.tables import read_table

WHITE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: With few buckets, frequent n-grams of good and of bad texts share them and cancel out.
BUCKETS = 262_144
#: Share of the uncounted trusted texts that may fall below the threshold.
TRUSTED_BELOW = 0.005
#: The threshold is one of so many steps per unit, so that finding it takes no more memory for more texts.
RATIO_STEPS = 10_000
#: Mean log-likelihood ratio per n-gram from which a text is kept, if no trusted text can tell.
LEAST_RATIO = -0.12


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def word_hashes(words: Column) -> Column:
    """One number for each word, so that n-grams combine numbers instead of strings."""
    return F.transform(words, lambda w: F.xxhash64(w))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that the text holds twice or more.

    ``words`` has the words' hashes.
    """

    def covered(starts: Column) -> Column:
        # A window adds the words up to the next one's start, or all of its own.
        following = F.transform(starts, lambda s, i: F.coalesce(F.get(starts, i + 1) - s, F.lit(window)))
        return F.aggregate(following, F.lit(0), lambda total, step: total + F.least(step, F.lit(window)))

    def repeated_starts(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(other["hash"] == x["hash"], F.lit(False))
        again = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
        return F.sort_array(F.transform(again, lambda x: x["start"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        repeats = named(ordered, lambda o: named(repeated_starts(o), covered))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(repeats)

    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(named(hashes, count)).cast("long")


def gram_buckets(words: Column) -> Column:
    """Buckets of a text's words and of its pairs of neighbouring words, from the words' hashes."""
    bucket = lambda value: F.pmod(value, F.lit(BUCKETS)).cast("int")
    pairs = F.transform(F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: bucket(F.xxhash64(F.get(words, i), w)))
    return F.concat(F.transform(words, bucket), pairs)


def text_statistics(text: Column, ratios: list[float]) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and ratio."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    duplicates = named(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return named(
        words_of(text),
        lambda words: named(
            word_hashes(words),
            lambda hashes: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(whole, SYMBOLS, "")).cast("long").alias("n_symbols"),
                duplicates.cast("long").alias("n_dup_lines"),
                repeated_words(hashes).alias("n_repeat_words"),
                likelihood_ratio(hashes, ratios).alias("ratio"),
            ),
        ),
    )


def trusted_ids(trusted: DataFrame, key: str, apart: bool) -> DataFrame:
    """The different ids of ``trusted`` as trusted_id: one in five is ``apart`` and sets the threshold, the others are counted."""
    ids = trusted.select(F.col(key).alias("trusted_id")).where("trusted_id IS NOT NULL").distinct()
    return bounded_broadcast(ids.where(held_out("trusted_id") == apart))


def fit_bucket_ratios(docs: DataFrame, trusted: DataFrame, *, key: str = "doc_id", text: str = "text") -> list[float]:
    """Log-likelihood ratio of every bucket: trusted texts against the whole corpus.

    The corpus counts cover all of ``docs``, and the trusted ones all ids in ``trusted`` less those
    that ``fit_least_ratio`` needs. Without trusted texts all ratios are 0.
    """
    marked = docs.select(F.col(key).alias("own_id"), F.col(text).alias("text")).join(
        trusted_ids(trusted, key, apart=False), F.col("own_id") == F.col("trusted_id"), "left"
    )
    grams = marked.select("trusted_id", F.explode(named(word_hashes(words_of(F.col("text"))), gram_buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("trusted_id").alias("trusted")).toArrow()
    bucket, corpus, good = (counts[c].to_numpy() for c in ("bucket", "corpus", "trusted"))
    ratios = np.zeros(BUCKETS)
    if good.sum():
        # One n-gram more on both sides, so that rare buckets say little.
        ratios[bucket] = np.log((good + 1) / (corpus * (good.sum() / corpus.sum()) + 1))
    return ratios.tolist()


def fit_least_ratio(
    docs: DataFrame, trusted: DataFrame, ratios: list[float], *, key: str = "doc_id", text: str = "text"
) -> float:
    """The ratio that all but ``TRUSTED_BELOW`` of the uncounted trusted texts reach.

    ``trusted`` is what ``ratios`` were fitted with. Texts that fail the base rules don't take part.
    """
    part = trusted_ids(trusted, key, apart=True)
    own = docs.select(F.col(key).alias("own_id"), F.col(text).alias("text")).join(part, F.col("own_id") == F.col("trusted_id"))
    passed = F.when(~F.col("quality.base_failed"), F.floor(F.col("quality.ratio") * RATIO_STEPS) / RATIO_STEPS)
    least = with_quality(own, ratios).agg(F.percentile(passed, F.lit(TRUSTED_BELOW))).first()[0]
    return LEAST_RATIO if least is None else least


def likelihood_ratio(words: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a text's n-grams, from its words' hashes; 0 without words."""
    # One constant, which the optimizer turns into an array once.
    table = F.split(F.lit(" ".join(f"{r:.4f}" for r in ratios)), " ").cast("array<double>")
    total = F.aggregate(gram_buckets(words), F.lit(0.0), lambda t, b: t + F.get(table, b))
    return total / F.greatest(2 * F.size(words) - 1, F.lit(1))


def with_quality(docs: DataFrame, ratios: list[float], *, text: str = "text", into: str = "quality", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with a struct column ``into``: statistics, base_failed, ratio and kept.

    A text fails the base rules with fewer than 20 words, or if over 30 % of its words lie in
    repeated windows; null counts as a text without words. Others are kept if their ratio is at
    least ``least_ratio``. Any column called ``into`` before is replaced.
    """

    def verdict(s: Column) -> Column:
        failed = (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > MOST_REPEATED_PERCENT * s["n_words"])
        fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        kept = ~failed & (s["ratio"] >= least_ratio)
        return F.struct(*(s[f].alias(f) for f in fields), failed.alias("base_failed"), s["ratio"].alias("ratio"), kept.alias("kept"))

    return docs.withColumn(into, named(text_statistics(F.col(text), ratios), verdict))


def query_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict on every document, with the labelled good ones as trusted."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    trusted = read_table(spark, folder, "labels", ["doc_id", "quality"]).where("quality = 1")
    ratios = fit_bucket_ratios(docs, trusted)
    return with_quality(docs, ratios, least_ratio=fit_least_ratio(docs, trusted, ratios)).select("doc_id", "quality.*")
