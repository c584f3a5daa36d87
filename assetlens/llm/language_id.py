"""Language identification with language-bitmask n-gram filters.

Each language has a set of characteristic letter trigrams. All sets live in one bit-sliced Bloom
filter: a slot holds one bit per language, so reading the slots of a trigram and combining them
with AND returns all languages that contain it at once. A text's language is the one whose
count of contained trigrams, less those expected from false positives, is highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.frames import free_name, held_out, text_blocks, text_parts
from assetlens.session import cut_lineage
from assetlens.sources.tables import read_table

#: Labelled texts that the filters of one language are learned from, about.
TEXTS_PER_LANGUAGE = 4_000
#: A trigram belongs to a language if it makes up this share of the language's trigrams ...
LEAST_SHARE = 1e-5
#: ... and this part of its share in the language that uses it most.
LEAST_OF_BEST = 0.3
#: Odd multipliers of the filter's hash functions.
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Languages of one filter: the bits of a slot.
SLOT_LANGUAGES = 64
UNKNOWN = "und"


@cache
def letter_table() -> np.ndarray:
    """For each code point: is it a letter?"""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def text_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed trigrams around every letter of ``texts`` in lower case, and where each text's begin.

    Whatever is no letter counts as a space, and a text begins and ends with one, so that
    trigrams tell the first and last letters of words. The second array has one more entry
    than ``texts``: text ``i`` has the trigrams from its entry up to the next.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letters = letter_table()[codes]
    codes = np.where(letters, codes, 0x20)
    packed = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
    middle = letters[1:-1]
    past = np.concatenate([[0], np.cumsum(middle)])
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lowered])])
    return packed[middle], past[np.minimum(starts, len(past) - 1)]


@dataclass
class LanguageFilters:
    """Bloom filters of up to 64 languages, sliced so that one slot answers for all of them."""

    languages: list[str]
    slots: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def build(cls, languages: list[str], trigrams: list[np.ndarray]) -> LanguageFilters:
        bits = max(12, int(np.ceil(np.log2(16 * max(1, *map(len, trigrams))))))
        width = next(w for w in (8, 16, 32, 64) if len(languages) <= w)
        slots = np.zeros(1 << bits, f"uint{width}")
        for i, grams in enumerate(trigrams):
            for factor in HASHES:
                slots[slot_of(grams, factor, bits)] |= slots.dtype.type(1 << i)
        filled = np.array([np.count_nonzero(slots >> slots.dtype.type(i) & slots.dtype.type(1)) for i in range(len(languages))])
        return cls(languages, slots, (filled / len(slots)) ** len(HASHES))

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each trigram, the languages that contain it, as bits."""
        bits = len(self.slots).bit_length() - 1
        found = self.slots[slot_of(grams, HASHES[0], bits)]
        for factor in HASHES[1:]:
            found = found & self.slots[slot_of(grams, factor, bits)]
        return found

    def hits(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Trigrams of each text (rows) that the filter finds in each language (columns)."""
        found = self.containing(grams)
        out = np.empty((len(bounds) - 1, len(self.languages)), np.int64)
        for i in range(len(self.languages)):
            ones = np.concatenate([[0], np.cumsum(found >> found.dtype.type(i) & found.dtype.type(1), dtype=np.int64)])
            out[:, i] = np.diff(ones[bounds])
        return out


def count_in_languages(filters: list[LanguageFilters], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams of each text in each language, corrected for false positives, and all its trigrams.

    Long texts are read in parts, so memory depends on the longest word, not on the longest text.
    """
    whole = [text_parts(t) for t in texts]
    parts = [p for t in whole for p in t]
    hits, totals = [], []
    for block in text_blocks(parts):
        grams, bounds = text_trigrams(parts[block])
        hits.append(np.concatenate([f.hits(grams, bounds) for f in filters], axis=1))
        totals.append(np.diff(bounds))
    firsts = np.cumsum([0, *map(len, whole)])[:-1]
    hits, totals = (np.add.reduceat(np.concatenate(x), firsts) for x in (hits, totals))
    rates = np.concatenate([f.false_rates for f in filters])
    return np.maximum(0, (hits - totals[:, None] * rates) / (1 - np.minimum(rates, 0.999))), totals


def slot_of(grams: np.ndarray, factor: int, bits: int) -> np.ndarray:
    mixed = grams.astype(np.uint64) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - bits)).astype(np.int64)


def fit_language_filters(
    labelled: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    least_share: float = LEAST_SHARE,
    least_of_best: float = LEAST_OF_BEST,
) -> list[LanguageFilters]:
    """Learn the filters from about ``texts_per_language`` whole texts of each label.

    The texts of a label are chosen by a hash of ``key``. Rows without a label or text teach
    nothing. The driver receives the trigrams above ``least_share`` only, of which a language
    can have 1 / ``least_share`` at most.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in usable.groupBy(lang).count().collect()}
    if not sizes:
        return []
    shares = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, texts_per_language / n)])
    part = F.pmod(F.xxhash64(key), F.lit(1_000_000)) < shares[F.col(lang)] * 1_000_000

    def count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                texts = [part for text in rows["text"] for part in text_parts(text)]
                for block in text_blocks(texts):
                    grams, counts = np.unique(text_trigrams(texts[block])[0], return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": grams, "uses": counts})

    counted = (
        usable.where(part)
        .select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        .mapInPandas(count_trigrams, "lang string, gram long, uses long")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    counted = cut_to_common(counted, least_share)
    top = counted.groupby("gram")["share"].transform("max")
    own = counted[counted["share"] >= least_of_best * top]
    grams = {name: rows["gram"].to_numpy() for name, rows in own.groupby("lang")}
    # Languages with more texts come first and win ties.
    names = sorted(sizes, key=lambda name: (-sizes[name], name))
    parts = [names[i : i + SLOT_LANGUAGES] for i in range(0, len(names), SLOT_LANGUAGES)]
    return [LanguageFilters.build(p, [grams.get(n, np.empty(0, np.int64)) for n in p]) for p in parts]


def cut_to_common(counted: DataFrame, least_share: float) -> pd.DataFrame:
    """Trigrams that make up ``least_share`` of their language's or more."""
    counted = cut_lineage(counted)
    totals = {r[0]: r[1] for r in counted.groupBy("lang").agg(F.sum("uses")).collect()}
    if not totals:
        return pd.DataFrame({"lang": [], "gram": [], "share": []})
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])[F.col("lang")]
    shares = counted.withColumn("share", F.col("uses") / total)
    return shares.where(F.col("share") >= least_share).select("lang", "gram", "share").toPandas()


def with_language(docs: DataFrame, filters: list[LanguageFilters], *, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: lang (a learned label) and score.

    The score is the part of the text's trigrams that the language contains. A text that is null
    or has no letter is ``und`` with score 0, as is every text if no language was learned.
    Equal counts go to the language with more labelled texts. No row moves between tasks.
    Any column called ``into`` before is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    names = [name for f in filters for name in f.languages]

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        whole = [t or "" for t in texts]
        langs, scores = [UNKNOWN] * len(whole), np.zeros(len(whole))
        if names and whole:
            counts, totals = count_in_languages(shared.value, whole)
            best = counts.argmax(axis=1)
            for i in np.flatnonzero(totals):
                langs[i] = names[best[i]]
                scores[i] = min(1.0, counts[i, best[i]] / totals[i])
        return pd.DataFrame({"lang": langs, "score": scores})

    return docs.withColumn(into, identify(F.col(text)))


def query_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by filters learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    filters = fit_language_filters(docs.where(~held_out()))
    return with_language(docs.drop("lang"), filters, into="language").select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def drop_unidentified(docs: DataFrame, filters: list[LanguageFilters], least_score: float) -> DataFrame:
    """The documents whose text is in one of the learned languages with ``least_score`` or more."""
    found = free_name(docs, "language")
    known = (F.col(found)["lang"] != UNKNOWN) & (F.col(found)["score"] >= least_score)
    return with_language(docs, filters, into=found).where(known).drop(found)
