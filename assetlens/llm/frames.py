"""Small helpers that the corpus operators share."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of text that one round of vectorised work holds in memory at a time.
BLOCK_CHARS = 1_000_000
WORD_END = re.compile(r"\S[ \t\n]")


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that ``df`` does not use yet (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_blocks(texts: Sequence[str], chars: int = BLOCK_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``chars`` characters; a longer text is alone."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def text_parts(text: str, chars: int = BLOCK_CHARS) -> list[str]:
    """``text`` cut into parts of ``chars`` characters or a little more, always between a word and white space.

    A longer run without a space, tab or line feed stays whole.
    """
    parts, start = [], 0
    while len(text) - start > chars and (end := WORD_END.search(text, start + chars - 1)):
        parts.append(text[start : end.start() + 1])
        start = end.start() + 1
    return [*parts, text[start:]]


def share_by_hash(key: Column, share: float) -> Column:
    """True for about ``share`` of the keys, the same ones on every run."""
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.lit(int(min(1.0, share) * 1_000_000))


def held_out(key: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """True for the rows that are kept from training: one fold by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
