"""Aligning the tokens of two tokenizers, and counting which tokens end together.

Both tokenizers cut the same bytes, so the ends of their tokens are two ascending lists. The merge
of these lists is divided along its diagonals: a binary search on each finds where both lists are
to be cut, which gives pieces of equal work however long single texts are. Each piece reports the
ends that both lists share, and the shared ends of all pieces in a row bound the groups of tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.session import cut_lineage, run_store
from assetlens.sources.tables import read_table

#: Token ends of both lists that one piece of the merge handles.
PIECE_ENDS = 1 << 16
#: Characters whose tokens are merged at a time, from many short texts or a part of a long one.
BLOCK_CHARS = 1 << 20
#: Id pairs whose counts are sent to all tasks at most; rarer pairs are joined by a shuffle.
SHARED_PAIRS = 1_000_000
#: How byte_bpe_50k.tiktoken and its JSON form split texts into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LINKS = "n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>"


def byte_level_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Visible Latin characters stand for themselves; the other bytes follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizers:
    """The two tokenizers, from a byte-level BPE file (JSON) and a sentencepiece model; loaded once in each process."""

    byte_file: str
    piece_file: str

    def __getstate__(self) -> dict:
        return {"byte_file": self.byte_file, "piece_file": self.piece_file}

    @cached_property
    def byte_bpe(self) -> tuple[tiktoken.Encoding, list[bytes]]:
        with open(self.byte_file, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["id"] for t in content["added_tokens"]}
        byte = byte_level_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens

    @cached_property
    def piece_bpe(self) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
        model = sentencepiece.SentencePieceProcessor(model_file=self.piece_file)
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        return model, [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids by both tokenizers of a text that begins with a space; None if either changes its bytes."""
        whole = text.encode()
        (first, first_tokens), (second, second_tokens) = self.byte_bpe, self.piece_bpe
        a, b = first.encode_ordinary(text), second.encode(text[1:])  # the second adds the space itself
        if b"".join(map(first_tokens.__getitem__, a)) != whole or b"".join(map(second_tokens.__getitem__, b)) != whole:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each token; never 0 for a token that an encoding gives."""
        return tuple(np.array([len(t) for t in tokens]) for tokens in (self.byte_bpe[1], self.piece_bpe[1]))

    @cached_property
    def labels(self) -> list[str]:
        """Each id as text with the sign that follows it: a comma inside a group, else | or ;. First ids come first."""
        first, second = self.sizes
        return [f"{i}{c}" for i in range(len(first)) for c in ",|"] + [f"{i}{c}" for i in range(len(second)) for c in ",;"]


def text_parts(text: str, chars: int = BLOCK_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``chars`` characters, cut before a space that follows a visible character.

    No token of either tokenizer reaches over such a place.
    """
    start, end = 0, chars
    # A last space stays with the word before it.
    while 0 < (end := text.find(" ", end)) < len(text) - 1:
        if text[end - 1].isspace() or text[end - 1] == "▁":
            end += 1
            continue
        yield text[start:end]
        start, end = end, end + chars
    yield text[start:]


def merge_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two ascending arrays so that each pair of slices holds ``work`` entries (the last fewer).

    All entries before a cut are smaller than all entries after it, except that equal entries are
    never parted. The binary searches of all diagonals advance together.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        # The entry of a at the middle belongs before the cut if it is at most b's entry across the diagonal.
        before = np.zeros(len(low), bool)
        before[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    i, j = low, diagonals - low
    parted = (i > 0) & (j < len(b))
    parted[parted] = a[i[parted] - 1] == b[j[parted]]
    return i, j + parted


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the entries that both ascending arrays hold."""
    cuts_a, cuts_b = merge_cuts(a, b, work)
    in_a, in_b = [], []
    for i, past_i, j, past_j in zip(cuts_a[:-1], cuts_a[1:], cuts_b[:-1], cuts_b[1:]):
        _, at_a, at_b = np.intersect1d(a[i:past_i], b[j:past_j], assume_unique=True, return_indices=True)
        in_a.append(at_a + i)
        in_b.append(at_b + j)
    return np.concatenate([np.empty(0, np.int64), *in_a]), np.concatenate([np.empty(0, np.int64), *in_b])


@dataclass
class TextLinks:
    """What is known of one text's tokens so far."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: object = field(default_factory=hashlib.sha256)
    pairs: list[np.ndarray] = field(default_factory=list)

    def add(self, n_a: int, n_b: int, groups: str, pairs: np.ndarray) -> None:
        self.groups.update(((";" if self.n_groups else "") + groups).encode())
        self.pairs.append(pairs)
        self.n_a, self.n_b, self.n_groups = self.n_a + n_a, self.n_b + n_b, self.n_groups + len(pairs)


def link_parts(parts: list[tuple[TextLinks, np.ndarray, np.ndarray]], tokenizers: Tokenizers) -> None:
    """Merge the token ends of all ``parts`` as one text, and add to each text what its parts hold."""
    texts, ids_a, ids_b = zip(*parts)
    a, b = np.concatenate(ids_a), np.concatenate(ids_b)
    at_a, at_b = common_ends(np.cumsum(tokenizers.sizes[0][a]), np.cumsum(tokenizers.sizes[1][b]))
    signs_a, signs_b = 2 * a, 2 * b + 2 * len(tokenizers.sizes[0])
    signs_a[at_a] += 1
    signs_b[at_b] += 1
    # A token of a stands behind b's tokens of the groups before its own; one of b behind a's tokens up to its own group.
    sizes_a, sizes_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
    signs = np.empty(len(a) + len(b), np.int64)
    signs[np.arange(len(a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)] = signs_a
    signs[np.arange(len(b)) + np.repeat(np.cumsum(sizes_a), sizes_b)] = signs_b
    pairs, labels = b[at_b] << 32 | a[at_a], tokenizers.labels
    # A part ends with a token of both, so no group reaches over two parts.
    past_a = np.cumsum([len(x) for x in ids_a])
    groups = np.searchsorted(at_a, past_a)
    first = group = 0
    for text, own_a, own_b, past_group in zip(texts, ids_a, ids_b, groups.tolist()):
        past = first + len(own_a) + len(own_b)
        written = "".join([labels[i] for i in signs[first:past].tolist()])
        text.add(len(own_a), len(own_b), written[:-1], pairs[group:past_group])
        first, group = past, past_group


def link_texts(texts: Sequence[str | None], tokenizers: Tokenizers, block_chars: int = BLOCK_CHARS) -> list[TextLinks]:
    found, held, chars = [], [], 0
    for text in texts:
        links = TextLinks()
        for part in text_parts(" " + text, block_chars) if text else ():
            encoded = tokenizers.encode(part)
            if encoded is None:
                links = TextLinks()
                break
            held.append((links, *encoded))
            chars += len(part)
            if chars >= block_chars:
                link_parts(held, tokenizers)
                held, chars = [], 0
        found.append(links)
    if held:
        link_parts(held, tokenizers)
    return found


def linked(text: str, tokenizers: Tokenizers) -> Column:
    @F.arrow_udf(LINKS)
    def link(texts: pa.Array) -> pa.Array:
        rows = link_texts(texts.to_pylist(), tokenizers)
        pairs = [x for r in rows for x in r.pairs]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(r.n_groups for r in rows)]), pa.int32()), np.concatenate([np.empty(0, np.int64), *pairs]))
        counts = [pa.array([getattr(r, c) for r in rows], pa.int64()) for c in ("n_a", "n_b", "n_groups")]
        digests = pa.array([r.groups.hexdigest() if r.n_groups else "" for r in rows], pa.string())
        return pa.StructArray.from_arrays([*counts, digests, lists], names=["n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    return link(F.col(text))


def pair_counts(pairs: DataFrame) -> DataFrame:
    """How often each pair of ids is linked, and whether no other first id is linked more often with its second id."""
    counts = cut_lineage(pairs.groupBy("pair").agg(F.count("*").alias("count")))
    second = F.shiftright("pair", 32)
    highest = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    return counts.withColumn("second", second).join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_tokens(
    docs: DataFrame, tokenizers: Tokenizers, *, text: str = "text", keep: Sequence[str] = ("doc_id",), shared_pairs: int = SHARED_PAIRS
) -> DataFrame:
    """How the tokens of two tokenizers meet in each text: one row for each row of ``docs``, with its columns ``keep``.

    Columns: n_a and n_b (tokens), n_groups (stretches between ends that both share), n_links (pairs of
    tokens that end together, one for each group since no token is empty), n_best (links whose id pair is
    the most frequent one of its second id in all texts), count_sum (over the links, how often their id
    pair is linked in all texts) and groups_sha256, a digest of the ids group by group.

    Both tokenizers encode a space and the text. A null or empty text, and one that either tokenizer
    doesn't give back byte by byte, has zeros and an empty digest. Repeated rows count each time. Columns
    in ``keep`` must have other names than these.
    """
    folder = f"{run_store(docs.sparkSession, 'token-alignment')}/links"
    # Stored, because row numbers must not change between readings and encoding is dear. Texts stay behind.
    kept = docs.select(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"), linked(text, tokenizers).alias("found"))
    kept.select("kept", "row", "found.*").write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    links = rows.select("row", F.explode("pairs").alias("pair"))
    counts = cut_lineage(pair_counts(links))
    distinct = counts.count()
    # Frequent pairs go to the links. The others are many, but none of them has many links.
    floor = counts.approxQuantile("count", [1 - shared_pairs / distinct], 0.001)[0] if distinct > shared_pairs else 0
    met = links.join(F.broadcast(counts.where(F.col("count") > floor)), "pair")
    if floor:
        met = met.unionByName(links.join(counts.where(F.col("count") <= floor), "pair"))
    sums = met.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    summed = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return rows.drop("pairs").join(sums, "row", "left").select(
        "kept.*", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), *summed, "groups_sha256"
    )


def query_token_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How byte-level BPE and sentencepiece tokens meet in every document.

    ``tokenizer_dir`` holds byte_bpe_50k.json and piece_bpe_32k.model; by default TOKENIZER_DIR names it.
    """
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = Tokenizers(os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizers)
