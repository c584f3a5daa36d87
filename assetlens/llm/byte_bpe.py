"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split into pieces without a regular expression. Each code point gets a class; a small
automaton over classes says where a piece begins. The automaton's transition functions form a
finite set that is closed under composition, so they are combined like numbers in a prefix
scan over many blocks of text at once. The pieces then go through a cache of merged tokens.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.frames import text_blocks, text_parts
from assetlens.sources.tables import read_table

#: Pieces whose tokens one Python process remembers.
CACHED_PIECES = 300_000
#: Longer pieces are rare and merged anew each time.
LONGEST_CACHED = 64

# Classes of code points. A white-space character is "last" if a non-space follows it: it
# doesn't belong to the white space before it. An apostrophe that begins 's, 't, 'm or 'd is
# SHORT, one that begins 're, 've or 'll is LONG.
LETTER, NUMBER, OTHER, SPACE, SPACE_LAST, WHITE, WHITE_LAST, SHORT, LONG = range(9)
CLASSES = 9
SYMBOLS = 2 * CLASSES
# States: the kind of piece that the last character belongs to. After SPACE_LAST any word can
# join; ONE_LEFT and TWO_LEFT wait for the letters of a contraction; ENDED follows them.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, JOINING, ONE_LEFT, TWO_LEFT, ENDED = range(8)
STATES = 8


def step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class ``kind``, and whether a piece begins with it."""
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return ENDED, False
    if kind in (SHORT, LONG):
        if state in (IN_OTHERS, JOINING):
            return IN_OTHERS, False
        return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
    if kind == SPACE_LAST:
        return JOINING, True
    if kind == WHITE_LAST:
        return ENDED, True
    if kind in (SPACE, WHITE):
        return IN_WHITE, state != IN_WHITE
    own = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}[kind]
    return own, state not in (own, JOINING)


@dataclass
class Automaton:
    """Tables over symbols: a class, or a class plus CLASSES where it begins a text."""

    after: np.ndarray  # state * SYMBOLS + symbol: the next state
    begins: np.ndarray  # state * SYMBOLS + symbol: does a piece begin?
    extended: np.ndarray  # function * SYMBOLS + symbol: the function of one more character
    leads: np.ndarray  # function, state: the state that the function leads to


@cache
def automaton() -> Automaton:
    """The tables, with all functions that any text can have as a transition; 0 is the identity."""
    states, symbols = range(STATES), range(SYMBOLS)
    taken = [[step(s, x) if x < CLASSES else (step(ENDED, x - CLASSES)[0], True) for x in symbols] for s in states]
    functions = {tuple(states): 0}
    extended = []
    waiting = list(functions)
    for function in waiting:
        for x in symbols:
            longer = tuple(taken[s][x][0] for s in function)
            if longer not in functions:
                functions[longer] = len(functions)
                waiting.append(longer)
            extended.append(functions[longer])
    after, begins = (np.array([[taken[s][x][k] for x in symbols] for s in states]).ravel() for k in (0, 1))
    return Automaton(after, begins, np.array(extended), np.array(list(functions)))


@cache
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE, WHITE or OTHER of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))[0]
        if category in "LN":
            kinds[code] = LETTER if category == "L" else NUMBER
    # Unicode's White_Space property.
    kinds[[*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = WHITE
    kinds[0x20] = SPACE
    return kinds


def classify(codes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Class of each code point; ``last`` marks those that end a text."""
    kinds = code_point_classes()[codes]
    white = (kinds == SPACE) | (kinds == WHITE)
    kinds[:-1][white[:-1] & ~white[1:] & ~last[:-1]] += 1
    quotes = np.flatnonzero((codes == ord("'")) & ~last)
    second = codes[quotes + 1]
    kinds[quotes[np.isin(second, [ord(c) for c in "stmd"])]] = SHORT
    quotes = quotes[~last[quotes + 1]]
    second, third = codes[quotes + 1], codes[quotes + 2]
    for one, two in ("re", "ve", "ll"):
        kinds[quotes[(second == ord(one)) & (third == ord(two))]] = LONG
    return kinds


def scan_begins(symbols: np.ndarray, width: int = 256) -> np.ndarray:
    """Whether a piece begins with each character: a prefix scan over transition functions.

    The text is laid out in rows of ``width``. A walk over the columns composes the function of
    every row at once, whatever state it begins in. Applied one after another, those functions
    give each row's first state, from which a second walk over the columns sets out.
    """
    tables, rows = automaton(), -(-len(symbols) // width)
    columns = np.zeros(rows * width, np.int64)
    columns[: len(symbols)] = symbols
    columns = np.ascontiguousarray(columns.reshape(rows, width).T)
    functions = np.zeros(rows, np.int64)
    for column in columns:
        functions = tables.extended.take(functions * SYMBOLS + column)
    states = np.full(rows, ENDED)
    for row in range(1, rows):
        states[row] = tables.leads[functions[row - 1], states[row - 1]]
    begins = np.empty((width, rows), bool)
    for i, column in enumerate(columns):
        at = states * SYMBOLS + column
        begins[i] = tables.begins.take(at)
        states = tables.after.take(at)
    return begins.T.reshape(-1)[: len(symbols)]


def piece_starts(texts: list[str]) -> np.ndarray:
    """Where pieces begin, counted in code points over all ``texts`` one after another."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.int64)
    lengths = np.array([len(t) for t in texts])
    past = np.cumsum(lengths)[lengths > 0]
    last = np.zeros(len(codes), bool)
    last[past - 1] = True
    first = np.concatenate([[True], last[:-1]])
    return np.flatnonzero(scan_begins(classify(codes, last) + CLASSES * first))


class MergedPieces(dict):
    """Token ids of pieces as packed 32-bit numbers, merged on first use and then remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        # The library's own split takes a piece whole, so it only merges byte pairs.
        self.merge = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merge(piece), np.int32).tobytes()
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Vocabulary:
    """Tokens by rank, and a cache of the pieces that were merged before.

    It is sent to the executors once; each Python process there builds its own cache.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    @cached_property
    def token_sizes(self) -> np.ndarray:
        sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        sizes[list(self.ranks.values())] = [len(t) for t in self.ranks]
        return sizes

    @cached_property
    def merged(self) -> MergedPieces:
        return MergedPieces(self.ranks)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text. Long texts are scanned in parts: a piece always begins where they are cut."""
        whole = [text_parts(t) for t in texts]
        encoded = self.encode_parts([p for t in whole for p in t])
        for parts in whole:
            found = list(islice(encoded, len(parts)))
            yield found[0] if len(found) == 1 else np.concatenate(found)

    def encode_parts(self, texts: list[str]) -> Iterator[np.ndarray]:
        merged = self.merged
        for block in text_blocks(texts):
            part = texts[block]
            starts, past = piece_starts(part), np.cumsum([len(t) for t in part])
            cuts = np.searchsorted(starts, np.concatenate([[0], past]))
            for i, text in enumerate(part):
                bounds = [*(starts[cuts[i] : cuts[i + 1]] - (past[i] - len(text))).tolist(), len(text)]
                yield np.frombuffer(b"".join([merged[text[a:b]] for a, b in pairwise(bounds)]), np.int32)


def read_vocabulary(path: str) -> Vocabulary:
    """From a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token})


def with_tokens(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with a struct column ``into``: token ids, and the byte of the text where each begins.

    Null counts as empty text, which has no tokens. Nothing in a text is a special token.
    Any column called ``into`` before is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("ids array<int>, offsets array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = list(shared.value.encode([t or "" for t in texts.to_pylist()]))
        bounds = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        ids = np.concatenate([*found, np.empty(0, np.int32)])
        past = np.cumsum([0, *(shared.value.token_sizes[i].sum() for i in found)])[:-1]
        sizes = shared.value.token_sizes[ids]
        offsets = np.cumsum(sizes) - sizes - np.repeat(past, [len(i) for i in found])
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (ids, offsets)]
        return pa.StructArray.from_arrays(lists, names=["ids", "offsets"])

    return docs.withColumn(into, encode(F.col(text)))


def decoded(vocabulary: Vocabulary, ids: Column) -> Column:
    """The bytes that a column of token ids stands for; null for null."""
    tokens = {rank: token.hex() for token, rank in vocabulary.ranks.items()}
    # One constant, which the optimizer turns into an array once.
    table = F.split(F.lit(" ".join(tokens.get(i, "") for i in range(max(tokens) + 1))), " ")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def query_byte_bpe(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    ``rank_file`` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(rank_file or default_ranks())
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    ids = F.col("tokens.ids")
    return with_tokens(docs, vocabulary).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded(vocabulary, ids), 256).alias("decoded_sha256"),
    )


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
