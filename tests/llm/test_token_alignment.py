"""Token alignment against a walk over both token lists with the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from assetlens.llm import token_alignment as ta
from assetlens.sources.tables import read_table
from tests.conftest import data_dir

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def libraries():
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def aligned_by_rule(docs, libraries):
    """Every document's figures, token by token."""
    first, second = libraries
    byte = ta.byte_level_characters()
    groups_of = []
    for _, text in docs:
        groups, whole = [], (" " + (text or "")).encode()
        a = first.encode(whole.decode(), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and b"".join(bytes_a) == b"".join(bytes_b) == whole:
            at = end_a = end_b = 0
            group_a, group_b = [], []
            for i, token in zip(a, bytes_a):
                group_a.append(i)
                end_a += len(token)
                while end_b < end_a:
                    group_b.append(b[at])
                    end_b += len(bytes_b[at])
                    at += 1
                if end_a == end_b:
                    groups.append((group_a, group_b))
                    group_a, group_b = [], []
        groups_of.append(groups)
    counts = Counter((a[-1], b[-1]) for groups in groups_of for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = []
    for (doc, _), groups in zip(docs, groups_of):
        links = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((
            doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def odd_docs():
    """Made-up texts from pieces that the tokenizers treat differently."""
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "word", "Running", "'s", "1234", "é", "漢字", "😀", "ﬁ", "á", "!?", "<|endoftext|>", "</s>", " ", "\x00", "-", "x" * 40]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(300)]
    texts += [None, "", " ", "  ", "a", " a ", "under▁score", "<0x41>", " ", "e" * 3000, "end ", texts[3], texts[3]]
    return [(i, t) for i, t in enumerate(texts)] + [(None, "null id"), (3, "again")]


@pytest.mark.parametrize("shared_pairs", [ta.SHARED_PAIRS, 20])
def test_alignment_matches_token_walk(spark, odd_docs, libraries, shared_pairs):
    frame = spark.createDataFrame([(*d, 1) for d in odd_docs], "doc_id long, text string, row int")
    found = ta.align_tokens(frame, ta.Tokenizers(*FILES), shared_pairs=shared_pairs)
    assert sorted((tuple(r) for r in found.collect()), key=str) == aligned_by_rule(odd_docs, libraries)


def test_parts_of_long_texts_align_alike(odd_docs):
    tokenizers = ta.Tokenizers(*FILES)
    texts = [t for _, t in odd_docs] + [" and ".join(t for _, t in odd_docs[:200] if "▁" not in t)]
    figures = lambda rows: [(r.n_a, r.n_b, r.n_groups, r.groups.hexdigest(), np.concatenate([[], *r.pairs]).tolist()) for r in rows]
    assert figures(ta.link_texts(texts, tokenizers, 30)) == figures(ta.link_texts(texts, tokenizers))


@pytest.mark.parametrize("work", [1, 2, 7, 10_000])
def test_merge_pieces(work):
    rng = np.random.default_rng(work)
    for n, m in [(0, 0), (1, 0), (0, 3), (50, 60), (400, 3)]:
        a, b = (np.sort(rng.choice(500, k, replace=False)) for k in (n, m))
        in_a, in_b = ta.common_ends(a, b, work)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        cuts_a, cuts_b = ta.merge_cuts(a, b, work)
        assert all(np.diff(cuts_a) + np.diff(cuts_b) <= work + 1)


def test_empty_table_and_whole_table(spark, libraries):
    root = data_dir("odd")
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    assert ta.align_tokens(docs.where("false"), ta.Tokenizers(*FILES)).count() == 0
    found = ta.query_token_alignment(spark, root)
    assert sorted((tuple(r) for r in found.collect()), key=str) == aligned_by_rule([tuple(r) for r in docs.collect()], libraries)
