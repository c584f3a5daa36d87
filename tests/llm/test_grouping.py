"""Operators that compare or place rows, against plain readings of their rules."""

import gzip
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from assetlens.llm import components, line_dedup, quality, sharding, simhash, warc
from tests.conftest import data_dir

WHITE = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def kept_by_rule(docs):
    """Dropped line positions and kept text, from the documents that hold each key."""
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(WHITE))
    for doc_id, text in docs:
        for line in (text or "").split("\n") if doc_id is not None else ():
            holders[key(line)].add(doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        drop = [doc_id is not None and len(key(x)) >= 10 and len(holders[key(x)]) > 1 and doc_id != min(holders[key(x)]) for x in lines]
        yield doc_id, "\n".join(x for x, d in zip(lines, drop) if not d), len(lines), sum(drop)


def test_lines_stay_in_their_first_document(spark):
    # Made-up lines; "ééééé" has ten bytes but five characters.
    lines = ["A shared line", " a SHARED line\t", "short", "ééééé", "éééééééééé", "", "one more of them", "one more of them\x0b", "x" * 9, "x" * 10, "\x1cA shared line"]
    rng = random.Random(5)
    docs = [(i - 20, "\n".join(rng.choice(lines) for _ in range(rng.randrange(12)))) for i in range(200)]
    docs += [(3000, None), (3001, ""), (None, "A shared line\nown"), (-5, docs[15][1]), (-4, "another text\nA shared line"), (4000, "own line here\n" * 30000)]
    frame = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, content string, n_lines int").repartition(7)
    rows = line_dedup.with_kept_lines(frame, into="k").collect()
    found = Counter((r.doc_id, r.k.text, r.k.n_lines, r.k.n_dropped) for r in rows)
    assert found == Counter(kept_by_rule(docs))
    assert line_dedup.with_kept_lines(frame.where("false")).count() == 0


def test_lines_of_stored_documents(spark):
    docs = [tuple(r) for r in spark.read.parquet(data_dir() + "/documents.parquet").select("doc_id", "text").collect()]
    expected = {(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, t, n, k in kept_by_rule(docs)}
    assert {tuple(r) for r in line_dedup.query_line_dedup(spark, data_dir()).collect()} == expected


def fingerprint_by_rule(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_by_rule(nodes, linked):
    root = {n: n for n in nodes}
    find = lambda n: n if root[n] == n else find(root[n])
    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_fingerprints_and_groups_of_stored_documents(spark):
    docs = {r.doc_id: r.text for r in spark.read.parquet(data_dir() + "/documents.parquet").collect()}
    rows = {r.doc_id: r for r in simhash.query_simhash_near_dedup(spark, data_dir()).collect()}
    prints = {d: fingerprint_by_rule(t) for d, t in docs.items()}
    assert {d: int(r.fingerprint, 16) for d, r in rows.items()} == prints
    linked = [(a, b) for a in docs for b in docs if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {d: r.component_id for d, r in rows.items()} == roots_by_rule(docs, linked)


@pytest.mark.parametrize("node_entries", [5, 200_000])
def test_trie_join_connects_what_is_close(spark, node_entries):
    rng = random.Random(11)
    centres = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(40))]
    near = lambda c, n: c ^ sum({1 << rng.randrange(64) for _ in range(n)})
    prints = sorted({near(c, rng.randrange(5)) for c in centres for _ in range(25)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    entries = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "bits long, first long")
    linked = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    links = simhash.close_links(entries, 2, node_entries)
    roots = {r.node: r.root for r in components.smallest_reachable(links, "one", "other").collect()}
    assert {i: roots.get(i, i) for i in range(len(prints))} == roots_by_rule(range(len(prints)), linked)
    found = {(int(max(i, j)), int(min(i, j))) for a, b in simhash.close_pairs(np.array(prints, np.uint64), None, 2) for i, j in zip(a, b)}
    assert found == set(linked)


def test_crowded_trie_nodes_are_split_at_any_depth(spark):
    rng = random.Random(3)
    # Most fingerprints share their first 40 bits.
    prints = sorted({0xABCDEF1234 << 24 | rng.getrandbits(24) for _ in range(3000)} | {rng.getrandbits(64) for _ in range(300)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    lows, depths = simhash.trie_nodes(spark.createDataFrame([(p,) for p in signed], "bits long"), 50)
    held = Counter((np.searchsorted(lows, np.array(prints, np.uint64), side="right") - 1).tolist())
    assert max(held.values()) <= 50 and len(held) == len(lows) and depths.max() > 40
    assert all(prints[i] >> 64 - d == int(lows[n]) >> 64 - d for n, d in enumerate(depths.tolist()) for i in [sum(held[m] for m in range(n))])
    starts, tasks = simhash.deal_node_pairs(lows, depths, 2)
    members = defaultdict(list)
    for node in range(len(lows)):
        for task, side in tasks[starts[node] : starts[node + 1]].tolist():
            members[task].append((node, side))
    common = lambda i, j: 64 - min(depths.tolist()[i], depths.tolist()[j])
    expected = {(i, j) for i in range(len(lows)) for j in range(i + 1) if ((int(lows[i]) ^ int(lows[j])) >> common(i, j)).bit_count() <= 2}
    found = [tuple(sorted((n for n, _ in m), reverse=True)) if len(m) > 1 else (m[0][0],) * 2 for m in members.values()]
    assert sorted(found) == sorted(expected)
    assert all(sorted(side for _, side in m) in ([2], [0, 1]) for m in members.values())


def test_frequent_fingerprints_join_like_others(spark):
    # Half of all rows are one text; some copies have no id.
    texts = ["the same text again"] * 1500 + [f"text {i} of its own {i * i}" for i in range(750)] * 2
    docs = spark.createDataFrame([(None if i % 500 == 7 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = simhash.near_duplicate_groups(docs, most_bits=0).collect()
    first = {}
    for i, t in enumerate(texts):
        if i % 500 != 7:
            first.setdefault(fingerprint_by_rule(t), i)
    assert Counter((r.doc_id, r.component_id) for r in rows) == Counter((None if i % 500 == 7 else i, first[fingerprint_by_rule(t)]) for i, t in enumerate(texts))


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    names = rng.sample(range(10**9), 400)
    links = [(names[i], names[i + 1]) for i in range(150)] + [(names[200], names[i]) for i in range(201, 390)] + [(7, 7), (names[0], names[1])]
    frame = spark.createDataFrame(links, "a long, b long")
    nodes = {n for pair in links for n in pair}
    found = {r.node: r.root for r in components.smallest_reachable(frame, "a", "b").collect()}
    assert {n: found.get(n, n) for n in nodes} == roots_by_rule(nodes, links)


def test_groups_of_odd_rows(spark):
    docs = [(3, None), (1, ""), (2, " \n"), (None, ""), (9, "one two"), (8, "One  TWO"), (8, "One  TWO"), (None, "no other text"), (-4, "w " * 50_000)]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, bits int")
    rows = simhash.near_duplicate_groups(frame).collect()
    assert Counter((r.doc_id, r.component_id) for r in rows) == Counter([(3, 1), (1, 1), (2, 1), (None, 1), (9, 8), (8, 8), (8, 8), (None, None), (-4, -4)])
    assert simhash.drop_near_duplicates(frame.where("doc_id in (1, 3, 9)")).count() == 2
    kept = Counter((r.doc_id, r.text) for r in simhash.drop_near_duplicates(frame.where("doc_id IS NULL OR doc_id > 0")).collect())
    assert kept == Counter([(1, ""), (8, "One  TWO"), (8, "One  TWO"), (None, "no other text")])
    # One id with two texts: only the copy of an earlier document goes.
    repeated = spark.createDataFrame([(1, "a b c d"), (5, "A b c d"), (5, "something else here")], "doc_id long, text string")
    assert {r.text for r in simhash.drop_near_duplicates(repeated).collect()} == {"a b c d", "something else here"}
    assert simhash.near_duplicate_groups(frame.where("false")).count() == 0


def statistics_by_rule(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_text_statistics_follow_their_rules(spark):
    rng = random.Random(4)
    texts = [None, "", " \x0b", "\n\n a \n a\n a ", "a" * 3000, "# * $ é|<>&%\x1c"]
    texts += [" ".join(rng.choice(["a", "b\n", "c#", "é"]) for _ in range(rng.randrange(80))) for _ in range(200)]
    texts += [" ".join(map(str, range(n))) + "  " + " ".join(map(str, range(n))) for n in (7, 8, 9, 40)] + ["a " * 8, "a " * 9]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "quality int, text string")
    rows = quality.with_quality(frame, [0.0] * quality.BUCKETS, into="q").collect()
    for row in rows:
        assert tuple(row.q)[:6] == statistics_by_rule(row.text), repr(row.text)
        assert row.q.kept == (not row.q.base_failed)


def test_trusted_texts_decide_what_is_kept(spark):
    rng = random.Random(6)
    text = lambda words: " ".join(rng.choice(words) for _ in range(60))
    good, bad = [f"word{i}" for i in range(40)], [f"junk{i}" for i in range(40)]
    docs = spark.createDataFrame([(i, text(bad if i % 3 == 0 else good)) for i in range(300)], "doc_id long, text string")
    ratios = quality.fit_bucket_ratios(docs, docs.where("doc_id % 3 != 0 and doc_id < 150").select("doc_id"))
    rows = quality.with_quality(docs, ratios).where("not quality.base_failed").collect()
    assert rows and all(r.quality.kept == (r.doc_id % 3 != 0) for r in rows)
    assert set(quality.fit_bucket_ratios(docs, docs.where("false"))) == {0.0}


def test_every_trusted_text_counts(spark):
    # Made-up texts: one word each in a corpus of 40,000, of which 30,000 are trusted.
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id")).alias("text"))
    ratios = quality.fit_bucket_ratios(docs, docs.where("doc_id < 30000"))
    counted = docs.where("doc_id < 30000").where(~quality.held_out("doc_id")).select(quality.gram_buckets(quality.word_hashes(quality.words_of(F.col("text"))))[0]).distinct()
    assert sum(r > 0 for r in ratios) > 0.9 * counted.count()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quality_verdict_is_alike_at_every_size(spark, scale):
    root = data_dir(scale)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    rows = quality.query_quality_rules(spark, root).where("not base_failed").join(labels, "doc_id").groupBy("good").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, rows))
    assert kept[0] < 0.02 and kept[1] > 0.98


def test_shards_fit_and_hold_every_row(spark):
    copies = [(7, "same text " * 20)] * 300
    rows = [(i, "é" * (i % 50)) for i in range(2000)] + copies + [(None, None), (None, "x"), (-1, "long " * 2000)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, bytes int").repartition(5)
    placed = sharding.with_shards(frame, shard_bytes=8_000)
    assert Counter((r.doc_id, r.bytes) for r in placed.collect()) == Counter((d, len((t or "").encode())) for d, t in rows)
    shards = placed.groupBy("shard_id").agg(F.sum("bytes").alias("held"), F.max("shard_bytes").alias("said"), F.max("bytes").alias("largest")).collect()
    assert all(s.held == s.said and s.held <= max(8_000, s.largest) for s in shards)
    assert sharding.with_shards(frame.where("false")).count() == 0


def shards_by_rule(rows, shard_bytes, depth=0, cell=0):
    """Split whatever is too large in two, one bit at a time."""
    size = sum(b for _, b in rows)
    if size <= shard_bytes or depth == sharding.HASH_BITS:
        return [(depth, cell, size)]
    bit = sharding.HASH_BITS - depth - 1
    halves = [[r for r in rows if r[0] >> bit & 1 == half] for half in (0, 1)]
    return [s for half in (0, 1) for s in shards_by_rule(halves[half], shard_bytes, depth + 1, 2 * cell + half)]


@pytest.mark.parametrize("shard_bytes", [10, 300, 10**6])
def test_directory_splits_only_what_is_too_large(spark, shard_bytes):
    rng = random.Random(4)
    rows = [(rng.getrandbits(63), rng.randrange(60)) for _ in range(700)] + [(12345, 400), (12345, 30), (12346, 30)]
    found = sharding.split_shards(spark.createDataFrame(rows, "hash long, bytes long").cache(), shard_bytes)
    assert found == shards_by_rule(rows, shard_bytes)


def test_written_shards_hold_whole_rows(spark, fresh_store):
    rows = [(i % 300 or None, f"text {i} " * 9, f"source {i}") for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sharding.write_shards(sharding.with_shards(frame, shard_bytes=8_000), f"{fresh_store}/shards")
    stored = spark.read.parquet(f"{fresh_store}/shards")
    assert Counter(map(tuple, stored.select(*frame.columns).collect())) == Counter(rows)
    assert stored.select("shard_id").distinct().count() > 5


def test_archives_give_back_every_page(spark, fresh_store):
    pages = [(i, f"http://a.example/{i}?q=é\r\nx", f"<p>{i % 40}é" * (i % 7)) for i in range(500)]
    pages += [(2**62, None, None), (None, "u", "<p>no id"), (-(2**62), "u", "<p>3é<p>3é<p>3é"), (600, "u", "twice"), (600, "u", "twice"), (601, "u", "long " * 300_000)]
    # Ids that floating point can't tell apart.
    pages += [(2**60 + i, "u", "<p>large id") for i in (7, 3, 1)]
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, part int").repartition(3)
    folder = f"file://{fresh_store}/archive"
    manifest = warc.write_archives(frame, folder, file_bytes=2_000, range_bytes=5_000)
    again = warc.write_archives(frame.repartition(5), f"{folder}-2", file_bytes=2_000, range_bytes=5_000)
    assert manifest == again and sum(f["records"] for f in manifest) == len(pages) and len(manifest) > 3
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(first.get(html or "", page_id), page_id)
    rows = warc.read_archives(spark, folder).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in rows) == Counter((p, len((h or "").encode()), warc.base32_digest((h or "").encode())) for p, _, h in pages)
    texts = {(p, warc.base32_digest((h or "").encode())): h or "" for p, _, h in pages}
    for row in rows:
        origin = first.get(texts[row.page_id, row.payload_digest])
        assert row.refers_to == (None if row.record_type == "response" else origin)
        assert (row.record_type == "response") <= (row.page_id is None or row.page_id == origin)
    assert sum(r.record_type == "response" for r in rows) == len(first) + 1
    with gzip.open(f"{fresh_store}/archive/{manifest[0]['name']}") as file:
        assert file.readline() == b"WARC/1.1\r\n"
    assert warc.write_archives(frame.where("false"), f"{folder}-3") == [] and warc.read_archives(spark, f"{folder}-3").count() == 0
