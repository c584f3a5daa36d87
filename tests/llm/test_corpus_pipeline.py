"""The stages from documents to tokens, over a small made-up corpus with odd rows."""

import os
import random
from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the house with three windows stands near old river where people often walk through morning light".split(),
    "de": "das haus mit drei fenstern steht nahe dem alten fluss wo menschen oft durch morgenlicht gehen".split(),
}


def stored(spark, folder, docs, items):
    spark.createDataFrame(docs, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_pipeline_keeps_clean_documents(spark, fresh_store):
    rng = random.Random(9)
    text = lambda lang: " ".join(rng.choice(WORDS[lang]) for _ in range(60))
    row = lambda doc_id, content, lang=None: (doc_id, content, lang, "web", len(content or ""))
    docs = [row(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    passage = text("en")
    docs += [
        row(2, docs[2][1], "en"),
        row(100, docs[0][1].replace(" ", "  ")),
        row(101, f"{text('en')} {passage[:200]} {text('en')}"),
        row(102, f"{text('de')}\n{docs[1][1]}"),
        row(None, text("en")),
        (103, None, None, None, None),
        row(104, ""),
        row(105, "12 34 !!"),
    ]
    result = corpus_pipeline.run(spark, stored(spark, f"{fresh_store}/made-up", docs, [("a", passage), (None, None)])).collect()
    assert Counter(r.doc_id for r in result) == Counter([*range(40), 2, 102, None])
    assert all(r.decodes and r.n_tokens == len(r.token_ids) == len(r.token_offsets) for r in result)
    # The line that an earlier document holds is gone.
    assert next(r.n_chars for r in result if r.doc_id == 102) == len(docs[43][1].split("\n")[0])


def test_pipeline_of_empty_tables(spark, fresh_store):
    assert corpus_pipeline.run(spark, stored(spark, f"{fresh_store}/empty", [], [])).count() == 0
