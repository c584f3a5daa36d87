"""Empty tables, and columns that are named like an operator's output."""

import pytest

from assetlens.llm import byte_bpe, decontamination, language_id, line_dedup, quality, secrets, toxicity


@pytest.fixture(scope="module")
def operators(spark):
    """Every operator that adds a column, learned from nothing where it learns."""
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    vocabulary = byte_bpe.read_vocabulary(byte_bpe.default_ranks())
    random_strings = secrets.train_random_strings(nothing)
    filters = language_id.fit_language_filters(nothing)
    toxic = toxicity.train_toxicity(nothing, nothing)
    ratios = quality.fit_bucket_ratios(nothing, nothing)
    items = spark.createDataFrame([], "item_id string, text string")
    return {
        "tokens": lambda d: byte_bpe.with_tokens(d, vocabulary, into="added"),
        "secrets": lambda d: secrets.with_secrets(d, random_strings, into="added"),
        "language": lambda d: language_id.with_language(d, filters, into="added"),
        "toxicity": lambda d: toxicity.with_toxicity(d, toxic, into="added"),
        "quality": lambda d: quality.with_quality(d, ratios, into="added"),
        "lines": lambda d: line_dedup.with_kept_lines(d, into="added"),
        "benchmark": lambda d: decontamination.with_benchmark_hits(d, items, into="added"),
    }


@pytest.mark.parametrize("name", ["tokens", "secrets", "language", "toxicity", "quality", "lines", "benchmark"])
def test_empty_tables_and_replaced_columns(spark, operators, name):
    docs = spark.createDataFrame([(1, "some text", "old"), (None, None, "old"), (2, "", None)], "doc_id long, text string, added string")
    found = operators[name](docs)
    assert found.columns == ["doc_id", "text", "added"] and found.schema["added"].dataType.simpleString() != "string"
    assert len(found.collect()) == 3
    assert operators[name](docs.where("false")).collect() == []
