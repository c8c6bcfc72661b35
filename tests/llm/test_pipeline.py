"""The whole way from documents to packed sequences; all texts are made up for the tests."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string"
ITEM = "what is the name of the tall bird that lives by the long river"


def prose(seed, words=60):
    """Different English-looking sentences for each seed."""
    draw = random.Random(seed)
    stock = "the house garden river boat slow tall green of and in on water stone bridge people walk morning light every small".split()
    return " ".join(draw.choice(stock) + ("s" if draw.random() < 0.2 else "") for _ in range(words)) + "."


def tables(spark, folder, docs):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", ITEM), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, folder):
    """The documents left after each stage, as sets of ids."""
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        left[name] = sorted(r.doc_id for r in found.collect())
        docs = found
    return left


@pytest.mark.parametrize("lang", ["en", None])
def test_every_stage_drops_what_it_names(spark, scratch, lang):
    near = prose(3, 400)
    docs = [(k, prose(k), lang, "x") for k in range(40, 60)]
    docs += [
        (1, None, lang, "x"), (2, "12 !", lang, "x"),  # no letters
        (3, prose(1), lang, None), (4, prose(1).replace(" ", "  "), lang, "x"), (4, prose(1).replace(" ", "\n"), lang, "x"),
        (5, near, lang, "x"), (6, near + " Last", lang, "x"),
        (7, f"{prose(7)} {ITEM.upper()}", lang, "x"),
    ]
    clean = list(range(40, 60))
    folder = tables(spark, scratch, docs)
    assert kept(spark, folder) == {
        "language": [3, 4, 4, 5, 6, 7, *clean], "exact duplicates": [3, 5, 6, 7, *clean],
        "near duplicates": [3, 5, 7, *clean], "benchmark": [3, 5, *clean],
    }
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {3, 5, *clean}


def test_an_empty_table_gives_no_sequences(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, scratch, [])).count() == 0
