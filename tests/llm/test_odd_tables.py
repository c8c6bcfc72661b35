"""Repeated rows, missing texts, columns that clash with results, and empty tables; all texts are made up."""

import pytest

from shopflow.llm.decontaminate import mark_benchmark_passages
from shopflow.llm.exact_duplicates import drop_exact_duplicates, duplicate_groups
from shopflow.llm.language import fit_languages, identify_languages
from shopflow.llm.near_duplicates import near_duplicate_groups
from shopflow.llm.packing import pack_documents
from shopflow.llm.pages import extract_text
from shopflow.llm.quality import importance_weights, sample_by_importance
from shopflow.llm.sharding import shard_documents
from shopflow.llm.token_counts import section_tokens
from shopflow.llm.toxicity import fit_toxicity, score_toxicity

TEXTS = ["the slow boats on the river", "the slow boats on the river", "", None, "a tall bird\nby the water", "12 !"]
# Rows 0 and 1 are equal in all but their ids; every row comes twice.
ROWS = [(k, text, "en", 0, "x", "x", "x") for k, text in enumerate(TEXTS)] * 2
SCHEMA = "doc_id long, text string, lang string, label int, score string, hits string, shard string"


def rows_once(docs):
    """What each operator returns for a table of documents, one row for each row."""
    benchmark = docs.selectExpr("cast(doc_id as string) item_id", "text")
    return {
        "language": identify_languages(docs, fit_languages(docs)),
        "toxicity": score_toxicity(docs, fit_toxicity(docs)),
        "benchmark": mark_benchmark_passages(docs, benchmark),
        "near duplicates": near_duplicate_groups(docs),
        "shards": shard_documents(docs, shards=3),
        "importance": sample_by_importance(importance_weights(docs, docs), 5),
        "pages": extract_text(docs.withColumnRenamed("text", "html").withColumnRenamed("doc_id", "page_id")).withColumnRenamed("page_id", "doc_id"),
    }


OPERATORS = ["language", "toxicity", "benchmark", "near duplicates", "shards", "importance", "pages"]


@pytest.fixture(scope="module")
def results(spark):
    return rows_once(spark.createDataFrame(ROWS, SCHEMA)), rows_once(spark.createDataFrame([], SCHEMA))


@pytest.mark.parametrize("operator", OPERATORS)
def test_repeated_rows_get_equal_results_and_empty_tables_none(results, operator):
    full, empty = results[0][operator].collect(), results[1][operator].collect()
    assert sorted(r.doc_id for r in full) == sorted(r[0] for r in ROWS) and not empty
    assert len(set(results[0][operator].columns)) == len(results[0][operator].columns)
    if operator in ("language", "toxicity", "benchmark", "near duplicates", "pages"):
        by_id = {}
        for r in full:
            assert by_id.setdefault(r.doc_id, r) == r


def test_pieces_and_groups_of_repeated_rows(spark):
    docs, empty = spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame([], SCHEMA)
    packed = pack_documents(docs.select("doc_id", "text"))
    assert packed.count() == len(ROWS) and pack_documents(empty.select("doc_id", "text")).count() == 0
    tokens = section_tokens(docs.select("doc_id", "text"))
    assert {r.doc_id for r in tokens.collect()} >= {0, 1, 4, 5} and section_tokens(empty.select("doc_id", "text")).count() == 0
    groups = {(r.doc_id, r.keep_id, r.group_size) for r in duplicate_groups(docs).collect()}
    assert groups == {(0, 0, 4), (1, 0, 4), (2, 2, 4), (3, 2, 4), (4, 4, 2), (5, 5, 2)}
    assert sorted(r.doc_id for r in drop_exact_duplicates(docs).collect()) == [0, 0, 2, 2, 4, 4, 5, 5]
    assert duplicate_groups(empty).count() == drop_exact_duplicates(empty).count() == 0
