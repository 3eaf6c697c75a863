"""Rows that occur twice: the same document or vector, once more."""

import pytest

from ecomlens.llm import embedding_dedup, suffix_dedup


@pytest.mark.parametrize("parts", [1, 4])
def test_repeated_documents_keep_their_text(spark, parts):
    # Made-up texts: document 2 repeats a passage of document 1, with other text around it.
    passage = " ".join(f"shared{i}" for i in range(30))
    first, second = "start " + passage + " end of one", "other words " + passage + " and more"
    rows = [(1, first), (1, first), (2, second), (2, second), (3, "short"), (3, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = suffix_dedup.remove_repeated_passages(docs.distinct().repartition(parts)).collect()
    twice = suffix_dedup.remove_repeated_passages(docs.repartition(parts)).collect()
    plain = lambda found: sorted((r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in found)
    assert plain(twice) == sorted(plain(once) * 2)
    assert {r["doc_id"]: r["n_removed"] > 0 for r in twice} == {1: False, 2: True, 3: False}


def test_repeated_vectors_do_not_multiply(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.01]), (4, None), (4, None)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted((r["vec_id"], r["component_id"]) for r in found.collect()) == [
        (1, 1), (1, 1), (2, 2), (3, 1), (4, 4), (4, 4)]
