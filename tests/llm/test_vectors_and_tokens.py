"""Vector, packing and subword operators against brute force, on small made-up rows."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ecomlens.llm import embedding_dedup, neighbours, packing, subwords

VECTORS = "vec_id long, embedding array<float>, label int"


def _vectors():
    random = np.random.default_rng(4)
    rows = random.normal(size=(300, 16))
    for i in range(1, 60):
        rows[i] = rows[i % 7] + random.normal(size=16) * random.choice([0, 0.05, 0.4])
    listed = [list(map(float, row)) for row in rows]
    return listed + [None, [0.0] * 16, [None] + [1.0] * 15, [math.nan] + [1.0] * 15, [math.inf] * 16, []]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(_vectors())], VECTORS).repartition(3)


def test_vector_links_equal_brute_force(table):
    points = np.array(_vectors()[:300], dtype=np.float32).astype(np.float64)
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    root = np.arange(len(points))
    for _ in range(len(points)):
        root = np.array([root[row].min() for row in linked])
    expected = {i: (int(linked[i].sum()) - 1, int(root[i])) for i in range(300)} | {i: (0, i) for i in range(300, 306)}
    rows = embedding_dedup.near_duplicate_vectors(table).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows} == expected
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).isEmpty()


def test_vector_links_are_found_among_many_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 16)
    monkeypatch.setattr(embedding_dedup, "SAMPLE_PER_CELL", 2)
    random = np.random.default_rng(5)
    one, aside = random.normal(size=(2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    other = 0.901 * one + math.sqrt(1 - 0.901 ** 2) * aside
    rows = [(i, row.tolist(), 0) for i, row in enumerate(np.concatenate([one, other]))]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS))
    assert found.where("n_links = 1 and component_id = vec_id % 2000").count() >= 0.995 * 4000


def test_neighbours_are_exact_in_small_tables_and_mostly_found_in_a_forest(table):
    points = np.array(_vectors()[:300], dtype=np.float32).astype(np.float64)
    for enough, least in ((4096, 1.0), (50, 0.8)):
        rows = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5, enough=enough).collect()
        found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in rows}
        hits = 0
        for query in range(0, 300, 20):
            distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
            order = [i for i in np.lexsort((np.arange(300), distance)) if i != query][:5]
            got = [found[query, rank] for rank in range(1, 6)]
            assert got == sorted(got, key=lambda x: (x[1], x[0]))
            assert all(score == pytest.approx(distance[i], abs=1e-12) for i, score in got)
            hits += len({i for i, _ in got} & set(order))
        assert hits >= least * 75
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).isEmpty()
    few = neighbours.nearest_vectors(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert len(few) == 3


def test_neighbours_are_found_in_large_subtrees(spark):
    points = np.random.default_rng(6).normal(size=(6000, 16)).astype(np.float32).astype(np.float64)
    table = spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(points)], VECTORS)
    rows = neighbours.nearest_vectors(table, F.col("vec_id") % 100 == 0, k=10, enough=1).collect()
    found = {(r["query_id"], r["vec_id"]) for r in rows}
    nearest = {(q, int(i)) for q in range(0, 6000, 100)
               for i in np.argsort(((points - points[q]) ** 2).sum(axis=1), kind="stable")[1:11]}
    assert len(found & nearest) >= 0.9 * len(nearest)


def test_packing_keeps_every_token_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "a b", "été — ☃ 漢字　x", "<|endoftext|> b", "word " * 700, "x y z " * 90] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(docs, path, size=256), 256).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(b, dtype="<u4") for b in pieces["ids"]]).tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        assert (pieces["length"].iloc[1:] == 256).all()
    for _, sequence in rows.sort_values(["offset"]).groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 256
    assert rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / 256 + 1
    assert packing.pack(packing.token_pieces(docs.limit(0), path)).isEmpty()


def test_packing_gives_repeated_rows_their_own_places_and_keeps_other_columns(spark):
    pieces = spark.range(40).select((F.col("id") % 4).alias("doc_id"), F.lit(0).alias("piece"), (F.col("id") % 4 + 1).alias("length"),
                                    *[F.col("id").alias(name) for name in ("number", "rank", "slice", "plan", "offset", "row")])
    rows = packing.pack(pieces, 8).toPandas()
    assert sorted(rows["number"]) == sorted(rows["row"]) == list(range(40))
    assert (rows["number"] % 4 == rows["doc_id"]).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 8


def test_patterns_of_two_or_three_lengths_fill_a_sequence():
    counts = np.array([0, 3, 0, 2, 5, 1, 0, 0, 9])
    expected = {(a, b, c) for a in range(9) for b in range(1, a + 1) for c in range(b + 1)
                if a + b + c == 8 and a < 8 and all(n == 0 or counts[n] for n in (a, b, c))}
    assert {tuple(p) for p in packing.full_patterns(counts, 8).tolist()} == expected


def test_fitted_patterns_never_use_more_than_there_is():
    counts = np.random.default_rng(5).integers(0, 40, 129)
    counts[0] = 0
    plan = packing.packing_plan(counts, 128)
    for length, ranges in plan.sort_values("low").groupby("length"):
        assert ranges["low"].tolist() == [0, *ranges["high"][:-1]] and ranges["high"].max() == counts[length]
    sequences = (plan["first_sequence"] + plan["high"] - plan["low"]).max()
    left = counts.copy()
    left[128] = 0
    best_fit = counts[128] + sum(times for _, times in packing.best_fit_patterns(left, 128))
    assert (counts * np.arange(129)).sum() / 128 <= sequences <= best_fit


def test_subwords_have_the_best_score_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "the quick brown fox", "  two  spaces\nand\ta ☃ é\U0001F600", "thethethe", "x" * 3000]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = subwords.decode_texts(subwords.encode_texts(docs, path), path).collect()
    assert {r["doc_id"]: r["decoded"] for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    model = SentencePieceProcessor(model_file=path)
    vocabulary = subwords.SubwordVocabulary(path)
    for word in ("▁the", "▁quick", "thethethe", "▁brown", "onning"):
        ids = np.frombuffer(vocabulary.encode_words([word])[word], np.int32).tolist()

        def best(rest):
            if not rest:
                return 0.0
            return max((vocabulary.pieces[rest[:n]][1] + best(rest[n:]) for n in range(1, len(rest) + 1)
                        if rest[:n] in vocabulary.pieces), default=-math.inf)

        assert sum(model.get_score(i) for i in ids) == best(word)


def test_a_word_of_a_million_letters():
    vocabulary = subwords.SubwordVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    word = "acgtta" * 170_000
    assert vocabulary.decode(vocabulary.encode([word])[0].tolist()) == word


def test_shorter_words_give_the_same_pieces():
    vocabulary = subwords.SubwordVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["One, two... (three)!\nfour_5 six7eight  \"nine\" ten½ m².\n", "a.b/c-d's", " ", "__init__ ▁x"]
    assert vocabulary.words is subwords.LETTER_WORDS
    shorter = [ids.tolist() for ids in vocabulary.encode(texts)]
    vocabulary.words = subwords.WORDS
    assert shorter == [ids.tolist() for ids in vocabulary.encode(texts)]
