"""Source divergences against a plain count of all terms."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ecomlens.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, least, top):
    """The whole result by dictionaries and Python's own numbers."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        terms = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in terms}

        whole = shares(sum(groups.values(), Counter()))
        own = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in terms), o) for o in groups if o != s]
            high = [(whole[t] - own[s][t], t) for t in terms if groups[s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", sorted(high, key=lambda x: (x[0], x[1].encode()))[:top])):
                found.sort(key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def result(spark, rows, **more):
    df = spark.createDataFrame(rows, "text string, lang string, source string")
    found = source_audit.source_divergences(df.withColumn("term", F.lit(1)), **more).collect()
    assert len(set(found)) == len(found)
    return {tuple(r) for r in found}


def test_equals_a_plain_count_on_odd_rows(spark):
    # Made-up texts: mixed case, digits, letters beyond ASCII, nulls, repeated rows, ties and a long one.
    rows = [("The cat sat. The CAT ran2far", "en", "a"), ("the dog_sat", "en", "b"), ("the dog_sat", "en", "b"),
            ("Élan élan über", "fr", "a"), ("élan vital über", "fr", "c"), (None, "en", "c"), ("", "en", "d"),
            ("cat dog", None, "a"), ("dog", None, None), ("dog \U0001F600 �", None, "b"), ("solo", "xx", "a"),
            ("far cat " * 90_000, "en", "b")]
    for least, top in ((1, 50), (2, 2), (50, 50)):
        assert result(spark, rows, least_documents=least, top_terms=top) == expected(rows, least, top)


def test_stripes_sent_out_early_give_the_same(spark, monkeypatch, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text", "lang", "source").repartition(3)
    rows = [tuple(r) for r in docs.collect()]
    assert result(spark, rows) == expected(rows, 30, 50)
    parts = source_audit.term_stripes(docs.fillna("")).groupBy("lang", "term").count()
    assert parts.where("count > 1").count() > 0


def test_no_documents(spark):
    assert result(spark, []) == set()


def test_shares_are_exact_beyond_floating_point():
    import numpy as np
    counts, totals = np.array([3, 10**12 + 7, 10**15]), np.array([7, 3 * 10**12 + 1, 10**15])
    assert source_audit.probabilities(counts, totals).tolist() == [
        1 + 10**9 * int(c) // int(t) for c, t in zip(counts, totals)]
