"""Quality counts and verdicts against plain Python."""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from ecomlens.llm import hashing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    chars, symbols = sum(map(len, words)), sum(c in "#*$%&|<>" for c in text)
    n, again = len(words), len(lines) - len(set(lines))
    failed = n < 50 or 100 * len(repeated) > 50 * n
    capitals = sum("A" <= c <= "Z" for c in text)
    letters = sum("a" <= c.lower() <= "z" or ord(c) > 127 for c in text)
    kept = not failed and not (
        chars < 3 * n or chars > 10 * n or 10 * symbols > n or 10 * again > 3 * len(lines) or 10 * capitals > 3 * letters
        or 10 * text.count("!") > n or 10 * letters < 7 * chars or 10 * max(Counter(words).values()) > 3 * n)
    return n, chars, symbols, again, len(repeated), failed, kept


def judged(spark, texts, **more):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = quality.judge_quality(docs.withColumn("kept", F.lit("x")).withColumn("note", F.lit(1)), **more).collect()
    assert all(r["note"] == 1 for r in rows)
    return {r["doc_id"]: tuple(r[c] for c in [*quality.MEASURES, "base_failed", "kept"]) for r in rows}


def test_equals_plain_counts(spark):
    # Made-up texts: shouting, symbols, repeats, one very long text, odd white space, nulls and copies.
    plain = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    texts = [None, "", " \n\t", plain, plain, plain.upper(), plain + " !" * 20, plain + " ###" * 3, "la " * 300,
             "\n".join([plain, "one line here", "one line here", "one line here "]), "a b a b a b a", "a a a a",
             plain + "\n" + plain, "über\x0bélan\x85süß " * 60, "x\n" * 30 + plain, plain * 400,
             " ".join("1234" for _ in range(3)) + plain, " ".join(f"{i}.{i}" for i in range(99))]
    assert judged(spark, texts) == {i: expected(t) for i, t in enumerate(texts)}


def test_documents_of_the_sample_tables(spark, data_root):
    texts = [r["text"] for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").collect()]
    assert judged(spark, texts) == {i: expected(t) for i, t in enumerate(texts)}


def test_order_changes_no_verdict_and_puts_rejecting_rules_first():
    shout = "WORDS LIKE THIS ONE " * 5 + " ".join(f"SHOUT{chr(65 + i % 26)}{i}" for i in range(60))
    whole = pa.array([shout, shout.lower(), shout, "a # b " * 50, shout.lower()] * 10)
    texts = quality.Texts(*hashing.as_bytes(whole))
    cascade = quality.Cascade(quality.RULES[:4], sample_texts=50)
    first = cascade.keeps(texts)
    assert cascade.rules[0].name == "capitals"
    assert first.tolist() == cascade.keeps(texts).tolist() == [False, True, False, False, True] * 10


def test_no_documents(spark):
    assert judged(spark, []) == {}
