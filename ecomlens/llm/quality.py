"""Quality rules in a short-circuit cascade: cheap rules that reject much run first, later ones see what is left.

How long each rule takes and what share of texts it rejects is measured on a sample, the first texts of each task.
The order follows from rejections per second. It decides how much work is done, never a verdict: a text is kept if no
rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ecomlens.llm import hashing
from ecomlens.llm.line_dedup import filled_lines

SAMPLE_TEXTS = 200
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTS = [*MEASURES, "n_lines", "commonest_word"]


def _marks(letters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(letters)] = True
    return table


SYMBOLS = _marks(b"#*$%&|<>")
CAPITALS = _marks(bytes(range(65, 91)))
LETTERS = CAPITALS | _marks(bytes(range(97, 123))) | _marks(bytes(range(128, 256)))
NO_CONTINUATION = ~_marks(bytes(range(128, 192)))


class Texts:
    """A chunk of texts as bytes, with what several rules need worked out once, when first asked for."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets

    def take(self, chosen: np.ndarray) -> Texts:
        """The chosen texts, with the counts known so far."""
        sizes = np.diff(self.offsets)
        taken = Texts(self.data[np.repeat(chosen, sizes)], np.append(0, np.cumsum(sizes[chosen])))
        taken.__dict__.update({name: self.__dict__[name][chosen] for name in COUNTS if name in self.__dict__})
        return taken

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many of each text's bytes ``marked`` (by value) has."""
        return np.diff(np.append(0, np.cumsum(marked[self.data]))[self.offsets])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return hashing.word_hashes(self.data, self.offsets, values=hashing.BYTE_VALUES)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words[1]

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.count(NO_CONTINUATION & ~hashing.SPACES)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(SYMBOLS)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with a word in each text, and how many of them equal an earlier one."""
        texts, _, starts, ends = filled_lines(self.data, self.offsets)
        keys = hashing.span_hashes(hashing.running_sum(self.data), starts, ends)
        _, first = np.unique(_within(texts, keys), return_index=True)
        rows = len(self.offsets) - 1
        total = np.bincount(texts, minlength=rows)
        return total, total - np.bincount(texts[first], minlength=rows)

    @cached_property
    def n_lines(self) -> np.ndarray:
        return self._lines[0]

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        return self._lines[1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside any run of three words that the text has at least twice."""
        words, counts = self.words
        owners = np.repeat(np.arange(len(counts)), counts)
        covered = np.zeros(len(words), dtype=bool)
        if len(words) >= 3:
            whole = np.flatnonzero(owners[:-2] == owners[2:])
            keys = hashing.mix(hashing.mix(words[whole]) * np.uint64(3) + words[whole + 1])
            keys = _within(owners[whole], hashing.mix(keys * np.uint64(5) + words[whole + 2]))
            _, place, times = np.unique(keys, return_inverse=True, return_counts=True)
            again = whole[times[place] > 1]
            for i in range(3):
                covered[again + i] = True
        return np.bincount(owners[covered], minlength=len(counts))

    @cached_property
    def commonest_word(self) -> np.ndarray:
        """How often each text has its most frequent word."""
        words, counts = self.words
        owners = np.repeat(np.arange(len(counts)), counts)
        _, first, times = np.unique(_within(owners, words), return_index=True, return_counts=True)
        most = np.zeros(len(counts), dtype=np.int64)
        np.maximum.at(most, owners[first], times)
        return most


def _within(owners: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal ``keys`` of the same owner."""
    return hashing.mix(keys + hashing.mix(owners.astype(np.uint64) + np.uint64(1)))


@dataclass(frozen=True)
class Rule:
    """``rejects`` marks the texts of a chunk that fail."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


RULES = (
    Rule("word_length", lambda t: (t.word_chars < 3 * t.n_words) | (t.word_chars > 10 * t.n_words)),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 3 * t.n_lines),
    Rule("capitals", lambda t: 10 * t.count(CAPITALS) > 3 * t.count(LETTERS & NO_CONTINUATION)),
    Rule("exclamations", lambda t: 10 * t.count(_marks(b"!")) > t.n_words),
    Rule("few_letters", lambda t: 10 * t.count(LETTERS & NO_CONTINUATION) < 7 * t.word_chars),
    Rule("commonest_word", lambda t: 10 * t.commonest_word > 3 * t.n_words),
)


def base_failed(texts: Texts) -> np.ndarray:
    return (texts.n_words < LEAST_WORDS) | (100 * texts.n_repeat_words > MOST_REPEATED_PERCENT * texts.n_words)


class Cascade:
    """Rules in their best order, found by a task on the first texts it sees.

    Until it has seen ``sample_texts``, every rule runs on every text, and its time and rejections are noted. From then
    on rules are ordered by texts rejected per second, and each only sees texts that the ones before it passed.
    """

    def __init__(self, rules: Sequence[Rule], sample_texts: int = SAMPLE_TEXTS) -> None:
        self.rules, self.sample_texts, self.seen = list(rules), sample_texts, 0
        self.seconds = dict.fromkeys(self.rules, 1e-9)
        self.rejected = dict.fromkeys(self.rules, 0)

    def keeps(self, texts: Texts) -> np.ndarray:
        """Which texts no rule rejects."""
        kept = np.ones(len(texts.offsets) - 1, dtype=bool)
        if self.seen < self.sample_texts:
            for rule in self.rules:
                start = time.perf_counter()
                rejected = rule.rejects(texts.take(np.ones_like(kept)))
                self.seconds[rule] += time.perf_counter() - start
                self.rejected[rule] += int(rejected.sum())
                kept &= ~rejected
            self.seen += len(kept)
            self.rules.sort(key=lambda rule: -self.rejected[rule] / self.seconds[rule])
            return kept
        for rule in self.rules:
            passed = ~rule.rejects(texts)
            kept[kept] = passed
            if not passed.all():
                texts = texts.take(passed)
        return kept


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with counts of each whole ``text`` and two verdicts.

    ``n_words`` (runs without white space), ``word_chars`` (characters in them), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in three-word runs that
    the text has twice or more). ``base_failed`` holds for fewer than 50 words, or if more than half of them repeat.
    ``kept`` holds for texts that pass this and every rule.

    Null and empty texts have no words, so they fail. Every row is judged by its own text: repeated rows and
    repeated ids stay, and get equal results. Other columns pass unchanged, but for own ones with these names. Texts
    are worked on one by one if they are long; memory grows with the longest.
    """
    hashing.small_batches(docs)
    docs = docs.drop(*MEASURES, "base_failed", "kept")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            for first, data, offsets in hashing.chunks(batch["text"]):
                texts = Texts(data, offsets)
                failed = base_failed(texts)
                kept = ~failed
                kept[kept] = cascade.keeps(texts.take(kept))
                columns = [pa.array(getattr(texts, name).astype(np.int64)) for name in MEASURES]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(failed)).columns, *columns, pa.array(failed), pa.array(kept)],
                    [*batch.schema.names, *MEASURES, "base_failed", "kept"])

    added = [*(StructField(name, LongType()) for name in MEASURES), StructField("base_failed", BooleanType()),
             StructField("kept", BooleanType())]
    return docs.mapInArrow(judge, StructType([*docs.schema.fields, *added]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).drop("text")
