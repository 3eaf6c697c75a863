"""Chat formatting: conversations as one text each, with the spans that a model is trained on."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.llm import hashing

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that templates give a meaning to.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
ESCAPE = rf"([<\[])(\\*)({_REST})"
UNESCAPE = re.compile(rf"([<\[])\\(\\*)({_REST})")
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)


def escaped(texts: pa.Array) -> pa.Array:
    """Texts with a backslash inside every control string, and one more where there are some already."""
    return pc.replace_substring_regex(pc.fill_null(texts.cast(pa.string()), ""), ESCAPE, r"\1\\\2\3")


def unescaped(text: str) -> str:
    return UNESCAPE.sub(r"\1\2\3", text)


def escaped_roles(roles: pa.Array) -> pa.Array:
    roles = pc.replace_substring(pc.fill_null(roles.cast(pa.string()), ""), "\\", "\\\\")
    return escaped(pc.replace_substring(roles, "\n", "\\n"))


def unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def _scatter(out: np.ndarray, places: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy the byte strings ``offsets`` cut ``data`` into to their ``places`` in ``out``."""
    sizes = np.diff(offsets)
    data = data[offsets[0]:offsets[-1]]
    out[np.repeat(places - (offsets[:-1] - offsets[0]), sizes) + np.arange(len(data))] = data


def assemble(rows: pa.Table) -> pa.RecordBatch:
    """Format turns sorted by conversation: lengths first, then every part copied to its place in one buffer."""
    columns = {name: rows[name].combine_chunks() for name in rows.column_names}
    columns = {n: pa.concat_arrays(c.chunks) if isinstance(c, pa.ChunkedArray) else c for n, c in columns.items()}
    ids = columns["conv_id"].to_numpy(zero_copy_only=False)
    learned = pc.fill_null(pc.equal(columns["role"], LEARNED_ROLE), False).to_numpy(zero_copy_only=False)
    fixed = [np.frombuffer(s.encode(), dtype=np.uint8) for s in (START, "\n", END)]
    repeated = [(np.tile(f, len(ids)), np.arange(len(ids) + 1) * len(f)) for f in fixed]
    role, text = hashing.as_bytes(escaped_roles(columns["role"])), hashing.as_bytes(escaped(columns["text"]))
    parts = [repeated[0], role, repeated[1], text, repeated[2]]
    sizes = np.stack([np.diff(offsets) for _, offsets in parts], axis=1)
    places = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
    out = np.empty(sizes.sum(), dtype=np.uint8)
    for i, (data, offsets) in enumerate(parts):
        _scatter(out, places[:, i], data, offsets)
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    cuts = np.append(places[first, 0], len(out))
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(out))
    letters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    turns = np.diff(np.append(first, len(ids)))
    begin = letters[places[:, 3]] - np.repeat(letters[cuts[:-1]], turns)
    length = letters[places[:, 3] + sizes[:, 3]] - letters[places[:, 3]]
    spans = pa.StructArray.from_arrays([pa.array(begin[learned]), pa.array(length[learned])], ["start", "length"])
    ends = np.concatenate([[0], np.cumsum(learned)])[np.append(first, len(ids))].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[first]), pa.array(turns.astype(np.int64)), formatted.cast(pa.string()),
         pa.ListArray.from_arrays(pa.array(ends), spans)], ["conv_id", "n_turns", "formatted", "learned"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, formatted, learned`` for each conversation in ``turns`` (``conv_id, turn, role, text``).

    Turns stand in order of ``turn``, null last, ties by role and text; repeated rows stay. Null roles and texts
    count as empty. Each becomes ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Control strings inside
    texts are escaped, so that no text can open or close a turn, and ``read_turns`` gives all back. ``learned``
    has start and length, in characters, of each assistant text. Other columns are not read.
    """
    rows = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            ids = batch["conv_id"].to_numpy(zero_copy_only=False)
            last = int(np.searchsorted(ids, ids[-1]))
            if last or (open_rows and open_rows[-1]["conv_id"][0].as_py() != ids[0]):
                yield assemble(pa.Table.from_batches([*open_rows, batch.slice(0, last)]))
                open_rows = []
            open_rows.append(batch.slice(last))
        if open_rows:
            yield assemble(pa.Table.from_batches(open_rows))

    return rows.mapInArrow(build, "conv_id long, n_turns long, formatted string, "
                                  "learned array<struct<start: long, length: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    return [(unescaped_role(role), unescaped(text)) for role, text in TURN.findall(formatted)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, from what is read back from them."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, text, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "learned"))):
                read = read_turns(text)
                learned = "".join(unescaped(text[s["start"]:s["start"] + s["length"]]) for s in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in read)
                out.append((conv_id, len(read), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                            hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], names)

    return format_conversations(turns).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
