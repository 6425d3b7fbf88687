"""Conversations as training windows of a limited size.

A window holds whole turns.  Sums of the turns' tokens decide where it ends.
Each window after the first starts with the conversation's system turn and as
many of the latest turns as the history may take and the next turn leaves room
for; these were in an earlier window, so they are left out of the loss.  The
loss covers each assistant text once.  A turn is never cut: a window is over its
limit only if its system turn and one new turn alone are.

A turn is written as ``<turn role>text</turn>`` and a line break.  In roles and
texts ``\\``, ``<`` and ``>`` get a ``\\`` before them, so no text can pass for
markup, and reading takes it off again.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.token_files import END_ID, WordEncoder, read_vocabulary
from lineworks.session import materialize

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512

_SPANS = "conv_id long, window long, place long, repeated boolean"
_SPAN_FIELDS = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("place", pa.int64()), ("repeated", pa.bool_())])
_DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>\n", re.DOTALL)


def _escaped(column: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(column).cast("string"), F.lit("")), r"([\\<>])", r"\\$1")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _written_turns(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every turn as it is written, with its ``place`` in the order of all turns and its tokens.

    Ranges of turns are sorted apart from each other, so a long conversation is spread over tasks.
    """
    vocabulary = read_vocabulary(tokenizer_file)

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = WordEncoder(vocabulary, END_ID)
        for lines in batches:
            counts = [n for _, n in encoder.encode(pa.array(lines, pa.string()))]
            yield pd.Series(np.concatenate(counts) - 1)

    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    turns = turns.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    turns = turns.select("conv_id", "role", F.monotonically_increasing_id().alias("place"), F.concat(F.lit("<turn "), _escaped("role"), F.lit(">")).alias("head"), _escaped("text").alias("body"))
    line = F.concat("head", "body", F.lit("</turn>\n"))
    turns = turns.select("conv_id", "role", "place", line.alias("line"), F.length("head").alias("body_from"), F.length("body").alias("body_chars"))
    return turns.withColumn("n_tokens", n_tokens("line"))


def _spans(turns: DataFrame, window_tokens: int, history_tokens: int) -> DataFrame:
    """The places of the turns of each window.  Rows are a few numbers each, and a task holds the latest turns only."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, conv, out = False, None, []
        for batch in batches:
            for of, place, is_system, tokens in zip(*(column.to_pylist() for column in batch.columns)):
                if not started or of != conv:
                    started, conv, window, used, recent, held = True, of, 0, 0, deque(), 0
                    system = [(place, tokens)] if is_system else []
                elif used + tokens > window_tokens:
                    window += 1
                    used = sum(n for _, n in system)
                    room = min(history_tokens, window_tokens - used - tokens)
                    out += [(conv, window, at, True) for at, _ in system]
                    for at, n in reversed(recent):
                        room -= n
                        if room < 0:
                            break
                        used += n
                        out.append((conv, window, at, True))
                out.append((conv, window, place, False))
                used += tokens
                if [(place, tokens)] != system:
                    recent.append((place, tokens))
                    held += tokens
                while held > history_tokens:
                    held -= recent.popleft()[1]
                if len(out) > 1 << 16:
                    yield _span_batch(out)
                    out = []
        if out:
            yield _span_batch(out)

    rows = turns.select("conv_id", "place", F.coalesce(F.col("role") == "system", F.lit(False)).alias("is_system"), "n_tokens")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(choose, _SPANS)


def _span_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _SPAN_FIELDS)], schema=_SPAN_FIELDS)


def windows(conversations: DataFrame, tokenizer_file: str, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """The training windows of ``conversations`` (``conv_id, turn, role, text``).

    Returns ``conv_id, window`` (from 0), ``n_repeated`` (leading turns that an
    earlier window has), ``n_tokens``, ``text`` and ``loss`` (spans of characters
    in the text).  Turns go by ``turn``, then role and text; repeated rows are
    turns of their own.  A null role or text is empty, and null ids make up one
    conversation.  Markup counts as tokens too.
    """
    turns = materialize(_written_turns(conversations, tokenizer_file), "turns")
    rows = _spans(turns, window_tokens, history_tokens).join(turns.drop("conv_id"), "place")
    before = Window.partitionBy("conv_id", "window").orderBy("place")
    start = F.sum(F.length("line")).over(before) - F.length("line") + F.col("body_from")
    rows = rows.withColumn("start", start).withColumn("end", F.col("start") + F.col("body_chars"))
    learned = F.when(~F.col("repeated") & (F.col("role") == "assistant"), F.struct("start", "end"))
    found = rows.groupBy("conv_id", "window").agg(
        F.count_if("repeated").alias("n_repeated"),
        F.sum("n_tokens").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("place", "line"))).alias("lines"),
        F.array_sort(F.collect_list(learned)).alias("loss"),
    )
    return found.select("conv_id", "window", "n_repeated", "n_tokens", F.array_join("lines.line", "").alias("text"), "loss")


def described(windows: DataFrame) -> DataFrame:
    """What training windows hold, read back from their texts and loss spans.

    Returns a row per conversation: ``conv_id``; ``n_turns``; ``turns_sha256``
    of role, line break, text, line break per turn; ``loss_chars`` and
    ``loss_sha256`` of all text under the loss; ``formatted_chars`` of all
    windows.  Null and repeated ids are as in ``windows``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _DIGEST.split(", ")]
        started, conv, out = False, None, []

        def end() -> None:
            out.append((conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        for batch in batches:
            for row in batch.to_pylist():
                if not started or row["conv_id"] != conv:
                    if started:
                        end()
                    started, conv, n_turns, loss_chars, chars, turns, loss = True, row["conv_id"], 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for i, found in enumerate(_TURN.finditer(row["text"])):
                    if i >= row["n_repeated"]:
                        turns.update(f"{unescaped(found[1])}\n{unescaped(found[2])}\n".encode())
                        n_turns += 1
                for span in row["loss"]:
                    text = unescaped(row["text"][span["start"] : span["end"]])
                    loss.update(text.encode())
                    loss_chars += len(text)
                chars += len(row["text"])
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out))), _DIGEST_FIELDS)
                out.clear()
        if started:
            end()
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out))), _DIGEST_FIELDS)

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(read, _DIGEST)


_DIGEST_FIELDS = pa.schema([(x.split()[0], pa.string() if x.endswith("string") else pa.int64()) for x in _DIGEST.split(", ")])
