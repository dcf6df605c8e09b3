"""Format conversations as training texts that fit a token budget.

A long conversation becomes several windows. Running sums of its turns' tokens decide
where they are cut, always between turns. Every window after the first begins with the
conversation's system turn and the last turns before it, so that it can be understood by
itself. Those repeated turns are not learned from again: the loss mask covers the text of
each assistant turn in one window only.

A turn is written between two marks. Marks inside a text are altered so that they can't be
taken for real ones, and reading a window back restores them.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.arrow import arrow_schema, with_columns
from reelstat.llm.encoding import TextEncoder, in_portions
from reelstat.llm.storage import written

BUDGET = 2048
HISTORY = 512
LEARNED = "assistant"
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), LEARNED: ("<s>", "</s>")}
OTHER = ("[ROLE]", "[AS]", "[/ROLE]")  # around and after the name of any other role
CONTROL = [*(m for pair in MARKS.values() for m in pair), *OTHER]
RESTS = "|".join(re.escape(m[1:]) for m in CONTROL)
# A mark inside a text gets a backslash after its first character, or one more if it has some.
PLAIN, ESCAPED = re.compile(rf"([<\[])(\\*)({RESTS})"), re.compile(rf"([<\[])\\(\\*)({RESTS})")
TURN = re.compile("|".join([*(f"{re.escape(a)}(?P<{role}>.*?){re.escape(b)}" for role, (a, b) in MARKS.items()),
                            f"{re.escape(OTHER[0])}(?P<name>.*?){re.escape(OTHER[1])}(?P<said>.*?){re.escape(OTHER[2])}"]), re.DOTALL)

WINDOW = "conv_id long, window long, text string, learned array<struct<start: int, end: int>>, repeated int, tokens long"


def escaped(text: str) -> str:
    return PLAIN.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def formatted(role: str, text: str) -> tuple[str, int, int]:
    """A turn between its marks, and where its text starts and ends."""
    before, after = MARKS.get(role) or (f"{OTHER[0]}{escaped(role)}{OTHER[1]}", OTHER[2])
    body = escaped(text)
    return before + body + after, len(before), len(before) + len(body)


def parsed(window: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted text."""
    return [(unescaped(m["name"]), unescaped(m["said"])) if m["name"] is not None else (m.lastgroup, unescaped(m[m.lastgroup]))
            for m in TURN.finditer(window)]


def _placed(turns: DataFrame, description: str) -> DataFrame:
    """The turns with their tokens, and the turns (``place``) and tokens (``before``) ahead of each.

    Running sums go by ranges of rows first and then over the ranges of a conversation, so
    even one that holds most rows is spread over many tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = TextEncoder(description, special=False)
        for batch in batches:
            turns = [formatted(r, t)[0] for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield [[len(ids) for ids in in_portions(encoder.encode, turns)]]

    order = ["conv_id", "turn", "role", "text"]
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = known.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = written(with_columns(ordered, "tokens long", count).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "turns")
    sums = ranged.groupBy("conv_id", "range").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("turns"))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("conv_id", "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("tokens", "turns")])
    within = Window.partitionBy("conv_id", "range").orderBy("at")
    return (ranged.withColumn("sum", F.sum("tokens").over(within)).withColumn("number", F.row_number().over(within))
            .join(sums, ["conv_id", "range"])
            .select("conv_id", "role", "text", "tokens", (F.col("number") - 1 + F.col("turns_before")).alias("place"),
                    (F.col("sum") - F.col("tokens") + F.col("tokens_before")).alias("before")))


def _part(kind: int) -> Column:
    """A turn of a window: the system turn (0), history (1) or a turn of its own (2)."""
    return F.struct(F.lit(kind).alias("kind"), "place", "role", "text", "tokens")


def windows(turns: DataFrame, description: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format conversations as windows of at most ``budget`` tokens: the columns of WINDOW.

    ``turns`` has conv_id, turn, role and text; ``description`` is the JSON text of the
    tokenizer that counts tokens. ``learned`` gives the stretches of ``text`` to learn from,
    in characters, and ``repeated`` the number of its first turns that an earlier window has
    too: the system turn that opens the conversation, and turns of up to ``history`` tokens.
    No turn is cut, so a window is longer where its system turn or one turn is.

    Turns are ordered by ``turn``, null first, and equal ones by role and text; repeated rows
    are turns of their own. Null roles and texts are empty. Rows without a conv_id belong to
    no conversation and are left out. Other columns are ignored.
    """
    placed = written(_placed(turns, description), "placed-turns")
    opening = placed.where("place = 0").select(
        "conv_id", F.when(F.col("role") == "system", _part(0)).alias("system"))
    room = F.greatest(F.lit(budget // 4), budget - history - F.coalesce("system.tokens", F.lit(0)))
    steps = placed.join(opening.select("conv_id", room.alias("step")), "conv_id")
    # Turns inside one step of the running sum go together; one that reaches into the next step stands alone.
    first, last = F.expr("before div step"), F.expr("(before + tokens - 1) div step")
    steps = steps.withColumn("window", 2 * first + (first != last).cast("long"))
    own = steps.select("conv_id", "window", _part(2).alias("part"))
    starts = steps.groupBy("conv_id", "window").agg(F.min("before").alias("start"), F.min("place").alias("from"), F.first("step").alias("step"))
    starts = starts.where("from > 0")
    system = starts.select("conv_id", "window").join(opening.where("system is not null"), "conv_id").select("conv_id", "window", F.col("system").alias("part"))
    # A turn is history for the windows that start at most ``history`` tokens after its beginning.
    reach = F.expr(f"explode(sequence((before + tokens) div step, (before + {int(history)}) div step))")
    recent = (steps.join(opening, "conv_id").where((F.col("tokens") <= history) & ((F.col("place") > 0) | F.col("system").isNull()))
              .select("conv_id", "before", "tokens", _part(1).alias("part"), reach.alias("block"))
              .join(starts.select("conv_id", "window", "start", F.expr("start div step").alias("block")), ["conv_id", "block"])
              .where(f"start >= before + tokens and start <= before + {int(history)}").select("conv_id", "window", "part"))
    gathered = own.union(system).union(recent).groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    schema = arrow_schema(WINDOW)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, at, learned = [], 0, []
                for part in row["parts"]:
                    written_turn, start, end = formatted(part["role"], part["text"])
                    if part["kind"] == 2 and part["role"] == LEARNED and end > start:
                        learned.append({"start": at + start, "end": at + end})
                    text.append(written_turn)
                    at += len(written_turn)
                rows.append({"conv_id": row["conv_id"], "window": row["window"], "text": "".join(text), "learned": learned,
                             "repeated": sum(p["kind"] < 2 for p in row["parts"]), "tokens": sum(p["tokens"] for p in row["parts"])})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return gathered.mapInArrow(write, WINDOW)


def conversation_digests(turns: DataFrame, description: str) -> DataFrame:
    """Write all conversations as windows, read them back, and return what they hold, one row each.

    n_turns and turns_sha256 (of role, line end, text, line end for every turn) leave repeated
    turns out; loss_chars and loss_sha256 cover all text under the loss mask; formatted_chars
    counts the written texts with their marks and repeated turns. A checksum needs a
    conversation's windows in order, so they pass one task, which keeps only the sums.
    """
    kinds = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = arrow_schema(kinds)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["conv_id"] != conv_id:
                    if conv_id is not None:
                        done.append((conv_id, n_turns, said.hexdigest(), n_learned, learned.hexdigest(), size))
                    conv_id, n_turns, n_learned, size = row["conv_id"], 0, 0, 0
                    said, learned = hashlib.sha256(), hashlib.sha256()
                for role, text in parsed(row["text"])[row["repeated"]:]:
                    said.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in row["learned"]:
                    text = unescaped(row["text"][span["start"]:span["end"]])
                    learned.update(text.encode())
                    n_learned += len(text)
                size += len(row["text"])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema) if done else (
                pa.RecordBatch.from_pylist([], schema=schema))
            done = []
        if conv_id is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (
                conv_id, n_turns, said.hexdigest(), n_learned, learned.hexdigest(), size)))], schema=schema)

    texts = written(windows(turns, description), "chat-windows")
    return texts.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(read, kinds)


def tokenizer_description(path: str | None = None) -> str:
    """The JSON text of the tokenizer at ``path``, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")
