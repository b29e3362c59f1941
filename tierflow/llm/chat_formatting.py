"""Conversations as training texts, with the places that a model learns to write.

A compiled template (see ``chat_template``) renders each conversation. The usual
one marks turns with control strings; wherever a text itself holds such a string
it is escaped, so that nobody can fake a turn, and reading back restores it.
Long conversations are rendered in parts of bounded size that follow each other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.chat_template import Template, as_text
from tierflow.llm.ranking import add_rank

START, END = "<|im_start|>", "<|im_end|>"
TURNS = (
    "{% for message in messages %}" + START + "{{ message.role | line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | guard }}{% endgeneration %}"
    "{% else %}{{ message.text | guard }}{% endif %}" + END + "\n{% endfor %}"
    "{% if ask %}" + START + "assistant\n{% endif %}"
)
# A conversation of more turns than this is rendered in parts.
PART_TURNS = 1000
PLACES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
FORMATTED = "text string, generated array<struct<start: long, end: long>>"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def guard(value: object) -> str:
    """The text with one more bar in every ``<|``, so that it holds no control string."""
    return re.sub(r"<(\|+)", r"<|\1", as_text(value))


def unguard(text: str) -> str:
    """The text that ``guard`` was given."""
    return re.sub(r"<\|(\|+)", r"<\1", text)


def line(value: object) -> str:
    """A guarded text on one line."""
    return guard(value).replace("\\", "\\\\").replace("\n", "\\n")


def unline(text: str) -> str:
    """The text that ``line`` was given."""
    return unguard(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text))


FILTERS = {"guard": guard, "line": line}


def format_conversations(turns: DataFrame, source: str = TURNS, constants: dict | None = None) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) by a template.

    Returns conv_id, part, parts, ``text`` and ``generated``, the places of
    generated text in code points. Conversations of up to PART_TURNS turns have
    one part, numbered 0; the texts of longer ones continue from part to part.
    Turns stand in order of turn, null first; turns of one number in order of
    role and text. Null roles and texts are empty, and rows without a conv_id
    form one conversation. Other columns are ignored; an empty table gives no
    rows. A template that looks at a whole conversation at once gets long ones
    whole too.
    """
    template = Template(source, constants, FILTERS)
    rows = turns.select("conv_id", "turn", "role", "text")
    long = rows.groupBy("conv_id").count().filter(F.col("count") > PART_TURNS).withColumnsRenamed({"conv_id": "_conv", "count": "size"})
    long = long.checkpoint()
    place = {"part": F.lit(0), "parts": F.lit(1), "size": F.lit(None).cast("long")}
    if template.divides and not long.isEmpty():
        is_long = F.col("conv_id").eqNullSafe(F.col("_conv"))
        ranked = add_rank(rows.join(long, is_long), [F.col(c) for c in ("conv_id", "turn", "role", "text")])
        starts = ranked.groupBy("_conv").agg(F.min("rank").alias("_start")).withColumnRenamed("_conv", "_c")
        cut = ranked.join(starts, F.col("conv_id").eqNullSafe(F.col("_c")))
        parts = {"part": F.floor((F.col("rank") - F.col("_start")) / PART_TURNS).cast("int"), "parts": F.ceil(F.col("size") / PART_TURNS).cast("int")}
        columns = ["conv_id", "turn", "role", "text", "part", "parts", "size"]
        rows = rows.join(long, is_long, "left_anti").withColumns(place).select(columns).unionByName(cut.withColumns(parts).select(columns))
    else:
        rows = rows.withColumns(place)

    @F.arrow_udf(FORMATTED)
    def render(messages: pa.Array, part: pa.Array, size: pa.Array) -> pa.Array:
        texts, generated = [], []
        for listed, number, of in zip(*(column.to_pylist() for column in (messages, part, size)), strict=True):
            text, places = template.render(listed, number * PART_TURNS, len(listed) if of is None else of)
            texts.append(text)
            generated.append([{"start": a, "end": b} for a, b in places])
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(generated, PLACES)], ["text", "generated"])

    grouped = rows.groupBy("conv_id", "part", "parts", "size").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("messages")
    )
    return grouped.select("conv_id", "part", "parts", render("messages", "part", "size").alias("f")).select("conv_id", "part", "parts", "f.*")


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a text rendered by the usual template."""
    turns = []
    for piece in text.split(START)[1:]:
        role, _, rest = piece.partition("\n")
        turns.append((unline(role), unguard(rest[: rest.rindex(END)])))
    return turns


class _Digests:
    """Digests of one conversation, part by part."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, text: str, generated: list[dict]) -> None:
        for role, said in read_turns(text):
            self.turns.update(f"{role}\n{said}\n".encode())
            self.n_turns += 1
        for place in generated:
            learned = unguard(text[place["start"] : place["end"]])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.chars += len(text)

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What texts of the usual template hold, read back from them, one row per conversation.

    n_turns; turns_sha256, over role and text of every turn, each ended by a
    new line; loss_chars and loss_sha256, over all generated text; and
    formatted_chars. Parts of a long conversation are read one after the other,
    never held together.
    """
    names = [name.split()[0] for name in DIGESTS.split(", ")]

    @F.arrow_udf(DIGESTS.partition(", ")[2])
    def read(text: pa.Array, generated: pa.Array) -> pa.Array:
        out = []
        for one, places in zip(text.to_pylist(), generated.to_pylist(), strict=True):
            digests = _Digests()
            digests.add(one, places)
            out.append(dict(zip(names[1:], digests.row(), strict=True)))
        return pa.array(out, pa.struct([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names[1:]]))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = _Digests()
        for batch in batches:
            for row in batch.to_pylist():
                digests.add(row["text"], row["generated"])
                if row["part"] == row["parts"] - 1:
                    done = (row["conv_id"], *digests.row())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], pa.string() if n.endswith("sha256") else pa.int64()) for n, v in zip(names, done, strict=True)], names
                    )
                    digests = _Digests()

    short = formatted.filter("parts = 1").select("conv_id", read("text", "generated").alias("d")).select("conv_id", "d.*")
    long = formatted.filter("parts > 1").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return short.unionByName(long.mapInArrow(follow, DIGESTS))
