"""Conversations as training text, with what the model should learn marked.

A declarative template names the control strings, the order in which roles
may speak (a finite-state machine) and the roles that are learned from.
``format_conversations`` emits text segments with a loss flag each;
``read_conversations`` reads the turns back from those segments.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Control strings start with "<|". Inside a text one backslash more goes
# between the two characters, and reading takes it away again.
OPENING = re.compile(r"<(\\*)\|")
ESCAPED_OPENING = re.compile(r"<\\(\\*)\|")


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written and which role may follow which.

    ``order`` maps a role to those that may speak next, "" being the start.
    ``turn_start`` and ``turn_end`` must start with "<|".
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    learned: tuple[str, ...] = ("assistant",)


def escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED_OPENING.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role stands on a line of its own, so its line ends are escaped too."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(
        r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role), flags=re.DOTALL
    )


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Segments (conv_id, segment, text, loss, in_order) of every conversation.

    Turns are taken by turn number (null first), ties by role, then text;
    repeated rows stay. A null role or text is empty, and rows without a
    conv_id form one conversation. A turn gives three segments: its opening,
    its text and its end; only the text of a learned role has the loss flag.
    ``in_order`` is false for a turn whose role may not speak there; the
    order then goes on from that role. Other columns are dropped. Rows
    stream through the task, so a conversation's length is no limit; the
    segments of a conversation come out together and in order.
    """
    schema = "conv_id long, segment long, text string, loss boolean, in_order boolean"

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, spoke, number = object(), "", 0
        for batch in batches:
            rows = []
            for turn in batch.to_pylist():
                if turn["conv_id"] != current:
                    current, spoke, number = turn["conv_id"], "", 0
                role, text = turn["role"] or "", turn["text"] or ""
                fits = role in template.order.get(spoke, ())
                opening = f"{template.turn_start}{escape_role(role)}\n"
                for part, loss in (
                    (opening, False),
                    (escape(text), role in template.learned),
                    (f"{template.turn_end}\n", False),
                ):
                    rows.append((current, number, part, loss, fits))
                    number += 1
                spoke = role
            yield _batch(rows, ("conv_id", "segment", "text", "loss", "in_order"), "llsbb")

    return (
        conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(segments, schema)
    )


def read_conversations(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read the turns back and digest them, one row per conversation.

    ``segments`` must come straight from ``format_conversations``. Turns are
    found by the control strings in the joined text, not by the segments'
    bounds. ``turns_sha256`` covers role, line end, text, line end of every
    turn; ``loss_chars`` and ``loss_sha256`` cover all text under the loss
    flag; ``in_order`` says whether the roles spoke in an allowed order.
    """
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long, in_order boolean"
    )
    names = [part.split()[0] for part in schema.split(", ")]
    end = f"{template.turn_end}\n"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> tuple:
            return (
                current,
                state["turns"],
                state["all"].hexdigest(),
                state["loss_chars"],
                state["loss"].hexdigest(),
                state["chars"],
                state["in_order"],
            )

        for batch in batches:
            rows = []
            for part in batch.to_pylist():
                if state is None or part["conv_id"] != current:
                    if state is not None:
                        rows.append(row())
                    current = part["conv_id"]
                    state = {"turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256()}
                    state |= {"loss_chars": 0, "chars": 0, "in_order": True, "open": []}
                state["chars"] += len(part["text"])
                state["in_order"] &= part["in_order"]
                state["open"].append(part["text"])
                if part["loss"]:
                    learned = unescape(part["text"])
                    state["loss_chars"] += len(learned)
                    state["loss"].update(_bytes(learned))
                if part["text"].endswith(end):
                    for turn in "".join(state["open"]).split(end)[:-1]:
                        role, text = turn.removeprefix(template.turn_start).split("\n", 1)
                        state["turns"] += 1
                        state["all"].update(_bytes(f"{unescape_role(role)}\n{unescape(text)}\n"))
                    state["open"] = []
            yield _batch(rows, names, "llslslb")
        if state is not None:
            yield _batch([row()], names, "llslslb")

    return segments.mapInArrow(read, schema)


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "replace")


def _batch(rows: list[tuple], names, kinds: str) -> pa.RecordBatch:
    types = {"l": pa.int64(), "s": pa.string(), "b": pa.bool_()}
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, types[k]) for c, k in zip(columns, kinds, strict=True)], list(names)
    )
