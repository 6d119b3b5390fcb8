"""Chat transcripts as training text with a loss mask.

A declarative template names the marks around every turn, the roles whose text
is learned, and which role may follow which. A finite-state machine walks every
conversation by that table and emits text segments with a loss flag each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which are learned, and their allowed order.

    ``follows`` maps each state (the role of the last turn, or ``start``) to the
    roles that may come next; ``final`` holds the roles a conversation may end on.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    final: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "start": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })


CHAT_TEMPLATE = ChatTemplate()

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, so that no text can hold a control string.

    Backslashes already between the two characters are kept behind the new one,
    which makes the change reversible; all other text stays as it is.
    """
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def _role_name(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


_SEGMENTS = "conv_id long, segment long, text string, loss boolean, valid boolean"


def _segments_of(template: ChatTemplate):
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, state, valid = object(), 0, "start", True
        for batch in batches:
            rows: list[tuple] = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv != current:
                    current, number, state, valid = conv, 0, "start", True
                valid = valid and role in template.follows.get(state, ())
                state = role
                for part, loss in ((template.turn_start + _role_name(role) + template.role_end, False),
                                   (escape(text), role in template.learned), (template.turn_end, False)):
                    rows.append((conv, number, part, loss, valid))
                    number += 1
            if rows:
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()),
                     pa.array(columns[3], pa.bool_()), pa.array(columns[4], pa.bool_())],
                    ["conv_id", "segment", "text", "loss", "valid"])

    return segments


def format_conversations(conversations: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Write every conversation as text segments with loss flags.

    ``conversations`` needs ``conv_id, turn, role, text``; other columns are
    ignored. Turns are taken by ``turn``, equal or null ones (first) by role and
    text; repeated rows are turns of their own. A null role or text is empty.
    Conversations that break the template's turn order are written too:
    ``valid`` turns false at the first turn out of order.

    Returns ``conv_id, segment`` (from 0), ``text, loss, valid``: three segments
    for each turn, of which only the text of learned roles carries loss. The
    segments of a conversation follow each other in one partition, and turns are
    streamed, so a long conversation is never held in memory.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_segments_of(template), _SEGMENTS))


def _digests(template: ChatTemplate):
    turn = re.compile(f"{re.escape(template.turn_start)}(.*?){re.escape(template.role_end)}"
                      f"(.*?){re.escape(template.turn_end)}", re.DOTALL)

    class Reader:
        """Reads one conversation back from its formatted text, turn by turn."""

        def __init__(self, conv: int | None):
            self.conv, self.text, self.chars, self.turns, self.loss_chars = conv, "", 0, 0, 0
            self.state, self.valid = "start", True
            self.all, self.learned = hashlib.sha256(), hashlib.sha256()

        def read(self, text: str, loss: bool, valid: bool) -> None:
            self.chars += len(text)
            self.valid = valid
            if loss:
                plain = unescape(text)
                self.loss_chars += len(plain)
                self.learned.update(plain.encode())
            self.text += text
            if text == template.turn_end:
                for role, said in turn.findall(self.text):
                    self.turns += 1
                    self.state = _role_of(role)
                    self.all.update(f"{self.state}\n{unescape(said)}\n".encode())
                self.text = ""

        def row(self) -> tuple:
            return (self.conv, self.turns, self.all.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars,
                    self.valid and self.state in template.final)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        reader, done = None, []
        for batch in batches:
            for conv, text, loss, valid in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "valid")), strict=True):
                if reader is None or conv != reader.conv:
                    if reader:
                        done.append(reader.row())
                    reader = Reader(conv)
                reader.read(text, loss, valid)
            if len(done) > 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)
                done = []
        if reader:
            done.append(reader.row())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)

    return digest


def read_back(segments: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Parse formatted conversations and digest what they say.

    ``segments`` is the result of :func:`format_conversations`, in its order.
    Returns per conversation: ``conv_id, n_turns, turns_sha256`` (role, line feed,
    text, line feed of every turn), ``loss_chars`` and ``loss_sha256`` (all text
    under the loss mask, unescaped), ``formatted_chars`` and ``valid`` (turns in
    order and a final role last).
    """
    return segments.mapInArrow(
        _digests(template), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long, valid boolean")
