"""Rebuilding conversations from their event log and formatting them for training.

A log row is an event of one turn: ``message`` opens a message with its text,
``delta`` appends a streamed piece, ``edit`` replaces the text, ``regenerate``
discards it and starts again with its own text, ``delete`` removes the message.
Events of different turns do not touch each other, so a long conversation is
folded by many tasks. Each final message becomes one marked segment; a
conversation is the concatenation of its segments in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classledger.llm.streams import by_key, frames

# "### role: text</turn>\n". Inside roles and texts a backslash starts an
# escape, so neither mark can appear there.
ESCAPES = {"\\": "\\\\", "#": "\\h", "<": "\\l", ":": "\\c", "\n": "\\n"}
CONTROL_IN_TEXT = re.compile(r"\\|#(?=##)|<(?=/turn>)")
CONTROL_IN_ROLE = re.compile(r"[\\#<:\n]")
ESCAPED = re.compile(r"\\(.)")
PLAIN = {escape[1]: mark for mark, escape in ESCAPES.items()}
SEGMENT = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.S)

NONE = -(1 << 63)  # stands for a null id inside the tasks, where pandas would turn the column into floats

MESSAGES = "conv_id bigint, turn bigint, place bigint, role string, formatted string, loss_start int, loss_end int"
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint")


def escape(text: str, control: re.Pattern) -> str:
    return control.sub(lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: PLAIN[m[1]], text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message's segment and the stretch of it that training loss covers (empty unless an assistant's)."""
    head, body = f"### {escape(role, CONTROL_IN_ROLE)}: ", escape(text, CONTROL_IN_TEXT)
    end = len(head) + (len(body) if role == "assistant" else 0)
    return f"{head}{body}</turn>\n", len(head), end


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Roles and texts of a formatted conversation, or a part of it that ends with a segment."""
    for m in SEGMENT.finditer(formatted):
        yield unescape(m[1]), unescape(m[2])


def fold(events) -> Iterator[tuple[int, str, str]]:
    """Final messages of one turn: place, role, text. ``events``: place, kind, role, text in order."""
    opened, pieces = None, []
    for place, kind, role, text in events:
        if kind == "message" or opened is None and kind != "delete":
            if opened:
                yield *opened, "".join(pieces)
            opened, pieces = (place, role), [text]
        elif kind == "delta":
            pieces.append(text)
        elif kind in ("edit", "regenerate"):
            pieces = [text]
        elif kind == "delete":
            opened = None
        else:
            raise ValueError(f"unknown kind of event: {kind}")
    if opened:
        yield *opened, "".join(pieces)


def format_chats(log: DataFrame) -> DataFrame:
    """One formatted segment per final message.

    ``log``: ``conv_id``, ``turn``, ``seq``, ``kind``, ``role``, ``text``; other
    columns are ignored. Returns ``conv_id``, ``turn``, ``place`` (order within
    the turn), ``role``, ``formatted``, and ``loss_start`` and ``loss_end`` (the
    characters of ``formatted`` under the loss mask). Null roles and texts are
    empty and null turns come first. Events with equal ``seq`` are taken in order
    of role and text; a repeated ``message`` event is a message of its own. A
    turn's first event opens a message whatever its kind.
    """
    events = log.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NONE)).alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(NONE)).alias("turn"),
        F.coalesce(F.col("seq").cast("long"), F.lit(0)).alias("seq"), F.coalesce("kind", F.lit("message")).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )

    def messages(batches):
        return frames((
            (conv, turn, place, role, *render(role, text))
            for (conv, turn), rows in by_key(batches, 2)
            for place, role, text in fold((i, *row[3:]) for i, row in enumerate(rows))
        ), MESSAGES)

    ordered = events.repartition("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
    return with_nulls(ordered.mapInPandas(messages, MESSAGES), "conv_id", "turn")


def with_nulls(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({c: F.nullif(F.col(c), F.lit(NONE)) for c in columns})


def digest_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted segments.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn;
    ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss mask. A
    conversation passes through its task as a stream; only running hashes are held.
    """
    def digest(conv, rows):
        turns, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for _, _, _, formatted, start, end in rows:
            for role, text in parse(formatted):
                turns.update(f"{role}\n{text}\n".encode())
                n += 1
            learned = unescape(formatted[start:end])
            loss.update(learned.encode())
            loss_chars += len(learned)
            chars += len(formatted)
        return conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def digests(batches):
        return frames((digest(conv, rows) for (conv,), rows in by_key(batches, 1)), DIGESTS)

    keys = [F.coalesce(c, F.lit(NONE)).alias(c) for c in ("conv_id", "turn")]
    ordered = messages.select(*keys, "place", "formatted", "loss_start", "loss_end")
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "place")
    return with_nulls(ordered.mapInPandas(digests, DIGESTS), "conv_id")


def conversation_log(conversations: DataFrame) -> DataFrame:
    """A table of finished turns (``conv_id``, ``turn``, ``role``, ``text``) as a log of ``message`` events."""
    return conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
