"""Conversations rebuilt from logs of events and written in a chat template.

A log has an event for each thing that happened to a message: its ``start``, streamed
``delta`` text, an ``edit`` that replaces the text, or a ``regenerate`` that drops it before
new deltas come. Events are sorted within their conversation and folded one after another, so a
task holds a single message at a time, however long the conversation.

The template writes ``<turn ROLE>`` and a line break, the text, ``</turn>`` and a line break. Inside
texts, a backslash goes after the ``<`` of everything that reads like such a mark, one more if there are
some already, and reading takes it away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A conversation is cut into parts, each of whole turns, once a part has so many characters.
PART_CHARS = 1_000_000

_MARK = re.compile(r"<(\\*)(/?turn)")
_ESCAPED = re.compile(r"<\\(\\*)(/?turn)")
_TURN = re.compile(r"<turn ([^>\n]*)>\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and from where to where it holds the text."""
    head, body = f"<turn {quote(role, safe=' ')}>\n", escape(text)
    return f"{head}{body}</turn>\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text and place of the (still escaped) text of each turn."""
    for m in _TURN.finditer(formatted):
        yield unquote(m[1]), unescape(m[2]), m.start(2), m.end(2)


def fold_events(events: Iterator[tuple]) -> Iterator[tuple]:
    """Messages (conversation, role, text) from events (conversation, turn, kind, role, text) in order.

    Events other than a start that come before any start of their turn begin a message too.
    """
    at, role, text = None, "", []
    for conversation, turn, kind, who, new in events:
        if at != (conversation, turn) or kind == "start":
            if at is not None:
                yield at[0], role, "".join(text)
            at, role, text = (conversation, turn), who or "", []
        if kind in ("edit", "regenerate"):
            text = []
        text.append(new or "")
    if at is not None:
        yield at[0], role, "".join(text)


def format_conversations(events: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Formatted conversations: ``conv_id``, ``part`` from 0, ``text`` and ``spans``.

    ``events`` has conv_id, turn, seq, kind, role and text. Turns come in order, null turns first; within a
    turn events go by seq, and equal ones by role and text, so reruns agree. Null roles and texts are
    empty; a null kind is a start. Rows with a null conv_id are one conversation. Repeated starts are
    messages of their own.

    ``spans`` are the [from, to) places, in characters of ``text``, of what a model should learn: the texts
    of the role ``learn_from``. Most conversations have one part; the parts of a longer one join up.
    """
    columns = [F.col(c) for c in ("conv_id", "turn", "seq", "kind", "role", "text")]
    ordered = events.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clean = lambda v: None if v is None or v != v else v
        rows = (
            (clean(c), clean(t), k or "start", r, x)
            for pdf in frames
            for c, t, k, r, x in zip(pdf.conv_id, pdf.turn, pdf.kind, pdf.role, pdf.text)
        )
        now, part, texts, spans, size, done = None, 0, [], [], 0, []

        def close() -> None:
            done.append((now, part, "".join(texts), spans))

        for conversation, role, text in fold_events(rows):
            if texts and (conversation != now or size > PART_CHARS):
                close()
                part = part + 1 if conversation == now else 0
                texts, spans, size = [], [], 0
                if len(done) >= 200 or size > PART_CHARS:
                    yield pd.DataFrame(done, columns=["conv_id", "part", "text", "spans"]).astype({"conv_id": "Int64"})
                    done.clear()
            now = conversation
            turn, begin, end = render_turn(role, text)
            if role == learn_from:
                spans.append([size + begin, size + end])
            texts.append(turn)
            size += len(turn)
        if texts:
            close()
        yield pd.DataFrame(done, columns=["conv_id", "part", "text", "spans"]).astype({"conv_id": "Int64"})

    return ordered.mapInPandas(render, "conv_id bigint, part int, text string, spans array<array<int>>")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, one row for each.

    ``turns_sha256`` is over role, line break, text and line break of each turn; ``loss_chars`` and
    ``loss_sha256`` are over the texts in the spans, without escapes; ``formatted_chars`` counts
    the characters of the formatted text.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: list = []
        for pdf in frames:
            done = []
            for conversation, part, text, spans in zip(pdf.conv_id, pdf.part, pdf.text, pdf.spans):
                if part == 0:
                    if state:
                        done.append(_row(state))
                    state = [None if conversation != conversation else conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, _, _ in read_turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                for begin, end in spans:
                    learnt = unescape(text[begin:end])
                    state[3] += len(learnt)
                    state[4].update(learnt.encode())
                state[5] += len(text)
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
        if state:
            yield pd.DataFrame([_row(state)], columns=names).astype({"conv_id": "Int64"})

    return ordered.mapInPandas(
        digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def _row(state: list) -> tuple:
    return tuple(x.hexdigest() if hasattr(x, "hexdigest") else x for x in state)
