"""Conversations as training text in windows of bounded length.

Turns keep their order. Prefix sums of their token counts choose how many fit into a
window; a window never cuts a turn. A turn counts as it stands in the window, with its
role, marks and escapes, so the sum is what a trainer gets. Each window after the first
begins with the system turn and the latest turns that fit into a limited history, so the
model sees what came before; the history makes room for a turn that fits only without it, the system turn always stays.
Only assistant texts are learned, and each only once: repeated turns stay outside the
loss mask.

Marks around a turn cannot be forged by its text: control strings inside a text get
a backslash in front, one more than they had, which reading takes away again.

Null roles and texts count as empty. Turns with the same number are ordered by role
and text; repeated rows are turns of their own. Rows without a conversation id form
one conversation. Only a turn that does not fit beside the system turn has a window that exceeds the budget. The
turns of a conversation pass through a task one by one, so its length is not limited
by memory.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.bpe import Codec

BUDGET = 2048
HISTORY = 512

END = "\n</turn>\n"
CONTROL = re.compile(r"(\\*(?:### |</turn>))")
ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")
TURN = re.compile(r"### ((?:[^:\\\n]|\\.)*):\n(.*?)\n</turn>\n", re.DOTALL)

WINDOW = "conv_id long, window int, n_repeated int, n_tokens long, text string, loss array<struct<start:int,end:int>>"
WINDOW_ARROW = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("n_repeated", pa.int32()), ("n_tokens", pa.int64()),
                          ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

Turn = tuple[str, str, int]  # role, text, tokens


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def _role(role: str) -> str:
    return role.replace("\\", "\\\\").replace(":", "\\:").replace("\n", "\\n")


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def _marked(role: str, text: str) -> tuple[str, str, str]:
    """A turn as it stands in a window: the line before its text, the text and the mark after it."""
    return f"### {_role(role)}:\n", escape(text), END


def _window(repeated: list[Turn], new: list[Turn]) -> tuple[str, list[dict[str, int]], int]:
    out, loss, at = [], [], 0
    for i, (role, text, _) in enumerate([*repeated, *new]):
        head, body, end = _marked(role, text)
        if role == "assistant" and i >= len(repeated):
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, end]
        at += len(head) + len(body) + len(end)
    return "".join(out), loss, sum(t[2] for t in [*repeated, *new])


def windows_of(turns: Iterable[Turn], budget: int = BUDGET, history: int = HISTORY) -> Iterator[tuple[int, str, list, int]]:
    """Cut a conversation into windows: how many turns repeat, the text, its loss spans and tokens."""
    system: list[Turn] = []
    recent: list[Turn] = []
    waiting: list[Turn] = []

    def repeated() -> list[Turn]:
        sums = list(accumulate(t[2] for t in reversed(recent)))
        kept = bisect_right(sums, history)
        return [*(s for s in system if not any(s is t for t in recent[len(recent) - kept:])), *recent[len(recent) - kept:]]

    start: list[Turn] = []
    used = 0
    for first, turn in enumerate(turns):
        if waiting and used + turn[2] > budget:
            yield len(start), *_window(start, waiting)
            recent = [*recent, *waiting]
            start = repeated()
            recent = [t for t in start if not any(t is s for s in system)]
            waiting, used = [], sum(t[2] for t in start)
            while start and used + turn[2] > budget and len(start) > len(system):  # a long turn leaves less room for history
                used -= start.pop(len(system))[2]
        if not first and turn[0] == "system":
            system = [turn]
        waiting.append(turn)
        used += turn[2]
    if waiting:
        yield len(start), *_window(start, waiting)


def _with_tokens(turns: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``n_tokens``, the tokens of each turn as it stands in a window.

    No token spans two turns, as the line end between them is always a piece of its own.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks)  # the size of the vocabulary
    names = turns.columns
    role, text = names.index("role"), names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            pairs = zip(batch.column(role).to_pylist(), batch.column(text).to_pylist())
            sizes = [len(codec.encode("".join(_marked(r or "", t or "")))) // 4 for r, t in pairs]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], [*names, "n_tokens"])

    return turns.mapInArrow(run, turns.select("*", F.lit(0).cast("long").alias("n_tokens")).schema)


def format_conversations(conversations: DataFrame, ranks: dict[bytes, int], budget: int = BUDGET,
                         history: int = HISTORY) -> DataFrame:
    """One row per window, the windows of a conversation in order within one partition.

    ``ranks`` is the vocabulary that counts the tokens. ``n_repeated`` leading turns
    repeat earlier ones; ``loss`` lists the code points of ``text`` to learn from.
    """
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    # Counted before a conversation's turns meet in one task.
    rows = (_with_tokens(turns, ranks).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "role", "text", "n_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (t for batch in batches for t in zip(*(c.to_pylist() for c in batch.columns)))
        made = []
        for conv_id, own in groupby(turns, itemgetter(0)):
            sized = ((role or "", text or "", tokens) for _, role, text, tokens in own)
            for number, (repeated, text, loss, tokens) in enumerate(windows_of(sized, budget, history)):
                made.append((conv_id, number, repeated, tokens, text, loss))
                if len(made) >= 500:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), WINDOW_ARROW)], schema=WINDOW_ARROW)
                    made = []
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), WINDOW_ARROW)], schema=WINDOW_ARROW)

    return rows.mapInArrow(run, WINDOW)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns of a window as (role, text)."""
    return [(_plain_role(m[1]), unescape(m[2])) for m in TURN.finditer(text)]


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back, one row per conversation: its turns without repeats and its learned text, as digests."""
    names = [field.split()[0] for field in DIGESTS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for conv_id, own in groupby(rows, itemgetter(0)):
            turns, learned, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, repeated, text, loss in own:
                chars += len(text)
                for role, body in read_turns(text)[repeated:]:
                    n_turns += 1
                    turns.update(f"{role}\n{body}\n".encode())
                for span in loss:
                    plain = unescape(text[span["start"]:span["end"]])
                    loss_chars += len(plain)
                    learned.update(plain.encode())
            found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars))
        if found:
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    return windows.select("conv_id", "n_repeated", "text", "loss").mapInArrow(run, DIGESTS)
