"""Rebuilds chats from event logs and renders them for training.

A log has one row per event: its conversation, the message it belongs to, its sequence number and kind.

* ``message``: a complete message of its own.
* ``delta``: the next piece of a streamed message.
* ``edit``: new text in place of what the message said.
* ``regenerate``: the text so far is dropped; later deltas make a new one.

Each message is rendered with marks around it. Control strings inside texts get a backslash after their first
character, one more than they had, so no text can open or close a turn and every text can be read back.
The loss mask covers what the assistant says, without the marks.

Logs are range-partitioned by conversation and message and sorted by sequence, then folded one message at a
time: a task holds one message, and a very long conversation spreads over tasks. Null texts and roles count
as empty, null places come first, and equal events are kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat formats in common use read as control tokens; all begin with < or [.
CONTROL_STRINGS = (
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>",
    "<s>", "</s>", "<unk>", "<pad>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
_RESTS = {first: "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS if c[0] == first) for first in "<["}
_CONTROL = re.compile("|".join(rf"(?<={re.escape(first)})\\*(?=(?:{rests}))" for first, rests in _RESTS.items()))
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE), re.DOTALL)
ORDER = ["conv_id", "message", "seq", "kind", "role", "text"]


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][1:], text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn with its marks, and the part of it under the loss mask."""
    head, body = f"{OPEN}{quote(role, safe=' ')}\n", escape(text)
    end = len(head) + len(body) if role == "assistant" else len(head)
    return head + body + CLOSE, len(head), end


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a rendered turn."""
    role, body = _TURN.fullmatch(formatted).groups()
    return unquote(role), unescape(body)


def _fold(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Final messages from sorted events; a message may span batches."""
    def final(message: tuple, role: str, texts: list[str]) -> tuple:
        return (*message, *render(role, "".join(texts)))

    open_message, role, texts = None, "", []
    for batch in batches:
        done = []
        for conv_id, message, seq, kind, speaker, text in batch[ORDER].itertuples(index=False, name=None):
            same = open_message and open_message[:2] == (conv_id, message)
            if kind == "message" or not same:
                if open_message:
                    done.append(final(open_message, role, texts))
                open_message, role, texts = (conv_id, message, seq), speaker, []
            if kind in ("edit", "regenerate"):
                texts = []
            if kind != "regenerate":
                texts.append(text)
        yield pd.DataFrame(done, columns=["conv_id", "message", "seq", "formatted", "loss_start", "loss_end"])
    if open_message:
        yield pd.DataFrame([final(open_message, role, texts)], columns=["conv_id", "message", "seq", "formatted", "loss_start", "loss_end"])


def format_events(events: DataFrame) -> DataFrame:
    """One row per final message: its rendered text and the code points under the loss mask."""
    known = events.select(
        F.col("conv_id").cast("string"), F.coalesce(F.col("message").cast("long"), F.lit(-(2**62))).alias("message"),
        F.coalesce(F.col("seq").cast("long"), F.lit(-(2**62))).alias("seq"), F.coalesce("kind", F.lit("message")).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = known.repartitionByRange("conv_id", "message").sortWithinPartitions(*ORDER)
    return ordered.mapInPandas(_fold, "conv_id string, message long, seq long, formatted string, loss_start int, loss_end int")


def _digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv_id, n, loss, size, turns, masked, begun = None, 0, 0, 0, None, None, False
    for batch in batches:
        done = []
        for own_id, formatted, start, end in batch[["conv_id", "formatted", "loss_start", "loss_end"]].itertuples(index=False, name=None):
            if not begun or own_id != conv_id:
                if begun:
                    done.append((conv_id, n, turns.hexdigest(), loss, masked.hexdigest(), size))
                conv_id, n, loss, size, turns, masked, begun = own_id, 0, 0, 0, hashlib.sha256(), hashlib.sha256(), True
            role, text = read_turn(formatted)
            turns.update(f"{role}\n{text}\n".encode())
            learnt = unescape(formatted[start:end])
            masked.update(learnt.encode())
            n, loss, size = n + 1, loss + len(learnt), size + len(formatted)
        yield pd.DataFrame(done, columns=columns)
    if begun:
        yield pd.DataFrame([(conv_id, n, turns.hexdigest(), loss, masked.hexdigest(), size)], columns=columns)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Per conversation, checksums of the turns and of the text under the loss mask, read back from the output.

    A checksum needs its conversation in order, so one task reads it through, a message at a time.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "message", "seq", "formatted")
    return ordered.mapInPandas(_digest, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format a table of complete turns (conv_id, turn, role, text) and return its checksums."""
    events = turns.select("conv_id", F.col("turn").alias("message"), F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    found = digest_conversations(format_events(events))
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
