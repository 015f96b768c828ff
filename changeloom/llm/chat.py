r"""Turns conversations into training examples, one for each reply of the assistant.

An example holds all turns up to a reply, and only that reply is trained on. In
the template a turn is ``<turn ROLE>``, its text and ``</turn>``, each on lines of
their own. A text may hold anything, also those marks: a backslash goes before
each backslash and before a ``<`` that would begin a mark. So a mark of the
template always stands after a line end, one from a text after a backslash, and
taking the backslashes away gives the text back.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.batches import map_rows

ASSISTANT = "assistant"
END = "\n</turn>\n"

_CONTROL = re.compile(r"\\|<(?=/?turn)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_EXAMPLE = "conv_id long, example int, text string, loss_start int, loss_end int"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def render_turn(role: str, text: str) -> tuple[str, int]:
    """A turn in the template, and where its text begins. A line end in a role is written ``\\n``."""
    head = f"<turn {escape(role)}>".replace("\n", "\\n") + "\n"
    return head + escape(text) + END, len(head)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = []
    for part in text.split(END)[:-1]:
        head, _, body = part.partition("\n")
        turns.append((unescape(head[len("<turn "):-1]), unescape(body)))
    return turns


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Expand ``conversations`` (conv_id, turn, role, text) into examples.

    Returns conv_id, example (from 0), text, and loss_start and loss_end: the
    code points of the text that are trained on. Turns after the last reply, or of
    a conversation without one, come as a last example with nothing to train on,
    so each conversation can be read back from its longest example. Null roles
    and texts count as empty. Turns go by their number, those without one first
    and equal ones by role and text; repeated rows are repeated turns. Rows
    without a conv_id form one conversation. An empty table gives no examples.
    """
    clean = conversations.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                     F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    ordered = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def make():
        def work(rows):
            out = {k: [] for k in ("conv_id", "example", "text", "loss_start", "loss_end")}
            for conv_id, turns in zip(rows["conv_id"], rows["turns"]):
                context, example = "", 0
                for k, turn in enumerate(turns):
                    shown, begin = render_turn(turn["role"], turn["text"])
                    begin, context = begin + len(context), context + shown
                    reply = turn["role"] == ASSISTANT
                    if reply or k == len(turns) - 1:
                        end = len(context) - len(END) if reply else begin
                        for name, value in zip(out, (conv_id, example, context, begin, end)):
                            out[name].append(value)
                        example += 1
            return out
        return work

    return map_rows(ordered, _EXAMPLE, make, rows=64)


def read_conversations(examples: DataFrame) -> DataFrame:
    """Read each conversation back from its formatted examples.

    Returns conv_id, n_turns, turns_sha256 (role, line end, text, line end of each
    turn), loss_chars and loss_sha256 (all text trained on, in order) and
    formatted_chars (the length of the longest example, which holds all turns).
    """
    loss = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))).alias("losses"))

    def make():
        def digest(text):
            return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

        def work(rows):
            turns = [parse_turns(t) for t in rows["text"]]
            losses = ["".join(unescape(x["loss"]) for x in parts) for parts in rows["losses"]]
            return {"conv_id": rows["conv_id"], "n_turns": [len(t) for t in turns],
                    "turns_sha256": [digest("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                    "loss_chars": [len(x) for x in losses], "loss_sha256": [digest(x) for x in losses],
                    "formatted_chars": [len(t) for t in rows["text"]]}
        return work

    return map_rows(whole, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                           "formatted_chars long", make, rows=64)
