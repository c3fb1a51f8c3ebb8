r"""Chat conversations as one marked text each, with Spark expressions only.

A run of turns by one role becomes ``<|turn|>role<|text|>text<|more|>text<|end|>``.  Strings in a role
or text that a template or tokenizer could take for control (``<|``, ``<s>``, ``</s>``, ``[INST]``,
``[/INST]``) get a ``~`` behind their first character, and strings that look escaped get another one, so
:func:`parse_chat` returns every turn as it was.

The loss mask is a run length code: per turn, how many code points to skip and how many to learn.  Only
the assistant's texts are learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAIL = r"(?=~*(?:\||/?s>|/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])" + _TAIL, "$1~")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])~" + _TAIL, "$1")


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, formatted, loss_runs) per conversation.

    Turns go by number, then role and text; null numbers come first, null roles and texts are empty.
    Repeated rows are turns of their own.
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    chats = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), filled(role).alias("role"), filled(text).alias("text")))).alias("_turns"))
    # What each turn adds: a head that depends on the turn before, its text, and the end of a run.
    role_at = lambda i: F.get(F.col("_turns"), i).role
    parts = F.transform("_turns", lambda t, i: F.struct(
        F.when((i > 0) & role_at(i - 1).eqNullSafe(t.role), F.lit("<|more|>"))
        .otherwise(F.concat(F.lit("<|turn|>"), escape(t.role), F.lit("<|text|>"))).alias("head"),
        escape(t.text).alias("text"),
        F.when(role_at(i + 1).eqNullSafe(t.role), F.lit("")).otherwise(F.lit("<|end|>")).alias("tail"),
        (t.role == "assistant").alias("learn")))
    runs = F.transform("_parts", lambda p: F.struct(
        (F.length(p["head"]) + F.when(p.learn, 0).otherwise(F.length(p.text) + F.length(p.tail))).alias("skip"),
        F.when(p.learn, F.length(p.text)).otherwise(0).alias("learn"),
        F.when(p.learn, F.length(p.tail)).otherwise(0).alias("then_skip")))
    joined = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p.text, p.tail)), "")
    return chats.withColumn("_parts", parts).select(conversation, joined.alias("formatted"), runs.alias("loss_runs"))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(F.regexp_replace(block, r"<\|end\|>\z", ""), r"<\|text\|>", 2)
        return F.transform(F.split(halves[1], r"<\|more\|>"),
                           lambda t: F.struct(unescape(halves[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def masked_text(formatted: Column, loss_runs: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<at: int, size: int>>").alias("learnt"))
    walked = F.aggregate(loss_runs, start, lambda done, run: F.struct(
        (done.at + run.skip + run.learn + run.then_skip).alias("at"),
        F.when(run.learn > 0, F.concat(done.learnt, F.array(F.struct((done.at + run.skip).alias("at"), run.learn.alias("size")))))
        .otherwise(done.learnt).alias("learnt")))
    return F.array_join(F.transform(walked.learnt, lambda part: unescape(F.substring(formatted, part.at, part["size"]))), "")


def chat_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Format ``turns``, read them back from the result, and return counts and digests of what came back.

    The loss columns are those of the text under the mask.
    """
    chats = (format_chats(turns, conversation).withColumn("_back", parse_chat(F.col("formatted")))
             .withColumn("_learnt", masked_text(F.col("formatted"), F.col("loss_runs"))))
    said = F.array_join(F.transform("_back", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        conversation, F.size("_back").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("_learnt").cast("long").alias("loss_chars"), F.sha2("_learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
