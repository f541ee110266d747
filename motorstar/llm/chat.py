r"""Chat formatting that can always be read back.

A conversation becomes one text, each turn framed by control strings::

    <|im_start|>role
    text<|im_end|>

Each turn is first rendered as it stands and parsed again. Where the parser does
not return the same turn, the content is escaped: every ``<`` and ``|`` that only
backslashes separate get one more backslash between them, and a role's line
breaks and backslashes are spelled out. Parsing takes exactly that away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorstar.llm.common import bind, text_or_empty

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def parsed(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.char_length(role) + 2)
        return F.struct(unescaped_role(role).alias("role"),
                        unescaped(F.substring_index(body, END, 1)).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(bind(parts, lambda p: F.slice(p, F.lit(2), F.size(p))), turn)


def formatted_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                            role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``turns``, ``segments``, ``formatted`` and ``round_trip``.

    ``segments`` cuts the formatted text into (text, learned) parts; the learned
    ones are the assistant's texts, on which a model's loss is computed.
    ``round_trip`` tells that parsing gave the source back. Null roles and texts
    count as empty, rows without a conversation id form one conversation, and
    turns with the same number follow each other by role and text. One
    conversation is one text, so its turns have to fit into a task.
    """
    source = turns.select(F.col(conversation).alias("_id"), F.col(order).alias("turn"),
                          text_or_empty(role).alias("role"), text_or_empty(text).alias("text"))
    plain = F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(f"{END}\n"))
    same = parsed(plain) == F.array(F.struct("role", "text"))
    framed = source.withColumn("_same", same).select(
        "_id", F.struct("turn", "role", "text",
                        F.when(F.col("_same"), F.col("role")).otherwise(escaped_role(F.col("role"))).alias("head"),
                        F.when(F.col("_same"), F.col("text")).otherwise(escaped(F.col("text"))).alias("body"))
        .alias("row"))
    segments = F.flatten(F.transform("rows", lambda t: F.array(
        F.struct(F.concat(F.lit(START), t.head, F.lit("\n")).alias("text"), F.lit(False).alias("learned")),
        F.struct(t.body.alias("text"), (t.role == LEARNED_ROLE).alias("learned")),
        F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("learned")))))
    return (framed.groupBy("_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .select(F.col("_id").alias(conversation),
                    F.transform("rows", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"),
                    segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))
            .withColumn("round_trip", parsed(F.col("formatted")) == F.col("turns")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest the recovered turns and learned texts."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.learned), lambda s: unescaped(s.text)), "")
    recovered = F.transform(parsed(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return (formatted_conversations(turns)
            .withColumns({"_turns": recovered, "_learned": learned})
            .select("conv_id", F.size("_turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("_turns", ""), 256).alias("turns_sha256"),
                    F.char_length("_learned").cast("long").alias("loss_chars"),
                    F.sha2("_learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"),
                    "round_trip"))
