"""Final conversations from a log of chat events, rendered for training.

A message grows from the events of its turn: ``open`` starts it with a role,
``delta`` appends streamed text, ``edit`` replaces the text, ``regenerate``
throws it away so that later deltas build a new answer. Events may arrive in
any order and are folded by their sequence number.

A finished turn is rendered as ``<s>[INST]role[/INST]text</s>``. Where a text
or a role holds one of these four marks, a backslash after its first character
breaks it up; a mark that is broken up already gets one more, so the change
can be undone exactly.

Null texts are empty, null roles too. Repeated events count again. Events
without a conversation or a turn belong to the conversation or turn "null".
Only Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<s>[INST]", "[/INST]", "</s>"
_MARK = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up the template's marks inside ``text``."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _MARK, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of every message, from
    ``events`` (``conv_id``, ``turn``, ``seq``, ``kind``, ``role``, ``text``).

    The text is the last edit or restart and the deltas after it.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    restart = F.col("kind") != "delta"
    folded = events.groupBy("conv_id", "turn").agg(
        F.array_sort(F.collect_list(event)).alias("events"),
        F.max(F.when(restart, F.col("seq"))).alias("restart"),
        F.max_by("role", F.when(F.col("kind") == "open", F.col("seq"))).alias("role"),
    )
    valid = F.filter("events", lambda e: (e["seq"] >= F.coalesce("restart", e["seq"])) & (e["kind"] != "regenerate"))
    return folded.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text")
    )


def format_conversations(messages: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` (an array of ``start``
    from 0 and ``length`` in characters) of every conversation.

    The spans cover the texts of ``learnt_role``, without any mark.
    """
    start, text = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(MIDDLE)), escape(F.col("text"))
    order = Window.partitionBy("conv_id").orderBy("turn")
    turns = (
        messages.select("conv_id", "turn", "role", start.alias("start"), text.alias("body"))
        .withColumn("piece", F.concat("start", "body", F.lit(CLOSE)))
        .withColumn("before", F.sum(F.length("piece").cast("bigint")).over(order) - F.length("piece"))
        .withColumn("span", F.struct((F.col("before") + F.length("start")).alias("start"), F.length("body").cast("bigint").alias("length")))
    )
    gathered = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learnt_role, F.col("span")))).alias("loss_spans"),
    )
    return gathered.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"), "loss_spans")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, CLOSE, -1)

    def turn(piece: Column) -> Column:
        middle = F.instr(piece, MIDDLE)
        role = F.substring(piece, F.lit(len(OPEN) + 1), middle - len(OPEN) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(piece, middle + len(MIDDLE), F.length(piece))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: per ``conv_id`` the
    number of turns, a checksum of all roles and texts, and length and
    checksum of the text under the loss mask."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return (
        formatted.withColumn("turns", parse_turns(F.col("formatted")))
        .withColumn("learnt", F.array_join(learnt, ""))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("learnt").cast("bigint").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
