"""Chat conversations as training examples, one per assistant reply.

Every assistant turn becomes an example of its own: all preceding turns as context, and only
that reply trainable. The loss mask is a range of characters (``loss_start`` from 0,
``loss_length``). Turns after the last reply, or all turns of a conversation without one,
come in a last example with an empty mask, so the examples hold every turn.

Control strings inside texts and roles are escaped, so nobody can write a turn mark into a
message, and :func:`read_turns` restores the texts exactly.

Turns are ordered by turn, role and text: null turns first, repeated turns side by side.
Null texts and roles are empty. Rows with a null conv_id form one conversation. An empty
table gives no examples; further columns are ignored. A conversation is one training sequence
and has to fit into a task's memory. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN = "<|im_start|>"
CLOSE = "<|im_end|>\n"
#: Marks of this template and of other common ones, each starting with < or [.
CONTROL = r"(?=<\|\w+\|>|</?s>|\[/?INST\]|<</?SYS>>)"


def escape(text: Column) -> Column:
    r"""Write \ as \b, and the first character of a control string as \l (<) or \s ([)."""
    slashed = F.replace(text, F.lit("\\"), F.lit("\\b"))
    return F.regexp_replace(F.regexp_replace(slashed, CONTROL + "<", r"\\l"), CONTROL + r"\[", r"\\s")


def unescape(text: Column) -> Column:
    for code, plain in (("\\l", "<"), ("\\s", "["), ("\\n", "\n"), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def reply_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn_index, formatted, loss_start, loss_length), turn_index being the last turn's place from 1."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = turns.select(
        "conv_id",
        F.transform("turns", lambda t: t.role == "assistant").alias("replies"),
        F.transform("turns", lambda t: F.concat(
            F.lit(OPEN), F.replace(escape(t.role), F.lit("\n"), F.lit("\\n")), F.lit("\n"))).alias("heads"),
        F.transform("turns", lambda t: escape(t.text)).alias("texts"))
    places = F.filter(F.sequence(F.lit(1), F.size("texts")),
                      lambda i: F.element_at("replies", i) | (i == F.size("texts")))
    context = F.array_join(F.transform(F.slice(F.arrays_zip("heads", "texts"), 1, F.col("turn_index") - 1),
                                       lambda t: F.concat(t.heads, t.texts, F.lit(CLOSE))), "")
    return (parts.select("*", F.explode(places).alias("turn_index"))
            .select("conv_id", "turn_index", F.concat(context, F.element_at("heads", F.col("turn_index"))).alias("before"),
                    F.element_at("texts", F.col("turn_index")).alias("text"),
                    F.element_at("replies", F.col("turn_index")).alias("trained"))
            .select("conv_id", "turn_index", F.concat("before", "text", F.lit(CLOSE)).alias("formatted"),
                    F.length("before").alias("loss_start"),
                    F.when(F.col("trained"), F.length("text")).otherwise(0).alias("loss_length"),
                    "trained"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of structs of role and text."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    bodies = F.transform(turns, lambda t: F.substr(t, F.lit(len(OPEN) + 1)))
    return F.transform(bodies, lambda t: F.struct(
        unescape(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and trained texts as read back from its examples."""
    examples = reply_examples(conversations)
    trained = F.struct("turn_index", F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length")).alias("text"))
    read = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "turn_index").alias("longest"),
        F.sort_array(F.collect_list(trained)).alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    turns = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return (read.select("conv_id", "formatted_chars", read_turns(F.col("longest")).alias("turns"),
                        F.array_join(F.transform("trained", lambda t: unescape(t.text)), "").alias("loss_text"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("loss_text").cast("long").alias("loss_chars"),
                    F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars"))


def formatted_conversations(spark: SparkSession, base_path: str) -> DataFrame:
    """Format all conversations for training and read the examples back."""
    return conversation_digests(spark.read.parquet(f"{base_path}/conversations.parquet"))
