"""Chat formatting that reads back exactly.

A conversation is rendered as marked turns

    <|im_start|>role<|im_sep|>text<|im_end|>

and the result is parsed again. The grammar is strict: a control string may
stand only where the template puts it, and a backslash makes the character
after it plain. A turn whose text or role doesn't come back unchanged is
rendered with escapes. The whole conversation is then parsed once more and
compared with its source turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that tokenizers of chat models read as control tokens.
CONTROL = [START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]


def quoted(text: str) -> str:
    """A regular expression for ``text`` itself."""
    return r"\Q" + text + r"\E"


ANY_CONTROL = "|".join(quoted(c) for c in CONTROL)
#: The first character of a control string, with the rest after it.
OPENING = "|".join(f"{quoted(c[0])}(?={quoted(c[1:])})" for c in CONTROL)


def escape(text: Column) -> Column:
    """Double every backslash, then put one after the first character of every control string."""
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, f"({OPENING})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def comes_back(text: Column) -> Column:
    """Whether the parser gives ``text`` back when it is written without escapes."""
    return ~text.rlike(ANY_CONTROL) & (unescape(text) == text)


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    turns = F.slice(F.split(formatted, quoted(START)), F.lit(2), F.size(F.split(formatted, quoted(START))))

    def turn(body: Column) -> Column:
        halves = F.split(F.regexp_replace(body, quoted(END) + "$", ""), quoted(SEPARATOR))
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(turns, turn)


def format_conversations(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``; ``formatted``; ``turns``, the (role, text) pairs read
    back from it; ``loss_spans``, the place (start from 0, length, in
    characters of ``formatted``) of each text to train on; and ``round_trip``,
    whether the turns read back equal the source. Turns are ordered by
    ``turn``, then role and text; repeated rows are repeated turns. A null
    role or text is empty. Rows with a null ``conv_id`` form one conversation.
    """
    source = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )

    def written(column: str) -> Column:
        return F.when(comes_back(F.col(column)), F.col(column)).otherwise(escape(F.col(column)))

    marked = source.withColumn("head", F.concat(F.lit(START), written("role"), F.lit(SEPARATOR))).withColumn(
        "body", written("text")
    )
    size = F.length("head") + F.length("body") + len(END)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    marked = marked.withColumn("place", F.row_number().over(order)).withColumn(
        "before", F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    span = F.when(
        F.col("role").isin(*trained_roles),
        F.struct(
            (F.col("before") + F.length("head")).cast("long").alias("start"),
            F.length("body").cast("long").alias("length"),
        ),
    )
    whole = marked.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("place", F.concat("head", "body", F.lit(END)).alias("written"), "role", "text", span.alias("span"))
            )
        ).alias("all")
    )
    formatted = whole.select(
        "conv_id",
        F.array_join("all.written", "").alias("formatted"),
        F.transform("all", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("source"),
        F.filter("all.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )
    return formatted.withColumn("turns", parse(F.col("formatted"))).select(
        "conv_id", "formatted", "turns", "loss_spans", (F.col("turns") == F.col("source")).alias("round_trip")
    )


def read_back(conversations: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Digests of formatted conversations, taken from the turns that were read back."""
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    trained = F.transform(F.filter("turns", lambda t: t.role.isin(*trained_roles)), lambda t: t.text)
    return conversations.withColumn("loss_text", F.array_join(trained, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss_text", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "round_trip",
    )
