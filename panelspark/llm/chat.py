"""Chat formatting: conversations as one training string each, with a loss mask.

The template writes a conversation as blocks, one for each run of neighbouring
turns of the same role::

    <|role|>assistant<|text|>first turn<|next|>second turn<|end|>

Control strings start with ``<|``.  Inside roles and texts a backslash is
doubled and ``<|`` becomes ``<\\|``, so no text can open or close a turn and
:func:`read_turns` restores every turn exactly.

Everything is a Spark expression on arrays: turns are sorted as structs, runs
are sliced out of the sorted array, and the pieces are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` undoes it."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    opened = F.replace(text, F.lit("<\\|"), F.lit("<|"))
    return F.replace(opened, F.lit("\\\\"), F.lit("\\"))


def _split(text: Column, control: str) -> Column:
    return F.split(text, r"\Q" + control + r"\E")


def format_chats(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                 text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` is an array of (text, loss) whose texts, joined, are
    ``formatted``; loss is true exactly on the texts of the role ``learn``.
    Turns are ordered by ``order`` (null first), ties by role and text; repeated
    rows are turns of their own.  A null role or text counts as empty, and rows
    without a conversation id form one conversation with a null id.  Other
    columns are ignored.
    """
    turn = F.struct(F.col(order).alias("at"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    places = F.sequence(F.lit(1), F.size("turns"))
    role_at = lambda i: F.element_at("turns", i.cast("int")).getField("role")
    starts = sorted_turns.withColumn(
        "starts", F.filter(places, lambda i: F.when(i == 1, F.lit(True)).otherwise(
            role_at(i) != role_at(F.greatest(i - 1, F.lit(1))))))

    def block(start: Column, k: Column) -> Column:
        after = F.coalesce(F.get("starts", k + 1), F.size("turns") + 1)
        same_role = F.slice("turns", start, after - start)
        name = F.element_at(same_role, 1).getField("role")
        plain = lambda piece: F.struct(piece.alias("text"), F.lit(False).alias("loss"))
        texts = F.flatten(F.transform(same_role, lambda t, j: F.array(
            plain(F.when(j == 0, F.lit("")).otherwise(F.lit(NEXT))),
            F.struct(escape(t.getField("text")).alias("text"), (name == learn).alias("loss")))))
        return F.concat(F.array(plain(F.concat(F.lit(ROLE), escape(name), F.lit(TEXT)))), texts,
                        F.array(plain(F.lit(END))))

    segments = starts.select(F.col(conversation), F.flatten(F.transform("starts", block)).alias("segments"))
    return segments.select(conversation, F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, as an array."""
    blocks = F.filter(_split(formatted, END), lambda b: b != "")

    def turns_of(b: Column) -> Column:
        halves = _split(F.substr(b, F.lit(len(ROLE) + 1)), TEXT)
        role = unescape(F.element_at(halves, 1))
        return F.transform(_split(F.element_at(halves, 2), NEXT),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and digest what the output says when it is read back.

    Per conversation: its number of turns, a digest of its turns, length and
    digest of the text under the loss mask, and the length of the whole string.
    """
    chats = format_chats(turns).withColumn("read", read_turns(F.col("formatted")))
    said = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    digested = chats.select("conv_id", "read", "formatted", F.array_join(said, "").alias("said"),
                            F.array_join(learned, "").alias("learned"))
    return digested.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
