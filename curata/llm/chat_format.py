"""Training examples from conversations: one per assistant turn.

Each assistant turn becomes an example of its own: all turns before it are
context and only its text is trainable.  A conversation that does not end with
an assistant turn has one more example, of which nothing is trainable, so the
output holds every turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every control string begins with this mark; inside texts it is doubled by one more bar.
MARK, ESCAPED = "<|", "<||"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TARGET = "assistant"


def escape(text: Column) -> Column:
    """Make text free of control strings."""
    return F.replace(text, F.lit(MARK), F.lit(ESCAPED))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(text, F.lit(ESCAPED), F.lit(MARK))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples with the characters that carry loss.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not used.  A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Returns ``conv_id``, ``example`` (from 0), ``formatted``, ``loss_start`` and
    ``loss_chars`` (code points; 0 characters for an example without a target).
    Turns are ordered by ``turn``, then role and text; NULL turns come first, a
    NULL role or text is empty, repeated rows are turns of their own, and rows with a NULL ``conv_id``
    form one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    begin = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
    body = escape(text)
    turn = F.struct("turn", role.alias("role"), text.alias("plain"), F.length(begin).alias("head"), F.length(body).alias("chars"), F.concat(begin, body, F.lit(END)).alias("written"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda k: (F.get("turns", k - 1)["role"] == TARGET) | (k == F.size("turns")))
    shown = F.slice("turns", 1, F.col("upto"))
    last = F.get("turns", F.col("upto") - 1)
    formatted = F.array_join(F.transform(shown, lambda t: t["written"]), "")
    tail = last["chars"] + len(END)
    return (
        talks.select("conv_id", "turns", F.posexplode(ends).alias("example", "upto"))
        .select("conv_id", "example", formatted.alias("formatted"), tail.alias("tail"), F.when(last["role"] == TARGET, last["chars"]).otherwise(0).alias("loss_chars"))
        .select("conv_id", "example", "formatted", (F.length("formatted") - F.col("tail")).cast("long").alias("loss_start"), F.col("loss_chars").cast("long"))
    )


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) that a formatted example holds."""
    pieces = F.split(formatted, r"<\|end\|>")
    written = F.slice(pieces, 1, F.size(pieces) - 1)

    def parse(piece: Column) -> Column:
        head = F.substring_index(piece, TEXT, 1)
        return F.struct(
            unescape(F.substring(head, len(TURN) + 1, F.length(head))).alias("role"),
            unescape(F.substring(piece, F.length(head) + len(TEXT) + 1, F.length(piece))).alias("text"),
        )

    return F.transform(written, parse)


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Digests of conversations and of their trainable text, read back from formatted examples.

    Per conversation: ``n_turns``, ``turns_sha256`` (role, line break, text and line break of each
    turn), ``loss_chars`` and ``loss_sha256`` (all text that carries loss, unescaped, in order) and
    ``formatted_chars`` (over all examples).
    """
    loss = unescape(F.expr("substring(formatted, int(loss_start) + 1, int(loss_chars))"))
    each = examples.select("conv_id", "example", "formatted", F.length("formatted").alias("chars"), loss.alias("loss"))
    per_talk = each.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.array_sort(F.collect_list(F.struct("example", "loss"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = read_turns(F.col("longest"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform("parts", lambda p: p["loss"]), "")
    return per_talk.select("conv_id", turns.alias("turns"), trained.alias("trained"), "formatted_chars").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
