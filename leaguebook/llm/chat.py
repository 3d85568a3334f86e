"""Conversations as training text with marked turns, checked by reading the text back.

A turn is ``<|im_start|>role``, a line feed, its text and ``<|im_end|>`` with a
line feed. Texts that hold control strings would change the turns, so every
conversation is rendered plainly, parsed again and compared; where the turns
differ, its texts are escaped: each control string gets one more backslash
after its first character, which the parser takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Strings that mark turns or text limits, here and in other common templates.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LOSS_ROLE = "assistant"

_REST = "|".join(rf"\Q{c[1:]}\E" for c in CONTROL_STRINGS)


def escape(text: Column) -> Column:
    """One more backslash inside every control string, escaped or not."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_REST})", r"$1$2\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``; text without escaped control strings stays as it is."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_REST})", "$1$2")


def _segments(turns: Column, escaped: bool) -> Column:
    """Header, text and end of every turn; only the replies to learn are in the loss."""
    def turn(t: Column) -> Column:
        body = escape(t["text"]) if escaped else t["text"]
        return F.array(
            F.struct(F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("in_loss")),
            F.struct(body.alias("text"), (t["role"] == LOSS_ROLE).alias("in_loss")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("in_loss")))

    return F.flatten(F.transform(turns, turn))


def joined(segments: Column) -> Column:
    """The text that the segments make up."""
    return F.array_join(segments["text"], "")


def parse_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation."""
    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        return F.struct(F.url_decode(F.regexp_replace(head, rf"^\Q{TURN_START}\E", "")).alias("role"),
                        unescape(F.regexp_replace(piece, r"^[^\n]*\n", "")).alias("text"))

    pieces = F.split(formatted, rf"\Q{TURN_END}\E", -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def _readable(formatted: Column) -> Column:
    """Whether every header can be decoded: control strings in texts may have left broken ones."""
    return ~F.exists(F.split(formatted, rf"\Q{TURN_END}\E", -1),
                     lambda p: (p != "") & ~F.rlike(p, F.lit(rf"^\Q{TURN_START}\E([A-Za-z0-9.*_+-]|%[0-9A-F]{{2}})*\n")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, segments (text, in_loss) and escaped, one row a conversation.

    Rows (conv_id, turn, role, text) are ordered by turn, then role and text;
    repeated rows are turns of their own; NULL roles and texts count as empty.
    The segments joined are the formatted text. Texts in the loss are escaped
    where ``escaped`` is true.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
             .select("conv_id", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns")))
    plain = turns.withColumn("plain", _segments(F.col("turns"), escaped=False)).withColumn("formatted", joined(F.col("plain")))
    same = F.when(_readable(F.col("formatted")), parse_turns(F.col("formatted")) == F.col("turns")).otherwise(F.lit(False))
    # A control string that this template doesn't use would survive the round trip, but not the tokenizer.
    clean = ~F.exists("turns", lambda t: F.rlike(t["text"], F.lit(rf"[<\[]({_REST})")))
    return (plain.withColumn("escaped", ~(same & clean))
            .select("conv_id", F.when(F.col("escaped"), _segments(F.col("turns"), escaped=True)).otherwise(F.col("plain")).alias("segments"), "escaped"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """conv_id, turns (role, text) and the texts in the loss, read from ``format_conversations`` output."""
    return (formatted.withColumn("formatted", joined(F.col("segments")))
            .select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
                    F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])).alias("loss_texts")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and checksums of all conversations after formatting and reading back."""
    read = read_conversations(format_conversations(conversations)).select(
        "conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("all_turns"),
        F.array_join("loss_texts", "").alias("loss"))
    return read.select("conv_id", "n_turns", F.sha2("all_turns", 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
