"""Conversations as training text, with Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is START role line-break text END line-break; PART stands between
#: the texts of adjacent turns of one role, which share a START and an END.
START, PART, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Strings that steer chat models: those of this template and of other common ones.
CONTROL = r"([<\[])(\\*)(\|im_(?:start|sep|end)\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string.

    One that already has backslashes there gets one more, which makes the
    change reversible without touching any other text.
    """
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation from rows (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start (from 0) and
    length, in code points of ``formatted``, of every assistant text.  Turns
    are ordered by ``turn``, nulls first, ties by role and text; repeated rows
    are turns of their own.  Null texts and roles count as empty, a line break
    in a role as a space.  Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    turn = F.struct(
        "turn",
        F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    first = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.col("turns")[i]["role"] != F.col("turns")[F.greatest(i - 1, F.lit(0))]["role"]),
    )
    blocks = F.transform(
        "first",
        lambda start, k: F.struct(
            F.col("turns")[start]["role"].alias("role"),
            F.slice(
                "turns", start + 1, F.coalesce(F.get("first", k + 1), F.size("turns")) - start
            )["text"].alias("texts"),
        ),
    )
    written = F.transform("blocks", lambda b: F.concat(F.lit(START), b["role"], F.lit("\n"), F.array_join(b["texts"], PART), F.lit(END)))
    return (
        turns.withColumn("first", first)
        .withColumn("blocks", blocks)
        .select("conv_id", F.array_join(written, "").alias("formatted"), _loss_spans().alias("loss_spans"))
    )


def _loss_spans() -> Column:
    """Where the assistant's texts lie, from the lengths of all that precedes them."""
    span = "array<struct<start:int,length:int>>"
    state = lambda at, spans: F.struct(at.cast("int").alias("at"), spans.cast(span).alias("spans"))

    def text(role: Column):
        def add(acc: Column, text: Column) -> Column:
            here = F.array(F.struct(acc["at"].alias("start"), F.length(text).alias("length"))).cast(span)
            spans = F.when(role == "assistant", F.concat(acc["spans"], here)).otherwise(acc["spans"])
            return state(acc["at"] + F.length(text) + len(PART), spans)

        return add

    def block(acc: Column, b: Column) -> Column:
        begin = state(acc["at"] + len(START) + F.length(b["role"]) + 1, acc["spans"])
        end = F.aggregate(b["texts"], begin, text(b["role"]))
        return state(end["at"] - len(PART) + len(END), end["spans"])

    return F.aggregate("blocks", state(F.lit(0), F.array()), block)["spans"]


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    literal = lambda mark: r"\Q" + mark + r"\E"
    blocks = F.slice(F.split(formatted, literal(START)), 2, F.length(formatted))

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        return F.transform(F.split(body, literal(PART)), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Per conversation: number and SHA-256 of its turns, code points and SHA-256
    of the text that the loss covers, and length of the formatted text.
    """
    loss = F.array_join(
        F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), ""
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        format_conversations(turns)
        .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
