"""Chat transcripts from rows of turns, built and read back with Spark expressions.

A transcript is a series of blocks `<|im_start|>role NEWLINE texts<|im_end|>NEWLINE`.
Neighbouring turns of one role share a block, divided by `<|im_sep|>`, so the
turns can be told apart again.  Where a text holds `<` and `|` in a row, a
backslash goes between them (one more where there are some), so no text can open
or close a block, and the change can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.arrays import cut, once, running, text_parts

START, END, BETWEEN = "<|im_start|>", "<|im_end|>", "<|im_sep|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("<")), F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")).otherwise(text)


def unescape(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("<")), F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")).otherwise(text)


def _escape_role(role: Column) -> Column:
    """A role ends at the first line break, so it must hold none."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One transcript per conversation, with the character ranges a model learns from.

    Turns follow `turn`, nulls first; turns of one number follow role, then text.
    A null text or role counts as empty, and repeated rows are repeated turns.
    Rows with a null conv_id form one conversation.  Returns conv_id, formatted and
    loss_spans: an array of (start, length) over `formatted`, start from 1, one for
    every assistant text in order.
    """
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def merge(turns: Column) -> Column:
        """Neighbouring turns of one role as one block: find where the role changes, then slice there."""
        firsts = F.filter(F.transform(turns, lambda t, i: F.when((i == 0) | (t["role"] != F.get(turns, i - 1)["role"]), i)), lambda i: i.isNotNull())
        return once(firsts, lambda at: F.transform(at, lambda first, n: F.struct(
            F.get(turns, first)["role"].alias("role"), F.transform(F.slice(
                turns, first + 1, F.coalesce(F.get(at, n + 1), F.size(turns)) - first), lambda t: t["text"]).alias("texts"))))
    merged = collected.select("conv_id", merge(F.col("turns")).alias("blocks"))
    # Every text with the marks before it; a block's first text follows the role.
    parts = F.flatten(F.transform("blocks", lambda b, n: F.transform(b["texts"], lambda text, i: F.struct(
        F.when(i > 0, F.lit(BETWEEN)).otherwise(F.concat(
            F.when(n > 0, F.lit(END + "\n")).otherwise(F.lit("")), F.lit(START), _escape_role(b["role"]), F.lit("\n"))).alias("mark"),
        escape(text).alias("text"), (b["role"] == LEARNED_ROLE).alias("learned")))))
    laid = merged.select("conv_id", parts.alias("parts"))

    sizes = F.transform("parts", lambda p: F.length(p["mark"]) + F.length(p["text"]))
    spans = once(running(sizes, lambda a, b: a + b), lambda ends: F.transform(F.filter(F.transform("parts", lambda p, i: F.struct(
        p["learned"].alias("learned"), (F.get(ends, i) - F.length(p["text"]) + 1).alias("start"), F.length(p["text"]).alias("length"))),
        lambda s: s["learned"]), lambda s: F.struct(s["start"], s["length"])))
    text = F.concat(F.concat_ws("", F.transform("parts", lambda p: F.concat(p["mark"], p["text"]))), F.lit(END + "\n"))
    return laid.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript, an array of (role, text), as they were before formatting."""
    blocks = F.slice(F.split(formatted, r"<\|im_end\|>\n"), F.lit(1), F.size(F.split(formatted, r"<\|im_end\|>\n")) - 1)

    def turns(block: Column) -> Column:
        body = F.substr(block, F.lit(len(START) + 1))
        role = F.substring_index(body, "\n", 1)
        return F.transform(F.split(F.substr(body, F.length(role) + 2), r"<\|im_sep\|>"), lambda t: F.struct(
            _unescape_role(role).alias("role"), unescape(t).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def transcript_digest(transcripts: DataFrame) -> DataFrame:
    """Sizes and digests of the turns and of the learned text, both read back from the transcripts."""
    read = transcripts.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                              once(text_parts(F.col("formatted")), lambda parts: F.concat_ws("", F.transform("loss_spans", lambda s: unescape(
                                  cut(parts, s["start"] - 1, s["start"] - 1 + s["length"]))))).alias("learned"))
    lines = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
