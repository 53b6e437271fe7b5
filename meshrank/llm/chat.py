"""Formats conversations as one training example per reply.

Every assistant turn becomes an example: all turns before it are context, and only its
own text is trained on. Turns after the last reply form an example without a trained
part, so that the output holds whole conversations.

A turn reads `<|im_start|>role`, a line feed, the text, `<|im_end|>` and a line feed.
Inside texts, `<|` gets a backslash between its two signs (one more if there are some
already), so a text can't open or close a turn, and `unescaped` restores it. Roles are
percent-encoded for the same reason; plain names stay as they are.

Null texts and roles count as empty. Rows go by turn, then role and text where turns tie;
repeated rows are repeated turns. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<(\\*)\|"), F.lit(r"<\\$1|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<\\(\\*)\|"), F.lit(r"<$1|"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """`conv_id`, `example` (from 0, in order), `context` and `reply`; the example's text
    is the context, the reply and the closing mark. `reply` is null where nothing is
    trained."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    row = F.struct("turn", role.alias("role"), text.alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    head = lambda t: F.concat(F.lit(_OPEN), F.url_encode(t["role"]), F.lit("\n"))
    marked = ordered.select(
        "conv_id", "turns",
        F.transform("turns", lambda t: F.concat(head(t), escaped(t["text"]), F.lit(_CLOSE))).alias("marked"),
        F.filter(F.transform("turns", lambda t, i: F.when(t["role"] == "assistant", i)),
                 lambda i: i.isNotNull()).alias("replies"))
    n = F.size("turns")
    ends = F.when(F.coalesce(F.array_max("replies") == n - 1, F.lit(False)), F.col("replies")).otherwise(
        F.concat("replies", F.array(n)))
    each = marked.select("*", F.posexplode(ends).alias("example", "_end"))
    before = F.array_join(F.slice("marked", F.lit(1), F.col("_end")), "")
    trained = F.col("_end") < n
    own = F.get("turns", F.col("_end"))
    return each.select("conv_id", "example",
                       F.when(trained, F.concat(before, head(own))).otherwise(before).alias("context"),
                       F.when(trained, escaped(own["text"])).alias("reply"))


def example_text(context: Column, reply: Column) -> Column:
    """The whole text of an example."""
    return F.when(reply.isNull(), context).otherwise(F.concat(context, reply, F.lit(_CLOSE)))


def parsed_turns(text: Column) -> Column:
    """The turns (role, text) that an example's text holds, unescaped."""
    parts = F.filter(F.split(text, r"<\|im_start\|>", -1), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        unescaped(p.substr(F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(_CLOSE))).alias("text")))
