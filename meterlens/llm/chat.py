"""Chat formatting: conversations as training texts within a token budget.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.  Each span
becomes one text: the system turn, the last turns of the span before it as far as the
history budget goes, and its own turns.  The loss mask covers the assistant texts of the
span itself, so that over all texts of a conversation each of them counts once.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``.  Inside roles and texts each
``<|`` gets a backslash between its characters, which ``read_turns`` takes out again.

Defined results: a null role or text is empty, rows are ordered by turn (null first),
then role and text, rows that repeat are turns of their own, and a turn longer than the
budget has a text to itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.sums import sum_before

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
# Turns that are summed in order by one task, where turns are numbered without gaps.
BUCKET_TURNS = 1000


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def tokens(text: Column) -> Column:
    """Words and punctuation marks: a count that needs no tokenizer and rarely falls short."""
    return F.regexp_count(text, F.lit(r"\w{1,5}|[^\w\s]")) + 4


def chat_texts(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Training texts of conversations: conv_id, span, text, repeated, loss.

    ``turns`` has conv_id, turn, role and text.  ``span`` orders the texts of a conversation,
    ``repeated`` counts the leading turns that an earlier text has too, and ``loss`` lists
    the masked-in stretches of ``text`` as start (from 0) and length in characters.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and below budget")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", tokens(F.col("text")).cast("long"))
    rows = rows.withColumn("bucket", F.coalesce(F.floor(F.col("turn") / BUCKET_TURNS), F.lit(-(1 << 62))))
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    rows = sum_before(rows, ["conv_id"], "bucket", order, "tokens", "begin")
    first = F.min_by(F.struct("role", "text", "tokens"), F.struct("begin", "turn", "role", "text"))
    system = rows.groupBy("conv_id").agg(first.alias("s")).where("s.role = 'system'")
    system = system.select("conv_id", F.col("s.text").alias("system"), F.col("s.tokens").alias("kept"))
    rows = rows.join(system, "conv_id", "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
    # Turns that begin in the same half of what is left fit together; a longer turn stands alone.
    half = F.greatest(F.lit(1), (F.lit(budget - history) - F.col("kept")) / 2)
    rows = rows.withColumn("span", 2 * F.floor(F.col("begin") / half) + (F.col("tokens") > half).cast("long"))
    spans = rows.groupBy("conv_id", "span").agg(F.max(F.col("begin") + F.col("tokens")).alias("end"))
    following = F.lead("span").over(Window.partitionBy("conv_id").orderBy("span"))
    placed = rows.join(spans.withColumn("next", following), ["conv_id", "span"])
    again = F.when((F.col("end") - F.col("begin") <= history) & F.col("next").isNotNull() & ~((F.col("begin") == 0) & F.col("system").isNotNull()), F.col("next"))
    placed = placed.select("conv_id", "system", "begin", "turn", "role", "text", F.explode(F.array_compact(F.array(
        F.struct(F.col("span"), F.lit(False).alias("old")), F.when(again.isNotNull(), F.struct(again.alias("span"), F.lit(True).alias("old")))))).alias("at"))
    turn = F.struct("begin", "turn", "role", "text", "at.old")
    texts = placed.groupBy("conv_id", F.col("at.span").alias("span")).agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.max("system").alias("system"))
    lead = F.when(F.col("system").isNotNull() & (F.col("turns")[0]["begin"] > 0), F.array(_part(F.lit("system"), F.col("system"), F.lit(True))))
    parts = F.concat(F.coalesce(lead, F.array().cast("array<struct<head:string,body:string,old:boolean,target:boolean>>")), F.transform("turns", lambda t: _part(t["role"], t["text"], t["old"])))
    texts = texts.select("conv_id", "span", parts.alias("parts"))
    length = F.expr("transform(parts, (p, i) -> aggregate(slice(parts, 1, i), 0, (n, q) -> n + length(q.head) + length(q.body) + " + str(len(END)) + "))")
    marks = F.transform("parts", lambda p, i: F.struct((length[i] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"), p["target"].alias("target")))
    return texts.select(
        "conv_id", "span",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("parts", lambda p: p["old"])).alias("repeated"),
        F.transform(F.filter(marks, lambda m: m["target"]), lambda m: F.struct(m["start"].alias("start"), m["length"].alias("length"))).alias("loss"),
    )


def _part(role: Column, text: Column, old: Column) -> Column:
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    return F.struct(head.alias("head"), escaped(text).alias("body"), old.alias("old"), ((role == "assistant") & ~old).alias("target"))


def read_turns(text: Column) -> Column:
    """The turns of a training text, as an array of role and text."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda p: p != "")
    role = lambda p: F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.replace(role(p), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescaped(F.substr(p, F.length(role(p)) + len(START) + 2)).alias("text")))


def digests(texts: DataFrame) -> DataFrame:
    """What the training texts of each conversation hold, read back from them.

    conv_id, n_turns, turns_sha256 (role, line end, text and line end of every turn),
    loss_chars, loss_sha256 (all text under the loss mask in a row) and formatted_chars.
    """
    turns = F.slice(read_turns(F.col("text")), F.col("repeated") + 1, F.size(read_turns(F.col("text"))))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss", lambda m: unescaped(F.substr("text", m["start"] + 1, m["length"]))), "")
    read = texts.withColumn("turns", turns).select("conv_id", F.struct("span", told.alias("told"), loss.alias("loss"), F.size("turns").alias("n"), F.length("text").alias("chars")).alias("part"))
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("part.n").alias("n_turns"), F.sum("part.chars").alias("formatted_chars"))
    told, loss = F.array_join("parts.told", ""), F.array_join("parts.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(told, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
