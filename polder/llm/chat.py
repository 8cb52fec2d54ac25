"""Format conversations as training windows of limited length.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Running sums
of turn lengths cut a conversation between turns. Every window after the first
repeats the system turn and some of the turns before it, and only assistant
texts that no earlier window holds count for the loss.

Control strings inside roles and texts are escaped by a backslash after their
first character, and any backslashes already there are kept, so the escaping
can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What may follow the first character of a control string of a common chat template.
_CONTROL = r"(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
WINDOW_TYPE = "array<struct<start:int,length:int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def written(role: Column, text: Column) -> Column:
    """A turn as it stands in a window; a missing role or text is empty."""
    role, text = (F.coalesce(c, F.lit("")) for c in (role, text))
    return F.concat(F.lit(START), escape(role), F.lit(SEPARATOR), escape(text), F.lit(END))


def format_windows(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = 2048,
    history: int = 512,
    tokens: str | None = None,
) -> DataFrame:
    """Training windows of each conversation: (conversation, window, n_repeated, formatted, loss).

    Turns are ordered by ``turn``, then role and text. New turns fill what the
    budget leaves beside the system turn and up to ``history`` tokens of
    repeated turns. A turn is never cut: one that is longer than a quarter of
    that room has a window of its own, with as many repeated turns as still fit.
    Only a turn that is too long beside the system turn exceeds the budget.

    ``tokens`` names a column with the exact number of tokens of each turn as
    ``written``. Without it a turn counts as its bytes, which no byte-level
    tokenizer exceeds in any language; windows then hold fewer tokens than the
    budget allows.

    ``n_repeated`` counts the leading turns that an earlier window holds too.
    ``loss`` lists the parts of ``formatted`` (start from 0, length, in
    characters) that are assistant texts seen for the first time.

    A missing role or text is empty, rows without conversation id form one
    conversation, and repeated rows are repeated turns. Other columns are
    ignored. An empty table gives no windows.
    """
    length = F.octet_length("shown") if tokens is None else F.coalesce(F.col("tokens"), F.octet_length("shown"))
    by_turn = Window.partitionBy("conv").orderBy("turn", "role", "text")
    rows = (
        turns.select(
            F.col(conversation).alias("conv"),
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
            (F.lit(None) if tokens is None else F.col(tokens)).cast("long").alias("tokens"),
        )
        .withColumn("escaped", escape(F.col("text")))
        .withColumn("shown", written(F.col("role"), F.col("text")))
        .withColumn("tokens", length.cast("long"))
        .withColumn("place", F.row_number().over(by_turn))
    )

    whole = Window.partitionBy("conv")
    so_far = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = whole.orderBy("place")
    system = (F.col("place") == 1) & (F.col("role") == "system")
    room = F.greatest(F.lit(64), budget - history - F.max(F.when(system, F.col("tokens")).otherwise(0)).over(so_far))
    rows = (
        rows.withColumn("end", F.sum("tokens").over(so_far))
        .withColumn("start", F.col("end") - F.col("tokens"))
        .withColumn("room", room)
        .withColumn("long", F.col("tokens") > F.col("room") / 4)
        .withColumn("stride", F.floor(F.col("end") / (F.col("room") * 3 / 4)))
    )
    before = [F.lag(c).over(in_order) for c in ("long", "stride")]
    cut = F.col("long") | before[0] | (F.col("stride") != before[1])
    rows = (
        rows.withColumn("cut", F.coalesce(cut, F.lit(False)).cast("int"))
        .withColumn("window", F.sum("cut").over(so_far))
        .withColumn("last", F.max("window").over(whole.orderBy("start").rangeBetween(0, history)))
        .withColumn("last", F.when(system, F.max("window").over(whole)).otherwise(F.col("last")))
        .withColumn("in", F.explode(F.sequence("window", "last")))
    )

    new = F.col("in") == F.col("window")
    of_window = Window.partitionBy("conv", "in")
    taken = F.sum(F.when(new | system, F.col("tokens"))).over(of_window)
    first = F.min(F.when(new, F.col("start"))).over(of_window)
    rows = rows.withColumn("fits", new | system | (F.col("start") >= first - (budget - taken))).filter("fits")

    inside = of_window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    learned = new & (F.col("role") == "assistant")
    at = F.coalesce(F.sum(F.char_length("shown")).over(inside), F.lit(0))
    head = F.char_length(F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR)))
    rows = rows.withColumn("part", F.struct((at + head).cast("int").alias("start"), F.char_length("escaped").alias("length")))
    in_place = F.array_sort(F.collect_list(F.struct("place", "shown", F.when(learned, F.col("part")).alias("part"))))
    return (
        rows.groupBy("conv", "in")
        .agg(in_place.alias("turns"), F.count_if(~new).alias("n_repeated"))
        .select(
            F.col("conv").alias(conversation),
            F.col("in").cast("int").alias("window"),
            F.col("n_repeated").cast("int").alias("n_repeated"),
            F.array_join("turns.shown", "").alias("formatted"),
            F.filter("turns.part", lambda p: p.isNotNull()).cast(WINDOW_TYPE).alias("loss"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window as an array of (role, text)."""
    shown = F.slice(F.split(formatted, r"<\|im_start\|>"), F.lit(2), F.greatest(F.lit(1), F.size(F.split(formatted, r"<\|im_start\|>"))))
    return F.transform(
        shown,
        lambda t: F.struct(
            unescape(F.substring_index(t, SEPARATOR, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, SEPARATOR, -1), END, 1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask of a formatted window, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda p: unescape(F.substring(formatted, p["start"] + 1, p["length"]))), "")
