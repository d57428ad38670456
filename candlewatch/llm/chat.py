"""Chat conversations as training windows of a bounded number of tokens, with a mask for the loss.

Prefix sums over the tokens of a conversation's turns choose which turns share a window, so no turn is cut.  Every
window begins with the conversation's system turn, if it has one, and repeats the last turns of the window before it
as far as the history budget goes.  Only assistant turns count for the loss, and each of them in one window only.
Everything is built from DataFrame functions.

A turn is written ``<|im_start|>role``, a line end, the text, ``<|im_end|>`` and a line end.  Inside texts every ``<|``
gets a backslash after the ``<``, and one more if there are some already, so no text can open or close a turn and
the original text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window.
WINDOW_TOKENS = 2048
#: Tokens of earlier turns that a window may repeat.
HISTORY_TOKENS = 256
START, END = "<|im_start|>", "<|im_end|>"
TARGET_ROLE = "assistant"
#: Tokens that a turn has beside its text: both markers, the role and two line ends.
TURN_TOKENS = 5
#: What counts as a token where the caller gives no counts.
_TOKEN = r"[A-Za-z0-9]+|[^\sA-Za-z0-9]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_windows(
    turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS, tokens: Column | None = None
) -> DataFrame:
    """Training windows of the conversations in ``turns`` (conv_id, turn, role, text); further columns are ignored.

    Returns conv_id, window (from 1), text, n_repeated (leading turns that an earlier window has already shown) and
    loss_spans (start from 1 and length, in characters, of the texts that count for the loss).  A window goes beyond
    the budget only if it holds a single new turn that is too long.  Null roles and texts count as empty, turns with
    equal numbers are ordered by role and text, and rows without a conv_id form one conversation.

    ``tokens`` is a column of ``turns`` with the number of tokens of each escaped text under the tokenizer in use; the
    budget then holds for that tokenizer, if it has the markers as single tokens.  Without it, or where it is null, runs
    of plain letters and digits and all other visible characters are counted, which is an estimate only.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = ["turn", "role", "text"]
    in_order = Window.partitionBy("conv_id").orderBy(*order, "place")
    counted = F.coalesce(tokens if tokens is not None else F.lit(None).cast("long"), F.regexp_count(text, F.lit(_TOKEN))) + TURN_TOKENS
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), counted.alias("tokens")).withColumn(
        "place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    )
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    rows = rows.withColumn("head_tokens", F.first(F.when(is_system, F.col("tokens")).otherwise(0)).over(in_order))
    # The running sum is cut into bins that are smaller than the room by the longest turn.  So turns that end in the same
    # bin fit together, even if the first of them begins in the bin before.  A turn of more than half the room is alone.
    room = F.greatest(F.lit(window_tokens - history_tokens) - F.col("head_tokens"), F.lit(window_tokens // 4))
    alone = ~is_system & (F.col("tokens") > room / 2)
    longest = F.max(F.when(~is_system & ~alone, F.col("tokens"))).over(Window.partitionBy("conv_id"))
    rows = rows.withColumn("width", room - F.coalesce(longest, F.lit(0)))
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("sum", F.sum(F.when(is_system, 0).otherwise(F.col("tokens"))).over(upto))
    bin_of = F.struct(F.ceil(F.col("sum") / F.col("width")).alias("bin"), F.when(alone, F.col("place")).otherwise(0).alias("alone"))
    rows = rows.withColumn("bin", F.when(is_system, F.lit(None)).otherwise(bin_of))
    before = F.lag("bin").over(in_order)
    opens = (F.col("place") == 1) | (F.col("bin").isNotNull() & before.isNotNull() & (F.col("bin") != before))
    rows = rows.withColumn("window", F.sum(opens.cast("int")).over(upto))
    of_window = Window.partitionBy("conv_id", "window")
    rows = rows.withColumn("window_sum", F.max("sum").over(of_window)).withColumn(
        "windows", F.max("window").over(Window.partitionBy("conv_id"))
    )
    # A turn appears in its own window, in the next one if it is recent enough, and in all later ones if it is the system turn.
    recent = F.col("window_sum") - F.col("sum") + F.col("tokens") <= history_tokens
    last = (
        F.when(is_system, F.col("windows"))
        .when(recent, F.least(F.col("window") + 1, F.col("windows"))).otherwise(F.col("window"))
    )
    shown = rows.withColumn("repeated", F.explode(F.sequence(F.lit(0), (last - F.col("window")).cast("int"))))
    opening = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    shown = shown.select(
        "conv_id", (F.col("window") + F.col("repeated")).alias("window"), "place", (F.col("repeated") > 0).alias("repeated"),
        opening.alias("opening"), escape(F.col("text")).alias("body"),
        ((F.col("role") == TARGET_ROLE) & (F.col("repeated") == 0)).alias("target"),
    ).withColumn("piece", F.concat("opening", "body", F.lit(f"{END}\n")))
    so_far = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    body_start = F.sum(F.length("piece")).over(so_far) - F.length("piece") + F.length("opening") + 1
    span = F.when(F.col("target"), F.struct(body_start.cast("int").alias("start"), F.length("body").alias("length")))
    pieces = F.sort_array(F.collect_list(F.struct("place", "piece")))
    return shown.withColumn("span", span).groupBy("conv_id", "window").agg(
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("text"),
        F.sum(F.col("repeated").cast("int")).alias("n_repeated"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def with_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with the column ``turns``: (role, text) of each turn that the window is the first to show."""
    parts = F.split("text", r"<\|im_start\|>", -1)
    new = F.slice(parts, F.col("n_repeated").cast("int") + 2, F.size(parts))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return windows.withColumn("turns", F.transform(new, turn))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Each conversation read back from its windows, one row for each conv_id.

    Returns n_turns, turns_sha256 (role, line end, text, line end of every turn), loss_chars and loss_sha256 (all text
    under the loss mask) and formatted_chars (of all windows).
    """
    join = lambda parts: F.array_join(parts, "")
    said = join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    masked = join(F.transform("loss_spans", lambda span: unescape(F.substring(F.col("text"), span["start"], span["length"]))))
    whole = (
        with_turns(windows)
        .select("conv_id", F.size("turns").alias("n"), F.length("text").alias("chars"), F.struct("window", said.alias("said"), masked.alias("loss")).alias("row"))
        .groupBy("conv_id")
        .agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("row")).alias("rows"))
    )
    said, loss = join(F.transform("rows", lambda r: r["said"])), join(F.transform("rows", lambda r: r["loss"]))
    return whole.select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
