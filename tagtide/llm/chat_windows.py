"""Formatting conversations as training windows within a token budget, with SQL functions only.

Prefix sums of the turns' tokens decide where one window ends and the next begins. Each window
starts with the system turn and with a little history. Those repeats are context only: an
assistant's text is under the loss mask in exactly one window.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.chat_template import BOS_TOKEN, closing, escape, opening
from tagtide.operators.joins import LookupTable
from tagtide.operators.ordered import number_rows

_START_TOKENS = 1
_DELIMITER_TOKENS_PER_TURN = 2


def estimate_tokens(text: Column) -> Column:
    """Count a token for every four letters of a word, and for every other visible character."""
    return F.regexp_count(text, F.lit(r"[\p{L}&&\P{Lo}]{1,4}|\S"))


@dataclass(frozen=True)
class WindowBudget:
    """The tokens in a window, and the most turns and tokens that it repeats as history.

    `count_tokens` gives the tokens of a text column. It may ignore its argument and return a
    column of the input that holds exact counts.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    count_tokens: Callable[[Column], Column] = estimate_tokens


def format_conversations(
    turns: DataFrame, budget: WindowBudget = WindowBudget(), block_turns: int = 256
) -> DataFrame:
    """Turn rows of `conv_id`, `turn`, `role` and `text` into one row for each window.

    A window has `conv_id`, `first_turn` (how many turns earlier windows introduce), `text`,
    `loss_spans` (the `start` and `length` of each target, in code points from 0), `n_repeated`
    (its leading turns that are repeats), `n_tokens` and `over_budget`. Turns are never cut: one
    that does not fit beside the system turn gets a window of its own, which is over budget. The
    system turn is a conversation's first, if it has the role `system`.

    Turns are ordered by `turn`, nulls last, with ties by role and text. Repeated rows are repeated
    turns. A null text or role is empty, and the rows without a `conv_id` are one conversation.
    Other columns are ignored.

    A conversation is formatted in blocks of `block_turns` turns, each of which starts a window, so
    no task holds more of it than that. Texts of shorter conversations are shuffled once.
    """
    if not 0 <= budget.history_turns < block_turns:
        raise ValueError("The history must be shorter than a block.")
    text = F.coalesce("text", F.lit(""))
    tokens = (
        F.coalesce(budget.count_tokens(text).cast("long"), F.lit(0))
        + _DELIMITER_TOKENS_PER_TURN
    )
    rows = turns.select(
        # Inside a struct, a null id joins like any other.
        F.struct("conv_id").alias("conversation"),
        F.struct(F.col("turn").isNull().alias("last"), "turn").alias("order"),
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        tokens.alias("tokens"),
    )
    blocks = _aggregate_blocks(_assign_blocks(rows, block_turns, budget.history_turns))
    return _render_windows(_compute_window_spans(blocks, budget), budget, block_turns)


def _assign_blocks(rows: DataFrame, block_turns: int, history_turns: int) -> DataFrame:
    """Add each turn's `block`, and copies of it, marked `carried`, for later blocks to repeat."""
    sizes = rows.groupBy("conversation").count()
    long = LookupTable(
        sizes.filter(F.col("count") > block_turns).select("conversation")
    )
    whole = {"block": F.lit(0).cast("long"), "carried": F.lit(False)}
    if not long.count:
        return rows.withColumns(whole)

    keys = ["conversation"]
    numbered = number_rows(
        long.join(rows, keys, "left_semi"), keys, ["order", "role", "text"]
    )
    position = F.col("row_no") - 1
    last = F.col("row_count") - 1
    is_system = (position == 0) & (F.col("role") == "system")
    needed_until = F.when(is_system, last).otherwise(
        F.least(position + history_turns, last)
    )
    own = F.floor(position / block_turns)
    dealt = numbered.withColumn(
        "block", F.explode(F.sequence(own, F.floor(needed_until / block_turns)))
    ).select(*rows.columns, "block", (F.col("block") > own).alias("carried"))
    return long.join(rows, keys, "left_anti").withColumns(whole).unionByName(dealt)


def _aggregate_blocks(rows: DataFrame) -> DataFrame:
    """Return each block's formatted `turns`, the prefix `sums` of their tokens, and two counts.

    The first `carried` turns come from earlier blocks, and `opens_with_system` describes the first.
    """
    in_order = Window.partitionBy("conversation", "block").orderBy(
        "order", "role", "text"
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    role = F.col("role")
    marked = rows.withColumns(
        {
            "opening": opening(role),
            "body": escape(F.col("text")),
            "closing": closing(role),
        }
    )
    formatted = F.concat("opening", "body", "closing")
    turn = F.struct(
        F.sum("tokens").over(so_far).alias("tokens_so_far"),
        F.sum(F.length(formatted)).over(so_far).alias("end"),
        "role",
        formatted.alias("formatted"),
        F.length("body").alias("length"),
        F.length("closing").alias("after"),
    )
    turns = F.sort_array(F.collect_list("turn")).alias("turns")
    blocks = marked.withColumn("turn", turn).groupBy("conversation", "block")
    return blocks.agg(
        turns, F.count_if("carried").cast("int").alias("carried")
    ).withColumns(
        {
            "sums": F.array_prepend("turns.tokens_so_far", F.lit(0).cast("long")),
            "opens_with_system": F.col("turns")[0].role == "system",
        }
    )


def _compute_window_spans(blocks: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add `pinned`, 1 with a system turn and else 0, and the `spans` of the block's windows.

    A window repeats the turns from its `history` on, and introduces those from its `start` on.
    """
    # A later block has the system turn only if it carries more than the history.
    has_room = (F.col("block") == 0) | (F.col("carried") > budget.history_turns)
    blocks = blocks.withColumn(
        "pinned", (F.col("opens_with_system") & has_room).cast("int")
    )
    pinned, size = F.col("pinned"), F.size("turns")

    def tokens(first: Column, end: Column) -> Column:
        return F.get("sums", end) - F.get("sums", first)

    room = budget.tokens - _START_TOKENS - F.get("sums", pinned)

    def opened_at(start: Column) -> Column:
        options = F.sequence(F.greatest(pinned, start - budget.history_turns), start)
        spare = F.least(room - tokens(start, start + 1), F.lit(budget.history_tokens))
        fitting = F.filter(options, lambda history: tokens(history, start) <= spare)
        return F.struct(
            F.coalesce(F.get(fitting, 0), start).alias("history"), start.alias("start")
        )

    def take(spans: Column, turn: Column) -> Column:
        fits = tokens(F.element_at(spans, -1).history, turn + 1) <= room
        return F.when(fits, spans).otherwise(F.concat(spans, F.array(opened_at(turn))))

    first = F.greatest("carried", pinned)
    later = F.filter(F.sequence(F.lit(0), size - 1), lambda turn: turn > first)
    return blocks.withColumn(
        "spans", F.aggregate(later, F.array(opened_at(first)), take)
    )


def _render_windows(
    blocks: DataFrame, budget: WindowBudget, block_turns: int
) -> DataFrame:
    """Write out each span with its loss mask."""
    pinned = F.col("pinned")

    def characters(end: Column) -> Column:
        return F.coalesce(F.get("turns", end - 1).end, F.lit(0))

    def window(span: Column, number: Column) -> Column:
        end = F.coalesce(F.get("spans", number + 1).start, F.size("turns"))
        shown = F.concat(
            F.slice("turns", 1, pinned),
            F.slice("turns", span.history + 1, end - span.history),
        )
        fresh = F.slice("turns", span.start + 1, end - span.start)
        shift = len(BOS_TOKEN) + characters(pinned) - characters(span.history)
        loss_spans = F.transform(
            F.filter(fresh, lambda turn: turn.role == "assistant"),
            lambda turn: F.struct(
                (shift + turn.end - turn.after - turn["length"])
                .cast("int")
                .alias("start"),
                turn["length"].alias("length"),
            ),
        )
        is_first = (F.col("block") == 0) & (number == 0)
        earlier = F.col("block") * block_turns + span.start - F.col("carried")
        tokens = (
            F.get("sums", pinned) + F.get("sums", end) - F.get("sums", span.history)
        )
        return F.struct(
            F.when(is_first, 0).otherwise(earlier).alias("first_turn"),
            F.concat(F.lit(BOS_TOKEN), F.array_join(shown.formatted, "")).alias("text"),
            loss_spans.alias("loss_spans"),
            F.when(is_first, 0)
            .otherwise(pinned + span.start - span.history)
            .alias("n_repeated"),
            (tokens + _START_TOKENS).alias("n_tokens"),
        )

    windows = blocks.select(
        "conversation.conv_id", F.inline(F.transform("spans", window))
    )
    return windows.withColumn("over_budget", F.col("n_tokens") > budget.tokens)
