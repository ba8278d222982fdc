"""Time-based train/test split that holds out the latest day for evaluation on unseen posts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.clock import DAY, period_index, start_of_period


class TrainTestSplit(NamedTuple):
    """Posts before and on the latest UTC day of `ts`. Days are numbered from the Unix epoch."""

    training: DataFrame
    held_out: DataFrame
    training_days: list[int]
    held_out_day: int


def hold_out_last_day(posts: DataFrame) -> TrainTestSplit:
    """Split `posts` at the start of their latest day. Posts with a null `ts` are dropped."""
    days = sorted(posts.select(F.collect_set(period_index("ts", DAY))).first()[0]) or [
        0
    ]
    is_training = F.col("ts") < start_of_period(F.lit(days[-1]), DAY)
    return TrainTestSplit(
        posts.filter(is_training), posts.filter(~is_training), days[:-1], days[-1]
    )
