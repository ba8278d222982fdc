"""Set similarity join: find all pairs with high Jaccard similarity without a cross join.

A set that must share `n` members with any match is hashed into at most `n / 2` bins. Some bin
then contains two of the shared members, so the two sets are guaranteed to share a *signature*: a
pair of members from one bin. Bins contain about ten members regardless of set size, which keeps
the cost linear and spreads a very large set over many tasks.

Frequent members, such as bots, are excluded from these signatures, since they would make every
pair a candidate. A set with too many frequent members for the guarantee to hold uses an asymmetric
prefix filter instead (Bayardo et al., 2007): it drops its `n - 1` most frequent members and matches
the larger sets that contain any of the rest. Candidate pairs are verified member by member.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.joins import LookupTable, lookup_join, tiled_join
from tagtide.operators.ordered import number_rows
from tagtide.workspace import write_scratch_table

_ROUNDING_MARGIN = 1e-6


def find_similar_sets(
    members: DataFrame, min_similarity: float, min_size: int
) -> DataFrame:
    """Find similar sets among `(name, member)` rows, ignoring duplicate rows.

    Returns `name_a`, `name_b`, `shared` and `similarity` for every pair of sets that have at
    least `min_size` members each and a similarity of at least `min_similarity`.
    """
    if (
        math.ceil(
            2 * min_size * min_similarity / (1 + min_similarity) - _ROUNDING_MARGIN
        )
        < 2
    ):
        raise ValueError(
            "Sets this small could qualify with one shared member; raise min_size."
        )
    distinct_members = write_scratch_table(members.select("name", "member").distinct())
    sizes = distinct_members.groupBy("name").agg(F.count("*").alias("size"))
    eligible_sets = LookupTable(sizes.filter(F.col("size") >= min_size))
    sets = LookupTable(eligible_sets.join(distinct_members, ["name"]))
    # Two members that each appear in more sets than this are expected to co-occur by chance.
    frequency_threshold = math.isqrt(eligible_sets.count) + 1
    signature_matches = _find_signature_matches(
        sets.rows, min_similarity, min_size, frequency_threshold
    )
    candidates = write_scratch_table(_candidates(signature_matches, min_similarity))

    candidate_members = tiled_join(candidates, sets.rows.drop("size"), ["name"])
    shared_members = sets.join(
        candidate_members, ["other", "member"], "left_semi", rename={"name": "other"}
    )
    overlaps = shared_members.groupBy(*candidates.columns).agg(
        F.count("*").alias("shared")
    )
    similarity = F.col("shared") / (
        F.col("size") + F.col("other_size") - F.col("shared")
    )
    return overlaps.filter(similarity >= min_similarity).select(
        F.least("name", "other").alias("name_a"),
        F.greatest("name", "other").alias("name_b"),
        "shared",
        similarity.alias("similarity"),
    )


def _min_overlap(size: Column, other_size: Column, min_similarity: float) -> Column:
    """Return how many members two sets of these sizes must share to reach `min_similarity`."""
    return F.ceil(
        (size + other_size) * min_similarity / (1 + min_similarity) - _ROUNDING_MARGIN
    )


def _find_signature_matches(
    sets: DataFrame, min_similarity: float, min_size: int, frequency_threshold: int
) -> DataFrame:
    """Return one row per signature match between a set `name` and a set `other`.

    `slack + other_slack` bounds the number of shared members that produce no signature match.
    """
    size = F.col("size")
    min_overlap = _min_overlap(size, size, min_similarity)
    frequencies = (
        sets.groupBy("member").agg(F.count("*").alias("sets")).filter(F.col("sets") > 1)
    )
    shared_members = write_scratch_table(lookup_join(sets, frequencies, ["member"]))
    is_frequent = F.col("sets") > frequency_threshold
    frequent_counts = LookupTable(
        shared_members.groupBy("name").agg(F.count_if(is_frequent).alias("slack"))
    )
    has_few_frequent = 2 * F.col("slack") < min_overlap

    pair_signatures = write_scratch_table(
        _build_pair_signatures(
            shared_members.filter(~is_frequent), min_similarity, min_size
        )
    )
    member_signatures = shared_members.withColumns(
        {"signature": F.xxhash64("member"), "bins": F.lit(0)}
    )
    fallback_members = frequent_counts.join(member_signatures, ["name"]).filter(
        ~has_few_frequent
    )
    ranked = number_rows(fallback_members, ["name"], [F.desc("sets"), "member"])
    probes = (
        frequent_counts.join(pair_signatures, ["name"])
        .filter(has_few_frequent)
        .select("signature", "name", "size", "slack")
    )
    probes = probes.union(
        ranked.filter(F.col("row_no") >= min_overlap).select(
            "signature", "name", "size", min_overlap - 1
        )
    )
    all_signatures = pair_signatures.union(
        member_signatures.select(pair_signatures.columns)
    )
    signature_index = all_signatures.toDF(
        "signature", "other", "other_size", "other_slack"
    )
    return tiled_join(write_scratch_table(probes), signature_index, ["signature"])


def _build_pair_signatures(
    sets: DataFrame, min_similarity: float, min_size: int
) -> DataFrame:
    """Return a `signature` for each same-bin pair of a set's members, with its number of `bins`."""
    size = F.col("size")
    min_other_size = F.greatest(size * min_similarity, F.lit(min_size))
    half_overlap = F.shiftright(_min_overlap(size, min_other_size, min_similarity), 1)
    # Power-of-two bin counts ensure that members sharing a bin also share one in every smaller set.
    num_bins = F.pow(2, F.length(F.bin(half_overlap)) - 1).cast("long")
    binned = sets.groupBy("name", "size", F.pmod(F.xxhash64("member"), num_bins)).agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    remaining_members = F.slice("members", F.col("place") + 2, F.array_size("members"))
    signature = F.xxhash64("first", "second").alias("signature")
    return (
        binned.select("*", F.posexplode("members").alias("place", "first"))
        .withColumn("second", F.explode(remaining_members))
        .select(signature, "name", "size", num_bins.alias("bins"))
    )


def _candidates(meetings: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs with enough signature matches to be candidates; `other` is the larger set."""
    size = F.col("size")
    other_size = F.col("other_size")
    is_ordered = (size < other_size) | (
        (size == other_size) & (F.col("name") < F.col("other"))
    )
    max_overlap = F.count("*") + F.max(F.col("slack") + F.col("other_slack"))
    return (
        meetings.filter(is_ordered & (size / other_size >= min_similarity))
        .groupBy("name", "size", "other", "other_size")
        .agg(max_overlap.alias("most_shared"))
        .filter(F.col("most_shared") >= _min_overlap(size, other_size, min_similarity))
        .drop("most_shared")
    )
