"""Test the set similarity join against brute force and on inputs with skewed member frequencies."""

from itertools import combinations
from random import Random

import pytest

from tagtide.operators import similar_sets as module
from tagtide.operators.similar_sets import find_similar_sets
from tests.support import rows_of, make_df

SCHEMA = "name string, member bigint"


@pytest.mark.parametrize("min_similarity", [0.3, 0.5, 1.0])
def test_matches_brute_force_across_set_sizes(spark, min_similarity):
    rng = Random(0)
    sets = {"twin1": set(range(40)), "twin2": set(range(40))}
    for i in range(300):
        pool = range(rng.choice([8, 16, 40, 100, 400]))
        sets[f"set{i}"] = set(rng.sample(pool, rng.randint(3, len(pool) * 3 // 4)))
    eligible_sets = sorted(
        (name, members) for name, members in sets.items() if len(members) >= 5
    )
    expected = [
        (name_a, name_b, len(set_a & set_b), similarity)
        for (name_a, set_a), (name_b, set_b) in combinations(eligible_sets, 2)
        if (similarity := len(set_a & set_b) / len(set_a | set_b)) >= min_similarity
    ]
    rows = [(name, member) for name, members in sets.items() for member in members]
    assert (
        rows_of(find_similar_sets(make_df(spark, SCHEMA, rows), min_similarity, 5))
        == expected
    )


@pytest.mark.parametrize("everywhere", [(-1,), (-1, -2)])
def test_members_shared_by_all_sets_do_not_cause_join_explosion(spark, everywhere):
    num_unique = 5 - len(everywhere)
    sets = {
        f"set{n}": (*everywhere, *range(num_unique * n, num_unique * (n + 1)))
        for n in range(20_000)
    }
    sets["twin"] = sets["set0"]
    rows = [(name, member) for name, members in sets.items() for member in members]
    pairs_df = find_similar_sets(
        make_df(spark, SCHEMA, rows), min_similarity=0.3, min_size=5
    )
    assert rows_of(pairs_df) == [("set0", "twin", 5, 1.0)]


@pytest.mark.parametrize(("sets", "size", "bots"), [(20_000, 8, 3), (3000, 40, 18)])
def test_join_size_stays_linear_when_overlap_is_just_below_threshold(
    spark, monkeypatch, sets, size, bots
):
    original_candidates = module._candidates
    join_row_counts = []

    def candidates_spy(joined_df, min_similarity):
        join_row_counts.append(joined_df.count())
        return original_candidates(joined_df, min_similarity)

    monkeypatch.setattr(module, "_candidates", candidates_spy)
    # Sets come in identical pairs. Different pairs share only the bots, which are in every set.
    member_expr = f"if(id % {size} < {bots}, -1 - id % {size}, id div {2 * size} * {size} + id % {size})"
    members_df = spark.range(sets * size).selectExpr(
        f"string(id div {size})", member_expr
    )
    assert (
        find_similar_sets(members_df.toDF("name", "member"), 0.3, min_size=5).count()
        == sets // 2
    )
    assert join_row_counts[0] <= 2 * sets * size


def test_rejects_min_size_too_small_for_signatures(spark):
    with pytest.raises(ValueError, match="min_size"):
        find_similar_sets(make_df(spark, SCHEMA, []), min_similarity=0.3, min_size=2)
