import pytest

from shelflens.llm.key_filter import split_by_bloom_filter, bloom_anti_join
from tests.support import physical_plan, collect_sorted


@pytest.mark.parametrize(
    ("max_blocks", "most_suspects"),
    [(10_000, 2200), (3, 20_000)],
    ids=["roomy", "overfull"],
)
def test_bloom_filter_has_no_false_negatives_and_avoids_shuffle(
    spark, max_blocks, most_suspects
):
    unmatched, candidates = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 10), max_blocks
    )
    assert "Exchange hashpartitioning" not in physical_plan(unmatched.union(candidates))
    unmatched, candidates = collect_sorted(unmatched, "id"), collect_sorted(
        candidates, "id"
    )
    assert sorted(unmatched + candidates) == list(range(20_000))
    assert all(key % 10 for key in unmatched) and len(candidates) <= most_suspects


@pytest.mark.parametrize("count", [0, 700])
def test_anti_join_removes_exactly_the_matching_keys(spark, count):
    assert collect_sorted(
        bloom_anti_join(spark.range(5000), spark.range(count)), "id"
    ) == list(range(count, 5000))
