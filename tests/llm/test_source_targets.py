"""Targets of sources against sharing the excess step by step."""

import pytest

from vaglio.llm.source_mix import mix, source_targets


def shared(sizes, weights=(5, 2, 1), most=3):
    """Targets when whatever a source can't take is shared among the others by weight, again and again."""
    weight = [weights[k % len(weights)] for k in range(len(sizes))]
    target, left, open_ones = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while left > 1e-9 and open_ones:
        each, left = left / sum(weight[k] for k in open_ones), 0.0
        for k in sorted(open_ones):
            target[k] += each * weight[k]
            if target[k] >= most * sizes[k]:
                left += target[k] - most * sizes[k]
                target[k] = most * sizes[k]
                open_ones.discard(k)
    return target


@pytest.mark.parametrize("sizes", [[100] * 4, [50, 20], [5, 2], [50, 20, 10], [7], [0, 0], [0, 9, 0, 30], [1, 1000, 3, 40, 500], [10, 10, 10, 10, 10, 10, 900]])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = [(100 * k + j, f"s{k}", size // 2 + (size % 2) * j) for k, size in enumerate(sizes) for j in range(2)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = {r.source: r for r in source_targets(sized).collect()}
    assert [found[f"s{k}"].target for k in range(len(sizes))] == pytest.approx(shared(sizes))
    taken = {f"s{k}": 0 for k in range(len(sizes))}
    for r in mix(sized).collect():
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - found[s].target) <= 1 for s in taken)
