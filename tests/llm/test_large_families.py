"""Large families of similar documents, most of them just too different to be linked."""

import random

import pytest

from vaglio.llm import near_copies


def linked_groups(texts, size, percent):
    """The smallest index reachable from each text, by comparing all pairs."""
    shingles = [{tuple(w[k : k + size]) for k in range(len(w) - size + 1)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for a, x in enumerate(shingles):
        for b in range(a):
            if group[a] != group[b] and 100 * len(x & shingles[b]) >= percent * len(x | shingles[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("with_original", [True, False])
def test_families_around_the_threshold_equal_all_pairs(spark, with_original):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(150)]

    def edited(words, times):
        words = list(words)
        for _ in range(times):
            words[rng.randrange(len(words))] = f"e{rng.randrange(4000)}"
        return words[: len(words) - rng.choice([0, 0, 0, 4])]

    family = [edited(base, rng.choice([1, 3, 4, 5, 6, 8]) if with_original else rng.choice([4, 5, 6, 8])) for _ in range(220)]
    # copies of far members: linked with those, not with the original
    family += [edited(family[k], 1) for k in range(0, 60, 2)]
    texts = [" ".join(w) for w in ([base] if with_original else []) + family]
    expected = linked_groups(texts, 3, 85)
    assert 10 < len(set(expected)) < len(texts)
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected))
