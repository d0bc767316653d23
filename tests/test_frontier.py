"""The frontier search must find every qualifying subset while evaluating few others."""

from hypothesis import given, settings
from hypothesis import strategies as st

from roughselect.functions.feature_sets import generate_subsets
from roughselect.operators.frontier import Frontier


def traverse_frontier(frontier, predicate):
    evaluated = []
    while not frontier.done:
        subsets = frontier.offer()
        frontier.learn(set(filter(predicate, subsets)))
        evaluated += subsets
    return evaluated


def narrowest(subsets):
    min_size = min(map(len, subsets), default=0)
    return {subset for subset in subsets if len(subset) == min_size}


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.data(), st.integers(1, 11), st.booleans(), st.booleans())
def test_finds_all_qualifying_subsets(data, block_size, include_full, smallest_only):
    block = tuple(range(block_size))
    sufficient_sets = data.draw(st.lists(st.sets(st.sampled_from(block)), max_size=6))
    size_threshold = data.draw(st.integers(1, block_size + 1))

    def qualifies(subset):
        return len(subset) >= size_threshold or any(
            features <= set(subset) for features in sufficient_sets
        )

    evaluated = traverse_frontier(
        Frontier(block, include_full, smallest_only), qualifies
    )
    candidates = generate_subsets(block, range(1, block_size + include_full))
    assert set(evaluated) <= set(candidates)
    select_subsets = narrowest if smallest_only else set
    assert select_subsets(list(filter(qualifies, evaluated))) == select_subsets(
        list(filter(qualifies, candidates))
    )


def test_block_without_ties_evaluates_one_subset_per_feature():
    block = tuple(range(20))
    assert (
        len(traverse_frontier(Frontier(block), lambda subset: subset == block[1:]))
        == 20
    )


def test_block_with_many_ties_is_searched_bottom_up():
    frontier = Frontier(tuple(range(20)), smallest_only=True)
    assert len(traverse_frontier(frontier, lambda subset: len(subset) >= 3)) < 3000
