"""Brute-force reference implementations in plain Python, over ``(features, label)`` pairs."""

from collections import Counter, defaultdict
from itertools import combinations


def classes(rows, subset):
    labels_by_key = defaultdict(list)
    for features, label in rows:
        labels_by_key[tuple(features[f] for f in subset)].append(label)
    return labels_by_key


def pos_count(rows, subset):
    return sum(
        len(labels)
        for labels in classes(rows, subset).values()
        if len(set(labels)) == 1
    )


def scored_subsets(rows, block, include_full=False):
    sizes = range(1, len(block) + include_full)
    return {
        s: pos_count(rows, s)
        for size in sizes
        for s in combinations(sorted(block), size)
    }


def find_reducts(rows, block, include_full=False):
    scores = scored_subsets(rows, block, include_full)
    best = max(
        ((score, -len(subset)) for subset, score in scores.items()), default=None
    )
    return sorted(
        subset for subset, score in scores.items() if (score, -len(subset)) == best
    )


def forward_selection(rows, n_features):
    selected, steps = [], []
    while pos_count(rows, selected) < pos_count(rows, range(n_features)):
        candidates = [f for f in range(n_features) if f not in selected]
        selected.append(
            max(candidates, key=lambda f: (pos_count(rows, [*selected, f]), -f))
        )
        steps.append((selected[-1], pos_count(rows, selected)))
    return steps


def backward_elimination(rows, n_features):
    selected, trials = set(range(n_features)), []
    target_score = pos_count(rows, selected)
    for feature in reversed(range(n_features)):
        score = pos_count(rows, selected - {feature})
        trials.append((feature, score, score < target_score))
        if score == target_score:
            selected.remove(feature)
    return trials


def covering_rules(rows, max_rules):
    ids_by_rule = defaultdict(set)
    for row_id, (features, _) in enumerate(rows):
        terms = [f"{feature}={code}" for feature, code in enumerate(features)]
        for conditions in [*combinations(terms, 1), *combinations(terms, 2)]:
            ids_by_rule[",".join(conditions)].add(row_id)
    certain_rules = {
        rule: ids
        for rule, ids in ids_by_rule.items()
        if len({rows[i][1] for i in ids}) == 1
    }
    covered, selected = set(), []
    while certain_rules and len(selected) < max_rules:
        rule = min(
            certain_rules,
            key=lambda rule: (
                -len(certain_rules[rule] - covered),
                rule.count(","),
                rule,
            ),
        )
        ids = certain_rules[rule]
        if ids <= covered:
            break
        selected.append((rule, rows[min(ids)][1], len(ids), len(ids - covered)))
        covered |= ids
    return selected


def greedy_cuts(rows, cuts, max_cuts):
    """Greedily select from ``cuts``, a list of ``(feature, edge)`` pairs in tie-breaking order."""

    def count_conflicting_pairs(selected):
        binarized_rows = [
            ([(x[f] is not None and x[f] > edge) for f, edge in selected], y)
            for x, y in rows
        ]
        label_counts = map(
            Counter, classes(binarized_rows, range(len(selected))).values()
        )
        return sum(
            a * b
            for counts in label_counts
            for a, b in combinations(counts.values(), 2)
        )

    selected, steps = [], []
    while cuts and len(selected) < max_cuts:
        best_cut = min(cuts, key=lambda cut: count_conflicting_pairs([*selected, cut]))
        if count_conflicting_pairs([*selected, best_cut]) == count_conflicting_pairs(
            selected
        ):
            break
        selected.append(best_cut)
        steps.append((*best_cut, count_conflicting_pairs(selected)))
    return steps


def neighborhood_dependency(rows, radii):
    def is_neighbor(a, b):
        return all(abs(x - y) <= radius for x, y, radius in zip(a, b, radii))

    class_sizes = Counter(label for _, label in rows)
    pos_counts = Counter(
        label
        for point, label in rows
        if not any(
            label != other_label and is_neighbor(point, other)
            for other, other_label in rows
        )
    )
    return sorted(
        (label, size, pos_counts[label]) for label, size in class_sizes.items()
    )
