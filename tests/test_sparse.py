import random
from collections import Counter, defaultdict
from hashlib import md5
from itertools import combinations

from roughselect import VersionedTable
from roughselect.jobs.vocabulary import select_vocabulary
from roughselect.operators import sparse
from roughselect.operators.sparse import select_sparse
from tests.support import count_shuffled_rows, tuples

ROWS_SCHEMA = "features array<string>, label string"


def compute_dense_votes(rows, width, n_iterations):
    rows = [
        (set(names or []) - {None}, label) for names, label in rows if label is not None
    ]
    counts = Counter(name for names, _ in rows for name in names)
    votes = Counter()

    def score(subset):
        classes = defaultdict(list)
        for names, label in rows:
            classes[frozenset(names.intersection(subset))].append(label)
        return sum(len(labels) for labels in classes.values() if len(set(labels)) == 1)

    def seeded_hash(*parts):
        return md5(":".join(map(str, (42, *parts))).encode()).hexdigest()

    for t in range(n_iterations):
        order = sorted(counts, key=lambda name: seeded_hash(t, name))
        for b in range(len(order) // width):
            block = sorted(order[b * width : (b + 1) * width])
            subsets = [s for size in range(1, width) for s in combinations(block, size)]
            votes.update(
                min(
                    subsets,
                    key=lambda s: (-score(s), len(s), seeded_hash(t, b, ",".join(s))),
                )
            )
    return sorted(
        (name, n, votes[name], votes[name] == n_iterations)
        for name, n in counts.items()
    )


def test_sparse_selection_matches_dense_search(spark):
    rng = random.Random(3)
    names = [*"abcdefgh", "É", "é", "ￚ", "𝒜"]
    rows = [(rng.choices(names, k=3) + ["x"], "one") for _ in range(15)]
    rows += [(rng.choices(names, k=3) + ["y"], "two") for _ in range(15)]
    rows += [
        (None, ""),
        ([], ""),
        ([None, "a"], ""),
        (["unused"], None),
        rows[0],
        rows[0],
    ]
    votes_df = select_sparse(
        spark.createDataFrame(rows, ROWS_SCHEMA), width=3, n_iterations=12
    )
    assert tuples(votes_df) == compute_dense_votes(rows, 3, 12)


def test_sparse_selection_handles_empty_input(spark):
    assert select_sparse(spark.createDataFrame([], ROWS_SCHEMA)).collect() == []


def test_select_vocabulary_saves_words_and_report(spark, small_data, out):
    votes_df = select_vocabulary(spark, small_data, out, n_iterations=2)
    selected = tuples(votes_df.where("selected"), "word", "n_docs")
    assert (
        selected and tuples(VersionedTable(spark, f"{out}/words").latest()) == selected
    )
    report_df = VersionedTable(spark, f"{out}/report").appended()
    expected = (votes_df.count() // 4, 2, len(selected))
    assert tuples(report_df, "n_blocks", "n_iterations", "n_selected") == [expected]


def long_tailed_rows(n_rows, n_names):
    rng = random.Random(5)
    names = [f"w{i}é" for i in range(n_names)]
    weights = [1 / rank for rank in range(1, n_names + 1)]
    return [
        (rng.choices(names, weights, k=12), rng.choice("aab")) for _ in range(n_rows)
    ]


def test_handles_frequent_features_and_blocks_spanning_tasks(spark, monkeypatch):
    monkeypatch.setattr(sparse, "_MAX_RARE_ROWS", 12)
    monkeypatch.setattr(sparse, "_ROWS_PER_SHARD", 7)
    monkeypatch.setattr(sparse, "_ENTRIES_PER_GROUP", 50)
    rows = long_tailed_rows(80, 150)
    votes_df = select_sparse(spark.createDataFrame(rows, ROWS_SCHEMA), n_iterations=3)
    assert tuples(votes_df) == compute_dense_votes(rows, 4, 3)


def test_rare_features_are_shuffled_about_once_per_iteration(spark):
    rows = long_tailed_rows(600, 5000)
    df = spark.createDataFrame(rows, ROWS_SCHEMA)
    votes = []
    n_shuffled = count_shuffled_rows(
        spark, lambda: votes.extend(select_sparse(df).collect())
    )
    assert n_shuffled < 25 * len(votes)
