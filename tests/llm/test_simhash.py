import random
import re
from itertools import combinations

import pytest
import xxhash

from roughselect.llm import jobs
from roughselect.llm.components import connected_components
from roughselect.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import components, edge_case_documents, generate_text, table
from tests.support import to_multiset, read_rows


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    bits = [
        f"{xxhash.xxh64(' '.join(s).encode(), seed=42).intdigest():064b}"
        for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def brute_force_simhash_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    roots = components(
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    for index, (doc_id, _) in enumerate(rows):
        group = [
            i
            for n, (i, _) in enumerate(rows)
            if roots.get(n, n) == roots.get(index, index)
        ]
        yield doc_id, fingerprints[index], min(
            (i for i in group if i is not None), default=None
        )


def near_duplicate_documents():
    words = generate_text("base", 900).split()
    return [
        (i, " ".join([*words[: 20 * i], "edit", *words[20 * i + 1 :]]))
        for i in range(40)
    ]


def test_matches_brute_force(spark):
    rows = near_duplicate_documents() + edge_case_documents()
    actual = find_near_duplicates(table(spark, rows)).collect()
    assert to_multiset((i, f % 2**64, c) for i, f, c in actual) == to_multiset(
        brute_force_simhash_groups(rows)
    )
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = near_duplicate_documents() + edge_case_documents()
    docs_df = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(
            rows, brute_force_simhash_groups(rows)
        )
        if doc_id == component_id
    }
    assert to_multiset(deduplicated_df[["doc_id", "text"]].collect()) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "max_distance, max_bucket, n_weak_bits",
    [(0, 256, 14), (2, 256, 14), (2, 64, 14), (1, 2, 14), (2, 4, 3), (3, 32, 6)],
)
def test_finds_all_pairs_in_skewed_buckets(
    spark, max_distance, max_bucket, n_weak_bits
):
    rng = random.Random(1)
    bit_masks = [
        -1 << 63,
        *(1 << bit for bit in [3, 9, 39, *rng.sample(range(10, 39), 10)]),
    ]
    bit_masks = bit_masks[:n_weak_bits]
    fingerprints = {
        12345 ^ sum(rng.sample(bit_masks, rng.randint(0, 3))) for _ in range(300)
    }
    df = table(spark, zip(fingerprints), "value long").selectExpr("value fingerprint")
    pairs = combinations(sorted(fingerprints), 2)
    expected = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert to_multiset(
        find_similar_pairs(df, max_distance, max_bucket).collect()
    ) == to_multiset(expected)


def test_connected_components_of_long_chain_and_star_across_partitions(spark):
    chain = random.Random(2).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, node) for node in range(1000, 1300)),
        (5000, 5000),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        components_df = connected_components(
            table(spark, [*edges, (None, 3)], "left long, right long")
        )
        roots = components_df.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert to_multiset(roots) == to_multiset(
        pair for pair in components(edges).items() if pair[0] != pair[1]
    )


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in brute_force_simhash_groups(rows)
    ]
    assert to_multiset(
        jobs.simhash_components(spark, small_data).collect()
    ) == to_multiset(expected)
