import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    drop_null_ids,
    random_text,
    split,
    random_words,
)
from twinslot.llm import jaccard, queries
from twinslot.llm.components import connected_components
from twinslot.llm.jaccard import regions
from twinslot.llm.jaccard.voronoi import INSIDE, Region


def reference_jaccard_clusters(records, width, threshold):
    min_similarity = Fraction(str(threshold))
    shingles = {}
    for doc_id, text in drop_null_ids(records):
        words = split(text, lower=True)
        shingles[doc_id] = {
            (*words[i : i + width],)
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    clusters, degrees = {doc_id: {doc_id} for doc_id in shingles}, Counter()
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= min_similarity * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees.update((left, right))
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return to_multiset(
        *(
            (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), degrees[doc_id])
            for doc_id in shingles
        )
    )


def make_near_duplicates(seed, size):
    """Generate star and chain clusters near the threshold, plus texts with a common prefix."""
    rng, texts = random.Random(seed), []
    for cluster_idx, length in enumerate((4, 12, 60, 150)):
        members = [random_words(seed + cluster_idx, length)]
        for _ in range(size):
            variant = [*rng.choice(members if cluster_idx % 2 else members[:1])]
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(variant))
                variant[pos : pos + rng.randint(0, 1)] = random_words(
                    rng.randrange(99), rng.randint(0, 2)
                )
            members.append(variant)
        texts += members
    texts += [
        random_words(-1, 80) + random_words(100 + suffix_len, suffix_len)
        for suffix_len in range(size)
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "threshold", "region_documents"),
    [
        (3, 0.9, 512),
        (5, 0.8, 6),
        (1, 0.5, 16),
        (2, 1, 512),
    ],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, width, threshold, region_documents
):
    records = make_near_duplicates(width, 40) + EDGE_CASE_ROWS
    clusters_df = jaccard.cluster_near_duplicates(
        create_docs_df(spark, records), width, threshold, region_documents
    )
    assert rows(clusters_df) == reference_jaccard_clusters(records, width, threshold)


def test_clusters_match_brute_force_on_generated_data(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    records = (
        queries.table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    assert rows(
        queries.jaccard_components(spark, sf_dir)
    ) == reference_jaccard_clusters(records, 3, 0.9)


def test_threshold_is_inclusive_and_duplicate_ids_use_largest_text(spark):
    records = [
        (1, "a b c d e"),
        (2, "a b c d"),
        (2, "x y"),
        (3, "x y"),
        (4, "a b c"),
        (1, "a b c d e"),
    ]
    clusters_df = jaccard.cluster_near_duplicates(
        create_docs_df(spark, records), width=1, threshold=0.8
    )
    assert rows(clusters_df) == to_multiset(
        (1, 5, 1, 1), (2, 4, 1, 1), (3, 2, 3, 0), (4, 3, 4, 0)
    )


def test_duplicate_rows_exceeding_region_size_are_counted_once(spark):
    records = [
        (doc_id, " ".join(random_words(1, 100 + 8 * doc_id))) for doc_id in range(5)
    ] * 20
    clusters_df = jaccard.cluster_near_duplicates(
        create_docs_df(spark, records), region_documents=8
    )
    assert rows(clusters_df) == reference_jaccard_clusters(records, 5, 0.8)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    join_row_counts = []
    original_join = regions._join_in_tasks

    def join_spy(members, threshold):
        join_row_counts.append(members.count())
        return original_join(members, threshold)

    monkeypatch.setattr(regions, "_join_in_tasks", join_spy)
    text = random_text(1, 80)
    docs = create_docs_df(
        spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(6000)]
    )
    clusters = rows(jaccard.cluster_near_duplicates(docs), "component_id", "n_links")
    assert clusters == Counter({(0, 5999): 6000})
    assert join_row_counts == [0]


def test_deduplicate_keeps_one_row_per_cluster(spark):
    text = random_text(1, 200)
    docs = create_docs_df(
        spark,
        [(3, text), (2, f"{text} more"), (2, f"{text} more"), (4, None), (5, None)],
    )
    assert rows(jaccard.deduplicate(docs)) == rows(docs.where("doc_id != 3").distinct())


def test_pivots_prune_most_comparisons_without_missing_pairs(monkeypatch):
    shingles = [list(range(start, start + 400)) for start in range(0, 600, 2)]
    table = {
        "doc_id": range(300),
        "side": [INSIDE] * 300,
        "size": [400] * 300,
        "shingles": shingles,
    }
    comparison_counts = []
    original_compare = Region.compare

    def compare_spy(left, right):
        comparison_counts.append(len(left.ids) * len(right.ids))
        return original_compare(left, right)

    monkeypatch.setattr(Region, "compare", compare_spy)
    pairs = np.sort(np.hstack(list(Region.of(pa.table(table)).links(0.98))), axis=0)
    expected = [
        (left, right)
        for left, right in combinations(range(300), 2)
        if right - left <= 2
    ]
    assert sorted(zip(*pairs.tolist())) == expected
    assert sum(comparison_counts) < 300 * 299 / 4


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (2000, 2000),
    ]
    roots = rows(connected_components(create_df(spark, "a long, b long", edges)))
    assert roots == to_multiset(
        *((node, 0) for node in range(1, 100)),
        *((node, 500) for node in (*range(501, 600), 999)),
    )


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(create_docs_df(spark, [])).isEmpty()
