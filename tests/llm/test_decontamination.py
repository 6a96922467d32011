import random
import re

import numpy as np
import pytest

from tests.helpers import to_multiset, get_executed_plan, create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    drop_null_ids,
    random_text,
    random_words,
)
from twinslot.llm import queries
from twinslot.llm.decontamination import (
    SearchConfig,
    compute_contamination,
    find_item_matches,
    remove_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string, doc_id long"


def reference_contamination(records, items):
    def get_shingles(text):
        words = re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        return {(*words[i : i + 5],) for i in range(max(len(words) - 4, bool(words)))}

    docs, items = (
        {key: get_shingles(text) for key, text in drop_null_ids(table)}
        for table in (records, items)
    )
    overlaps = (
        (doc_id, item_id, len(docs[doc_id] & items[item_id]), len(items[item_id]))
        for doc_id in docs
        for item_id in items
    )
    return to_multiset(
        *(
            (doc_id, item_id, n_shared / size)
            for doc_id, item_id, n_shared, size in overlaps
            if 5 * n_shared >= 4 * size > 0
        )
    )


@pytest.mark.parametrize("block_shingles", [400, 10**6])
def test_injected_item_detection_matches_brute_force(spark, block_shingles):
    rng = random.Random(0)
    items = [
        random_words(-seed, length)
        for seed, length in enumerate([5, 6, 9, 14, 40, 200] * 3, 500)
    ]
    records = []
    for doc_id in range(120):
        words, item = random_words(doc_id, rng.choice([0, 30, 3000])), rng.choice(items)
        pos = rng.randint(0, len(words))
        excerpt = item[: round(len(item) * rng.uniform(0.7, 1.1))]
        records.append(
            (
                doc_id,
                " ".join([*words[:pos], ",\n".join(excerpt).upper(), *words[pos:]]),
            )
        )
    items = [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    items += [
        items[4],
        (90, None),
        (91, ""),
        (92, "ONE!"),
        (None, random_text(7)),
        (93, EDGE_CASE_ROWS[6][1][-300:]),
    ]
    records += EDGE_CASE_ROWS

    matches_df = find_item_matches(
        create_docs_df(spark, records),
        create_df(spark, BENCHMARK_SCHEMA, items),
        SearchConfig(),
        block_shingles,
    )
    expected = reference_contamination(records, items)
    assert rows(matches_df) == expected
    assert 30 < len(expected) < 120 and 0.8 in {
        containment for *_, containment in expected
    }


def test_matches_items_shorter_than_shingle_as_phrases_in_single_pass(spark):
    items = [(1, "Who owns Quux?"), (2, "Why five wax figs?"), (3, "Who owns")]
    records = [
        (1, f"{random_text(1, 5000)} WHO owns\nquux {random_text(2)}"),
        (2, f"{random_text(3)} why five wax figs"),
        (3, f"Who owns {random_text(4)} why five wax"),
        (4, "who owns"),
    ]
    matches_df = find_item_matches(
        create_docs_df(spark, records + EDGE_CASE_ROWS),
        create_df(spark, BENCHMARK_SCHEMA, items),
    )
    assert rows(matches_df) == to_multiset((1, 1, 1.0), (2, 2, 1.0), (4, 3, 1.0))
    assert get_executed_plan(matches_df).count("MapInArrow") == 1


@pytest.mark.parametrize(("block_shingles", "joins"), [(40, True), (10**6, False)])
def test_removes_same_rows_regardless_of_block_count(spark, block_shingles, joins):
    items = [(i, random_text(900 + i, 20)) for i in range(6)] + [(6, "Who owns Quux?")]
    clean_rows = [*EDGE_CASE_ROWS, *((i, random_text(100 + i)) for i, _ in items)]
    contaminated_rows = [(i, f"{random_text(i)} {item}") for i, item in items]
    docs = create_docs_df(spark, clean_rows + contaminated_rows)
    clean_df = remove_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, items), SearchConfig(), block_shingles
    )
    assert clean_df.dtypes == docs.dtypes
    assert rows(clean_df) == rows(create_docs_df(spark, drop_null_ids(clean_rows)))
    assert ("Exchange" in get_executed_plan(clean_df)) == joins


def test_common_prefix_is_not_flagged_as_contamination(spark):
    prefix = random_text(1, 20)
    items = [
        (item_id, f"{prefix} {random_text(5000 + item_id, 20)}")
        for item_id in range(300)
    ]
    records = [
        (doc_id, f"{prefix} {random_text(doc_id + 10, 30)}") for doc_id in range(300)
    ]
    docs = create_docs_df(spark, [*records, (300, f"{random_text(2)} {items[7][1]}")])
    assert rows(
        find_item_matches(docs, create_df(spark, BENCHMARK_SCHEMA, items))
    ) == to_multiset((300, 7, 1.0))


def test_sketch_length_increases_with_doc_size_and_decreases_with_item_size():
    lengths = SearchConfig().sketch_length(
        np.array([[1000], [100_000]]), np.array([1, 20, 500])
    )
    assert (lengths[1] > lengths[0]).all() and (np.diff(lengths) < 0).all()
    assert lengths[1, 0] >= 100_000 > 10 * lengths[1, 2]


@pytest.mark.parametrize(
    ("records", "items"), [(EDGE_CASE_ROWS, []), ([], [(1, random_text(1))])]
)
def test_empty_corpus_or_benchmark_yields_no_contamination(spark, records, items):
    docs = create_docs_df(spark, records)
    items = create_df(spark, BENCHMARK_SCHEMA, items)
    contamination_df = compute_contamination(docs, items)
    assert rows(contamination_df) == to_multiset(
        *((doc_id, False, 0, 0.0) for doc_id, _ in drop_null_ids(records))
    )
    assert rows(remove_contaminated(docs, items), "doc_id", "text") == to_multiset(
        *drop_null_ids(records)
    )


def test_contamination_matches_brute_force_on_generated_data(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    tables = (
        [row[:2] for row in queries.table(spark, sf_dir, name).collect()]
        for name in ("documents", "benchmark")
    )
    flagged_df = queries.benchmark_contamination(spark, sf_dir).where("contaminated")
    assert (
        rows(flagged_df, "doc_id")
        == to_multiset(*{match[:1] for match in reference_contamination(*tables)})
        != to_multiset()
    )
