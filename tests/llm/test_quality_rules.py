import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

import pytest

from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_docs_df,
    drop_null_ids,
    split,
    random_words,
)
from twinslot.llm import quality_rules, queries

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, quality int"


def reference_quality_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "A\n",
        "\n",
        " \n",
        "a\r\n",
        "#<\xe9",
        "\xa0",
    ]
    records = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for doc_id in range(300)
    ]
    half_repeated = " ".join(["x"] * 25 + [f"w{i}" for i in range(25)])
    records += [*EDGE_CASE_ROWS, (900, half_repeated), (901, f"x {half_repeated}")]
    metrics_df = quality_rules.compute_metrics(create_docs_df(spark, records))
    assert rows(metrics_df, "doc_id", *COUNT_COLUMNS) == to_multiset(
        *(
            (doc_id, *reference_quality_counts(text))
            for doc_id, text in drop_null_ids(records)
        )
    )


@pytest.mark.parametrize(("rate", "level"), [("0.02", "0.0025"), ("0.3", "0.05")])
def test_allowed_rejections_match_exact_binomial_bound(spark, rate, level):
    def reference_bound(n, p=Fraction(rate)):
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(k for k, prob in enumerate(cdf) if prob > Fraction(level)) - 1

    sizes = [0, 1, 9, 296, 297, 1000, 3000]
    sizes_df = create_df(spark, "n_good long", [(n,) for n in sizes])
    allowed_df = quality_rules.compute_allowed_rejections(
        sizes_df, float(rate), float(level)
    )
    assert rows(allowed_df) == to_multiset(
        *((n, k) for n in sizes if (k := reference_bound(n)) >= 0)
    )


def test_cutoffs_bound_false_rejections_per_stratum_when_classes_overlap(spark):
    rng, records, labels = random.Random(0), [], []
    for doc_id in range(3000):
        lang = "rare" if doc_id < 20 else rng.choice(["code", None])
        is_good, mean_symbols = rng.random() < 0.5, 80 if lang == "code" else 30
        symbols = "#" * round(
            rng.gauss(mean_symbols if is_good else mean_symbols + 16, 8)
        )
        records.append(
            (
                doc_id,
                " ".join(
                    [*(f"{word:x<6}" for word in random_words(doc_id, 60)), symbols]
                ),
                lang,
            )
        )
        labels.append((doc_id, int(is_good)))
    metrics_df = quality_rules.compute_metrics(create_docs_df(spark, records))
    holdout_df = create_df(
        spark, LABEL_SCHEMA, [*labels[:1500], labels[30], (None, 1), (2000, None)]
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics_df, holdout_df, max_false_rejection=0.08
    )
    results = collect_by_doc_id(quality_rules.judge(metrics_df, cutoffs))

    assert all(results[doc_id].kept for doc_id in range(20))
    for lang in ("code", None):
        eval_rows = [
            (is_good, results[doc_id])
            for doc_id, is_good in labels[1500:]
            if records[doc_id][2] == lang
        ]
        rejected = Counter(
            is_good for is_good, row in eval_rows if "symbols" in row.failed_rules
        )
        class_sizes = Counter(is_good for is_good, _ in eval_rows)
        assert (
            rejected[1] <= 0.08 * class_sizes[1] and rejected[0] >= 0.4 * class_sizes[0]
        )


@pytest.mark.parametrize("records", [EDGE_CASE_ROWS, []])
def test_applies_only_base_rules_without_labels(spark, records):
    metrics_df = quality_rules.compute_metrics(create_docs_df(spark, records))
    result_df = quality_rules.judge(
        metrics_df,
        quality_rules.calibrate_cutoffs(metrics_df, create_df(spark, LABEL_SCHEMA, [])),
    )
    assert rows(result_df, "doc_id", "kept") == to_multiset(
        *(
            (doc_id, not reference_quality_counts(text)[-1])
            for doc_id, text in drop_null_ids(records)
        )
    )


def test_filter_has_low_error_rates_on_generated_data(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    result_df = queries.quality_verdicts(spark, sf_dir).join(
        queries.table(spark, sf_dir, "labels"), "doc_id"
    )
    counts = rows(result_df.where("NOT base_failed"), "quality", "kept")
    assert (
        counts[1, False] < 0.01 * counts[1, True]
        and counts[0, True] < 0.05 * counts[0, False]
    )
