"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule rejects a document when a ratio, such as the symbol ratio, exceeds a cutoff. For each
stratum and rule, a cutoff is *certified* if the exact binomial (Clopper-Pearson) upper bound on
its false rejection rate, computed on a labelled holdout set, is within the limit. A Bonferroni
correction is applied across all strata and rules. The cutoffs of a single rule are nested and need
no further correction, so any certified cutoff can be selected.

This module uses only built-in Spark functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinslot.functions.expressions import concat_matching_names, or_zero
from twinslot.llm.frames import broadcast_if_small, select_documents
from twinslot.operators.joins import join_group_attributes
from twinslot.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Maps each rule to the numerator and denominator columns of its ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}


def compute_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return the counts used by the rules, along with ``doc_id``, ``stratum`` and ``base_failed``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram. ``base_failed``
    is true if a document has fewer than 50 words or more than half are in repeated trigrams. Null
    and empty texts have zero counts and also fail. Null is treated as its own stratum.
    """
    words, lines = F.col("words"), F.col("lines")
    tokenised = select_documents(
        docs, F.col(stratum).cast("string").alias("stratum")
    ).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    count_exprs = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
    }
    metrics = _with_repeat_words(tokenised).select(
        "doc_id",
        "stratum",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return materialize(metrics).withColumn("base_failed", base_failed)


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.02,
    confidence: float = 0.95,
) -> DataFrame:
    """Return a ``cutoff`` (per mille) and its holdout counts for each ``stratum`` and ``rule``.

    With the given ``confidence``, no rule in any stratum rejects more than ``max_false_rejection``
    of the good documents that pass the base rules, so the combined rate is at most five times
    that. The certified cutoff with the fewest holdout errors is selected. Rules that cannot be
    certified or do not reduce the errors are omitted.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad; other values are ignored).
    Each document is counted once, and is treated as good if any of its labels is 1.
    """
    doc_labels = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("quality").alias("good"))
    ratios = F.create_map(
        *(expr for rule in RULES for expr in (F.lit(rule), F.col(rule)))
    )
    holdout = metrics.where(~F.col("base_failed")).join(doc_labels, "doc_id")
    holdout = holdout.groupBy("doc_id", "stratum", "good")
    holdout = holdout.agg(*(F.max(_per_mille(rule)).alias(rule) for rule in RULES))
    histogram = materialize(
        holdout.select("stratum", "good", F.explode(ratios).alias("rule", "share"))
        .groupBy("stratum", "rule", "share")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    )

    rule_window = Window.partitionBy("stratum", "rule")
    descending_window = rule_window.orderBy(F.desc("share"))
    candidates = histogram.select(
        "stratum",
        "rule",
        ((F.col("share") + F.lead("share", 1, -1).over(descending_window)) / 2).alias(
            "cutoff"
        ),
        F.sum("good").over(rule_window).alias("n_good"),
        F.sum("good").over(descending_window).alias("good_rejected"),
        F.sum("bad").over(descending_window).alias("bad_rejected"),
    )
    n_tests = max(histogram.select("stratum", "rule").distinct().count(), 1)
    sample_sizes = candidates.select("n_good").distinct()
    rejection_limits = compute_allowed_rejections(
        sample_sizes, max_false_rejection, (1 - confidence) / n_tests
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    certified = (
        candidates.join(rejection_limits, "n_good")
        .where("good_rejected <= allowed")
        .where(gain > 0)
    )
    cutoff_stats = F.struct(
        "cutoff", "n_good", "allowed", "good_rejected", "bad_rejected"
    )
    best_cutoff = F.max_by(cutoff_stats, F.struct(gain, "cutoff")).alias("best")
    return (
        certified.groupBy("stratum", "rule")
        .agg(best_cutoff)
        .select("stratum", "rule", "best.*")
    )


def judge(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Apply the cutoffs to ``metrics``, adding a ``kept`` flag and the ``failed_rules`` names.

    A ratio equal to its cutoff passes. In a stratum without cutoffs, only the base rules apply.
    """
    cutoffs_by_stratum = (
        cutoffs.groupBy("stratum").pivot("rule", list(RULES)).max("cutoff")
    )
    failed_rules = concat_matching_names(
        {rule: _per_mille(rule) > F.col(rule) for rule in RULES}
    )
    return join_group_attributes(
        metrics, broadcast_if_small(cutoffs_by_stratum), ["stratum"]
    ).select(
        *metrics.columns,
        (~F.col("base_failed") & (failed_rules == "")).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def compute_allowed_rejections(
    sample_sizes: DataFrame, rate: float, alpha: float
) -> DataFrame:
    """Return the maximum number of false rejections (``allowed``) for each ``n_good``.

    This is the largest k with P(Binomial(n_good, rate) <= k) <= alpha, meaning its Clopper-Pearson
    bound at that significance level is within ``rate``. Terms are summed over twelve standard
    deviations around the mean; the rest are negligible in double precision. Sample sizes for which
    even k = 0 fails are omitted.
    """
    n, k = F.col("n_good"), F.col("k")
    half_width = 12 * F.sqrt(n * rate * (1 - rate)) + 40
    min_k = F.greatest(F.floor(n * rate - half_width), F.lit(0))
    k_values = F.sequence(min_k, F.least(F.ceil(n * rate + half_width), n))
    window = Window.partitionBy(n)
    log_pmf_ratio = F.when(
        k > min_k, F.log((n - k + 1) / k * rate / (1 - rate))
    ).otherwise(0)
    return (
        sample_sizes.select(n, F.explode(k_values).alias("k"))
        .withColumn("log_term", F.sum(log_pmf_ratio).over(window.orderBy(k)))
        .withColumn("term", F.exp(F.col("log_term") - F.max("log_term").over(window)))
        .withColumn(
            "tail", F.sum("term").over(window.orderBy(k)) / F.sum("term").over(window)
        )
        .where(F.col("tail") <= alpha)
        .groupBy(n)
        .agg(F.max(k).alias("allowed"))
    )


def _per_mille(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return or_zero(F.floor(F.try_divide(1000 * F.col(numerator), F.col(denominator))))


def _with_repeat_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` using two array sorts per row and no shuffle.

    Sorting the n-grams as packed integers (hash, then position) finds a small set of candidate
    duplicates, and sorting those by text rules out hash collisions. Each step is a separate column
    so that it is evaluated once per row rather than once per array element.
    """
    words = F.col("words")

    def encode_ngram(first_word: Column, position: Column) -> Column:
        next_words = (words[position + offset] for offset in range(1, REPEAT_WINDOW))
        return F.shiftleft(F.xxhash64(first_word, *next_words), 32) + position

    def decode_ngram(encoded: Column) -> Column:
        position = encoded.bitwiseAND(2**32 - 1).cast("int")
        text = F.concat_ws(
            " ", *(words[position + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(text.alias("text"), position.alias("place"))

    def get_word_positions(ngram: Column) -> Column:
        return F.array(*(ngram["place"] + offset for offset in range(REPEAT_WINDOW)))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = _filter_adjacent_duplicates(
        F.col("windows"), lambda encoded: F.shiftright(encoded, 32)
    )
    repeated_ngrams = _filter_adjacent_duplicates(
        F.col("suspects"), lambda ngram: ngram["text"]
    )
    covered_positions = F.array_distinct(
        F.flatten(F.transform(repeated_ngrams, get_word_positions))
    )
    return (
        docs.withColumn("windows", F.sort_array(F.transform(first_words, encode_ngram)))
        .withColumn("suspects", F.sort_array(F.transform(candidates, decode_ngram)))
        .withColumn("n_repeat_words", F.size(covered_positions))
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(item: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(F.get(sorted_array, index + offset)) for offset in (-1, 1)
        )
        return (key(item) == prev_key) | (key(item) == next_key)

    return F.filter(sorted_array, has_adjacent_duplicate)
