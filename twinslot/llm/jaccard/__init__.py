"""An exact similarity self-join of documents using the Jaccard distance metric.

Pivots partition the documents into Voronoi regions. By the triangle inequality, only documents in
a narrow window along a boundary can match across it, so these are replicated to a separate region.
All regions are partitioned recursively until they are small (:mod:`.regions`, :mod:`.voronoi`).

Unrelated texts are all at distance 1 from each other, so no pivot can separate them and each would
fall in every window. Partitioning therefore starts by blocking documents into neighbourhoods that
share a rare shingle, which preserves every matching pair (:mod:`.neighbourhoods`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import or_zero
from twinslot.llm.components import connected_components
from twinslot.llm.frames import broadcast_if_small, select_documents, without
from twinslot.llm.jaccard import neighbourhoods
from twinslot.llm.jaccard.regions import MAX_REGION_DOCUMENTS, join_regions
from twinslot.operators.joins import join_group_attributes
from twinslot.session import materialize, materialize_result


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    region_documents: int = MAX_REGION_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is ASCII-lowercased, split on ASCII whitespace and converted to a set of ``width``-word
    shingles. A shorter text becomes a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``. ``component_id`` is the smallest id in the document's
    connected component.

    Texts with no words have no links. Identical sets are deduplicated to their smallest id before
    the join, and pairs are never materialized as rows. Rows with the same id count as one document,
    represented by the text with the most shingles.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold in (0, 1]")
    docs = select_documents(docs)
    signatures = materialize(neighbourhoods.compute_signatures(docs, width, threshold))
    members = materialize(_group_exact_duplicates(signatures))
    canonical_docs = members.where("doc_id = original").select(
        "doc_id", "fingerprint", "spare", "copies"
    )

    def join_canonical_docs() -> DataFrame:
        candidate_sets = materialize(
            neighbourhoods.build_candidate_sets(docs, signatures, canonical_docs, width)
        )
        return join_regions(candidate_sets, threshold, region_documents)

    matches = materialize_result(docs.sparkSession, join_canonical_docs)
    roots = connected_components(matches.select("doc_id", "root")).toDF(
        "original", "root"
    )
    link_counts = matches.groupBy(F.col("doc_id").alias("original")).agg(
        F.sum("links").alias("links")
    )
    return join_group_attributes(
        members, link_counts.join(roots, "original", "left"), ["original"]
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "original").alias("component_id"),
        (or_zero("links") + F.col("copies") - 1).alias("n_links"),
    )


def deduplicate(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    If several rows share that id, keep the one with the longest text.
    """
    spark = docs.sparkSession
    clusters = materialize_result(
        spark, lambda: cluster_near_duplicates(docs, width, threshold)
    )
    representatives = without(docs, clusters.where("doc_id != component_id"))
    id_counts = docs.select("doc_id").groupBy("doc_id").count()
    duplicate_ids = broadcast_if_small(id_counts.where("count > 1").select("doc_id"))
    if not duplicate_ids.count():
        return representatives
    same_id = representatives["doc_id"] == duplicate_ids["doc_id"]
    longest_row = F.max_by(
        F.struct("*"), F.struct(F.length("text"), F.to_json(F.struct("*")))
    )
    deduplicated = (
        representatives.join(duplicate_ids, same_id, "left_semi")
        .groupBy("doc_id")
        .agg(longest_row.alias("row"))
    )
    return representatives.join(duplicate_ids, same_id, "left_anti").union(
        deduplicated.select("row.*")
    )


def _group_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Add the smallest id (``original``) and size (``copies``) of each group of identical sets."""
    largest_set = F.max(F.struct("n_shingles", "fingerprint", "spare")).alias("set")
    doc_sets = signatures.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")
    groups = doc_sets.where("n_shingles > 0").groupBy("fingerprint")
    groups = groups.agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
    return join_group_attributes(
        doc_sets, groups.where("copies > 1"), ["fingerprint"]
    ).withColumns(
        {
            "original": F.coalesce("original", "doc_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )
