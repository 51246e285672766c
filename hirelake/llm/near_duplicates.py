"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) on min-max signatures.

The algorithm avoids all-pairs comparison within a bucket without capping bucket size:

1. Deduplicate documents with identical shingle sets.
2. Compare every member of a bucket with the bucket's pivot, its most central member. In a group of
   near duplicates the pivot is the original, so the group is connected in linear time.
3. Where a bucket's non-pivot members still belong to different clusters, apply an exact prefix
   filter (Xiao, Wang, Lin and Yu, 2008) to find the few remaining candidate pairs.

All candidate pairs are verified against the full shingle sets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    dense_rank,
    desc,
    explode,
    least,
    min_by,
    struct,
    xxhash64,
)

from hirelake.llm.grouping import checkpoint_rows, with_group_totals
from hirelake.llm.minmax_hash import shingle_set, signature
from hirelake.operators.components import edges_from_pairs, with_component
from hirelake.sources.scratch import release

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# The false negative rate (no shared bucket) is about 1 in 200,000 at a similarity of 0.75, and
# 1 in 20 million at 0.8.
BANDS = 32
BAND_ROWS = 4


def near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Documents are connected if their shingle sets have a Jaccard similarity of at least
    `min_percent`. For a threshold below the default, use more `bands` or fewer `band_rows`.

    Texts that are null or have no words never match. Rows with a null id never match either, and
    get a null component. Rows with the same id are all returned, in the same component. Other
    columns are ignored. Texts are never truncated, and empty input produces an empty result.
    """
    signature_col = signature("text", shingle_words, bands, band_rows).alias("signed")
    signatures = checkpoint_rows(
        documents.select("doc_id", signature_col).select("doc_id", "signed.*")
    )
    valid_signatures = signatures.filter(col("doc_id").isNotNull() & (col("size") > 0))
    exact_duplicates = with_group_totals(
        valid_signatures.select("doc_id", "digest"),
        ["digest"],
        {"first": F.min("doc_id"), "last": F.max("doc_id")},
        spread=["doc_id"],
        having=col("first") < col("last"),
    )
    members = _bucket_members(valid_signatures)
    shingle_sets = checkpoint_rows(
        documents.select("doc_id", "text")
        .join(checkpoint_rows(members.select("doc_id").distinct()), "doc_id", "semi")
        .select("doc_id", shingle_set("text", shingle_words).alias("shingles"))
    )

    pivot_edges = _verify_candidates(
        edges_from_pairs(members, "doc_id", "pivot"), shingle_sets, min_percent
    )
    edges = edges_from_pairs(exact_duplicates, "doc_id", "first").unionByName(
        pivot_edges
    )
    sizes = signatures.select("doc_id", col("size").alias("n_shingles"))
    clusters = checkpoint_rows(with_component(sizes, "doc_id", edges, "cluster"))

    doc_clusters = clusters.select("doc_id", "cluster")
    unresolved = _unresolved_documents(members.join(doc_clusters, "doc_id")).join(
        shingle_sets, "doc_id"
    )
    prefix_edges = _verify_candidates(
        _prefix_candidates(unresolved, min_percent), shingle_sets, min_percent
    )
    for endpoint in ("node", "parent"):
        prefix_edges = prefix_edges.join(
            doc_clusters.toDF(endpoint, f"{endpoint}_cluster"), endpoint
        )
    cluster_edges = edges_from_pairs(prefix_edges, "node_cluster", "parent_cluster")
    components = with_component(clusters, "cluster", cluster_edges, "component_id")
    release(signatures, members, shingle_sets, pivot_edges)
    return components.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return the document with the smallest id in each component, unchanged.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts first is kept.
    """
    components = near_duplicate_components(documents, min_percent=min_percent)
    canonical_ids = components.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "semi"
    )
    return (
        rows.withColumn("place", row_number).filter(col("place") == 1).select("row.*")
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return `doc_id`, `centrality`, `bucket` and `pivot` for distinct sets that share a bucket.

    Centrality is a shingle set's total number of bucket collisions with other sets.
    """
    deduplicated = signatures.groupBy("digest", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    doc_buckets = deduplicated.select("doc_id", explode("buckets").alias("bucket"))
    collision_agg = {"others": count("*") - 1}
    collisions = checkpoint_rows(
        with_group_totals(
            doc_buckets, ["bucket"], collision_agg, ["doc_id"], col("others") > 0
        )
    )
    centrality = F.sum("others").over(Window.partitionBy("doc_id")).alias("centrality")
    pivot_agg = {"pivot": _most_central("doc_id")}
    scored = collisions.select("doc_id", "bucket", centrality)
    members = checkpoint_rows(
        with_group_totals(scored, ["bucket"], pivot_agg, ["doc_id"])
    )
    release(collisions)
    return members


def _most_central(column: str) -> Column:
    return min_by(column, struct(-col("centrality"), "doc_id"))


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Check whether sets of these sizes sharing `overlap` shingles meet the Jaccard threshold."""
    return 100 * overlap >= min_percent * (size + other_size - overlap)


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the candidate edges whose full shingle sets meet the Jaccard threshold.

    Both sides of each join come directly from a shuffle, so Spark's skew join optimization can
    split the partition of a pivot with many edges.
    """
    pairs = checkpoint_rows(candidates.distinct())
    joined = pairs.join(shingle_sets.toDF("node", "one"), "node").join(
        shingle_sets.toDF("parent", "other"), "parent"
    )
    overlap, *sizes = (
        F.size(shingles).cast("long")
        for shingles in (array_intersect("one", "other"), "one", "other")
    )
    edges = checkpoint_rows(
        joined.filter(_meets_jaccard_threshold(overlap, *sizes, min_percent)).select(
            "node", "parent"
        )
    )
    release(pairs)
    return edges


def _unresolved_documents(members: DataFrame) -> DataFrame:
    """Return documents that share a bucket with another cluster, ignoring the bucket's pivot."""
    mixed_bucket_members = with_group_totals(
        members.filter(col("doc_id") != col("pivot")),
        ["bucket"],
        {"is_mixed": F.min("cluster") < F.max("cluster")},
        spread=["doc_id"],
        having=col("is_mixed"),
    )
    return checkpoint_rows(
        mixed_bucket_members.select("doc_id", "cluster", "centrality").distinct()
    )


def _prefix_candidates(documents: DataFrame, min_percent: int) -> DataFrame:
    """Generate cross-cluster candidate edges by prefix filtering, with no false negatives.

    With shingles ordered by ascending frequency, two sets can only overlap from their first shared
    shingle onward. A match therefore needs a shared shingle with a long enough suffix (`remain`) in
    both sets. Boilerplate sorts last, so it only pairs documents that contain little else.
    """
    tokens = documents.select(
        "doc_id",
        "cluster",
        "centrality",
        xxhash64("shingles").alias("version"),
        F.size("shingles").cast("long").alias("size"),
        "shingles",
    )
    tokens = tokens.withColumn("shingle", explode("shingles")).drop("shingles")
    is_mixed = F.min("cluster") < F.max("cluster")
    frequency_aggs = {"frequency": count("*"), "is_mixed": is_mixed}
    shared_shingles = with_group_totals(
        tokens, ["shingle"], frequency_aggs, ["doc_id"], col("is_mixed")
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("frequency"), "shingle"
    )
    prefixes = checkpoint_rows(
        shared_shingles.withColumn(
            "remain", dense_rank().over(frequency_window).cast("long")
        )
        .filter(100 * col("remain") >= min_percent * col("size"))
        .select("shingle", "doc_id", "cluster", "centrality", "size", "remain")
    )

    pruning_aggs = {
        "is_mixed": is_mixed,
        "least_size": F.min("size"),
        "most_remain": F.max("remain"),
        "main_cluster": _most_central("cluster"),
    }
    max_overlap = least("remain", "most_remain")
    candidates = checkpoint_rows(
        with_group_totals(
            prefixes, ["shingle"], pruning_aggs, ["doc_id"], col("is_mixed")
        ).filter(
            _meets_jaccard_threshold(
                max_overlap, col("size"), col("least_size"), min_percent
            )
        )
    )
    release(prefixes)

    # Every cross-cluster pair has a member outside the main cluster, so exclude that cluster from
    # one side to avoid joining it with itself.
    left = candidates.filter(col("cluster") != col("main_cluster")).alias("one")
    max_pair_overlap = least("one.remain", "other.remain")
    pairs = left.join(candidates.alias("other"), "shingle").filter(
        (col("one.cluster") != col("other.cluster"))
        & _meets_jaccard_threshold(
            max_pair_overlap, col("one.size"), col("other.size"), min_percent
        )
    )
    return edges_from_pairs(pairs, "one.doc_id", "other.doc_id")
