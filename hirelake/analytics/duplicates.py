"""Duplicate detection beyond id matching: cross-feed matches, reposts and company name variants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    datediff,
    explode,
    floor,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from hirelake.config import BOARD_COUNTRY
from hirelake.functions.common import sum_or_zero
from hirelake.functions.text import compact_key, normalize_company_name, normalize_text
from hirelake.operators.components import (
    edges_from_pairs,
    edges_from_shared_keys,
    with_component,
)
from hirelake.operators.joins import skew_join
from hirelake.operators.star import Warehouse
from hirelake.sources.scratch import materialize


def cross_feed_matches(postings: DataFrame, max_days: int = 14) -> DataFrame:
    """Match board postings to paged feed postings on company and title, within `max_days` days.

    Paged postings are pre-aggregated to one row per company, title and day. This limits the join
    fan-out of a board posting to one row per day in range, regardless of the number of duplicates.
    """
    match_keys = ["company", "title"]
    normalized = materialize(
        postings.select("seq", "country", "posted_date", *match_keys)
        .withColumns({name: normalize_text(col(name)) for name in match_keys})
        .filter(col("company") != "")
        .dropna(subset="posted_date")
        .withColumn("period", floor(unix_date("posted_date") / (max_days + 1)))
    )
    is_board = col("country") == BOARD_COUNTRY
    paged_daily = (
        normalized.filter(~is_board)
        .groupBy(*match_keys, "period", col("posted_date").alias("paged_date"))
        .agg(
            count("*").alias("copies"),
            F.min("seq").alias("paged_seq"),
            min_by("country", "seq").alias("paged_country"),
        )
        .withColumn("period", explode(sequence(col("period") - 1, col("period") + 1)))
    )
    gap = datediff("paged_date", "posted_date")
    nearest = F.min(
        struct(F.abs(gap), "paged_seq", "paged_country", gap.alias("day_gap"))
    )
    return (
        normalized.filter(is_board)
        .join(paged_daily, [*match_keys, "period"])
        .filter(F.abs(gap) <= max_days)
        .groupBy(col("seq").alias("board_seq"))
        .agg(
            F.sum("copies").alias("matches"),
            *(
                nearest[name].alias(name)
                for name in ("paged_seq", "paged_country", "day_gap")
            ),
        )
    )


def repost_groups(postings: DataFrame) -> DataFrame:
    """Group reposts into connected components, linked by URL or by company and description."""
    url, company, description = (
        when(col(name) != "", compact_key(col(name)))
        for name in ("url", "company", "description")
    )
    # Prefix each key with its type. Hex encoding keeps the company/description split unambiguous.
    content_key = compact_key(concat(F.hex(company), lit(":"), F.hex(description)))
    keys = array(concat(lit(b"u"), url), concat(lit(b"w"), content_key))
    keyed = materialize(
        postings.select(
            "seq", "id", "country", "posted_date", array_compact(keys).alias("keys")
        )
    )
    edges = edges_from_shared_keys(
        keyed.select(col("seq").alias("node"), explode("keys").alias("key"))
    )
    grouped = with_component(keyed, "seq", edges, "group_seq")
    repost_stats = (
        grouped.groupBy("group_seq")
        .agg(count("*").alias("group_size"), F.min("posted_date").alias("first_posted"))
        .filter(col("group_size") > 1)
    )
    return skew_join(grouped, repost_stats, ["group_seq"], "left").select(
        *("seq", "id", "country", "group_seq"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("first_posted", "posted_date").alias("first_posted"),
    )


def company_aliases(warehouse: Warehouse, min_typo_length: int = 8) -> DataFrame:
    """Group company name variants and count the postings in each group.

    Names are linked if their normalized forms are equal, or if both forms have at least
    `min_typo_length` characters and are at edit distance 1, which is treated as a typo.
    """
    companies = warehouse.companies.select(col("id").alias("company_id"), "name")
    normalized = materialize(
        companies.select(
            col("company_id").alias("node"),
            normalize_company_name(col("name")).alias("key"),
        ).filter(col("key") != "")
    )
    long_names = normalized.filter(length("key") >= min_typo_length)
    distinct_names = long_names.groupBy(col("key").alias("form")).agg(
        F.min("node").alias("node")
    )
    edges = edges_from_shared_keys(normalized).union(_one_edit_links(distinct_names))
    grouped = with_component(companies, "company_id", edges, "group_id")
    group_stats = (
        grouped.join(
            warehouse.facts.groupBy("company_id").count(), "company_id", "left"
        )
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"), sum_or_zero("count").alias("group_postings")
        )
    )
    return skew_join(grouped, group_stats, ["group_id"])


def _one_edit_links(names: DataFrame) -> DataFrame:
    """Build edges between names at edit distance 1 by joining on single-deletion hashes.

    Two names differ by a substitution if deleting the same position gives the same string, and by
    an insertion if a deletion from one gives the other. This avoids pairwise comparison.
    """
    deletions = materialize(_single_deletion_hashes(names))
    full_hashes = deletions.filter(col("place") == 0).select(
        col("node").alias("shorter"), col("whole").alias("rest")
    )
    substitution_edges = edges_from_shared_keys(
        deletions.select("node", struct("place", "rest").alias("key"))
    )
    insertion_pairs = (
        deletions.select("node", "rest").distinct().join(full_hashes, "rest")
    )
    return substitution_edges.union(
        edges_from_pairs(insertion_pairs, "node", "shorter")
    )


def _single_deletion_hashes(names: DataFrame) -> DataFrame:
    """Hash each name to 128 bits, in full (`whole`) and with each index `place` deleted (`rest`).

    A string's hash is the XOR of its (position, character) hashes, so prefix and suffix XORs give
    the hash of each deletion in constant time.
    """
    characters = regexp_extract_all("form", lit("(?s)."), 0)
    exploded = names.select("node", posexplode(characters).alias("place", "character"))
    name_window = Window.partitionBy("node").orderBy("place")
    prefix_frame = name_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_hashes(seed: int) -> tuple[Column, Column]:
        char_hash, shifted_hash = (
            xxhash64(lit(seed), col("place") - offset, "character") for offset in (0, 1)
        )
        prefix = bit_xor(char_hash).over(prefix_frame).bitwiseXOR(char_hash)
        suffix = (
            bit_xor(shifted_hash)
            .over(full_frame)
            .bitwiseXOR(bit_xor(shifted_hash).over(prefix_frame))
        )
        return bit_xor(char_hash).over(full_frame), prefix.bitwiseXOR(suffix)

    full_hash, deletion_hash = (
        array(*halves) for halves in zip(compute_hashes(0), compute_hashes(1))
    )
    return exploded.select(
        "node", "place", full_hash.alias("whole"), deletion_hash.alias("rest")
    )
