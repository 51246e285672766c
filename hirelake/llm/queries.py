"""Queries that apply each corpus operator to a full table, as functions of `(spark, data_dir)`.

Large values such as texts and token ids are returned as digests. Queries that can be expressed in
SQL have a DuckDB reference implementation in `sql/`, and the tests compare the two.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from hirelake.llm.decontamination import is_contaminated, with_benchmark_overlap
from hirelake.llm.language import UNDETERMINED, learn_dictionaries, with_language
from hirelake.llm.near_duplicates import near_duplicate_components
from hirelake.llm.packing import pack_pieces
from hirelake.llm.quality import score_documents
from hirelake.llm.repeats import remove_repeats
from hirelake.llm.secret_scan import BASE_RULES, find_secrets
from hirelake.llm.sharding import assign_shards, record_size
from hirelake.llm.spans import covered_length
from hirelake.llm.tokens import tokenize_pieces
from hirelake.llm.top_k import quantize, top_k_neighbours
from hirelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    looks_like_junk,
)
from hirelake.sources.tables import table_path

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SHARDS = 16
PASSAGE_WORDS = 51


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_sql_statement(name: str) -> str:
    """Read the SQL statement from `sql/<name>.sql`."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule secret counts and digest, plus the spans of all secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(documents).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    overlap = col("overlap")
    return with_benchmark_overlap(documents, benchmark).select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        covered_length(overlap["spans"]).alias("n_hit"),
        size(overlap["item_ids"]).cast("long").alias("n_items"),
        sha2(array_join(overlap["item_ids"], ","), 256).alias("items_sha256"),
        is_contaminated(overlap).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, margin and low-confidence flag.

    A third of the documents are held out from training so that accuracy can be measured.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_corpus_table(spark, data_dir, "documents")
    dictionaries = learn_dictionaries(documents.filter(~held_out))
    return with_language(documents.select("doc_id", "text"), dictionaries).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.nearest").alias("lang_pred"),
        col("language.margin").alias("score"),
        (col("language.code") == UNDETERMINED).alias("rejected"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    components = near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    is_canonical = coalesce(col("doc_id") == col("component_id"), lit(False))
    return components.withColumn("kept", is_canonical)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rules, falling back to URL templates labelled from page text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, looks_like_junk(col("html")), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token id checksum, sequence id and offset of each document piece."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_pieces(documents)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and whether to keep it.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    return score_documents(documents, labels, host=col("source"), path=col("lang"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours by inner product for every hundredth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_neighbours(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, in id order, a position in one of 16 shards of nearly equal size."""
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size("text").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    sharded = assign_shards(manifest, SHARDS, order=["doc_id", "size", "text_crc32"])
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeated 400-byte substrings, and hash the remaining text.

    `n_repeated_words` counts words in repeated passages of over 50 words, regardless of byte size.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeats(documents, min_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        covered_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        covered_length(col("passages")).alias("n_repeated_words"),
    )
