"""Explicit schemas for every layer. JSON schema inference is avoided as it needs a full scan."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXTS = ArrayType(StringType())
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE, TIMESTAMP = DateType(), TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def schema_from_sql_types(sql_types: Mapping[str, str]) -> StructType:
    """Build a schema from a mapping of column names to SQL types."""
    return build_schema(
        **{name: DataType.fromDDL(ddl) for name, ddl in sql_types.items()}
    )


EMPTY_SCHEMA = build_schema()
PAGED_RESPONSES = build_schema(
    response_id=LONG,
    run_date=DATE,
    crawl_id=LONG,
    country=TEXT,
    page=INT,
    status=INT,
    fetched_at=TIMESTAMP,
    body=TEXT,
)
BOARD_RESPONSES = build_schema(
    response_id=LONG,
    run_date=DATE,
    crawl_id=LONG,
    format=TEXT,
    status=INT,
    fetched_at=TIMESTAMP,
    body=TEXT,
)

# A posting as received from a feed. Values stay strings so that ingestion never rejects one.
RAW_RECORD = build_schema(
    id=TEXT,
    title=TEXT,
    position=TEXT,
    company=TEXT,
    location=TEXT,
    country=TEXT,
    salary_min=TEXT,
    salary_max=TEXT,
    description=TEXT,
    tags=TEXTS,
    url=TEXT,
    posted_date=TEXT,
    _ingested_at=TEXT,
    _country=TEXT,
    _source=TEXT,
)
# A raw record plus its position in the source response.
LANDED_RECORD = build_schema(RAW_RECORD, crawl_id=LONG, page=INT, item=INT, route=TEXT)
# Raw records stored as a table, with `seq` as the sequence number.
RAW_POSTINGS = build_schema(build_schema(seq=LONG, run_date=DATE), RAW_RECORD)
# A raw folder archived as a table, one row per file.
RAW_FILES = build_schema(file_path=TEXT, body=TEXT)
# Holds the raw text of input that could not be parsed into records.
CORRUPT_COLUMN = "_corrupt_record"

NORMALIZED = build_schema(
    id=TEXT,
    title=TEXT,
    company=TEXT,
    location=TEXT,
    country=TEXT,
    salary_min=DOUBLE,
    salary_max=DOUBLE,
    description=TEXT,
    tags=TEXTS,
    url=TEXT,
    posted_date=DATE,
    ingested_at=TIMESTAMP,
    source=TEXT,
)
TRUSTED = build_schema(
    NORMALIZED,
    seniority=TEXT,
    is_remote=BOOLEAN,
    salary_min_usd=DOUBLE,
    salary_max_usd=DOUBLE,
)
# Feeds assign ids per country, so `id` alone does not uniquely identify a posting.
POSTING_KEY = ("id", "country")

FACTS = build_schema(
    id=LONG,
    title=TEXT,
    seniority=TEXT,
    is_remote=BOOLEAN,
    salary_min=DOUBLE,
    salary_max=DOUBLE,
    company_id=LONG,
    location_id=LONG,
    date_id=LONG,
)
WAREHOUSE_TABLES = {
    "fact_job_postings": FACTS,
    "dim_company": build_schema(id=LONG, name=TEXT),
    "dim_location": build_schema(id=LONG, city=TEXT, country=TEXT),
    "dim_date": build_schema(id=LONG, date=DATE),
}

LISTING_REQUESTS = build_schema(
    request_id=LONG,
    country=TEXT,
    seniority=TEXT,
    salary_min=DOUBLE,
    is_remote=BOOLEAN,
    page_limit=INT,
    page_offset=INT,
)

TABLES = {
    "paged_responses": PAGED_RESPONSES,
    "board_responses": BOARD_RESPONSES,
    "raw_postings": RAW_POSTINGS,
    "raw_files": RAW_FILES,
    "listing_requests": LISTING_REQUESTS,
    **WAREHOUSE_TABLES,
}
