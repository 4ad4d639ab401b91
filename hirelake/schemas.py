"""Input table schemas, and the key and ordering columns for listings."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
TIME = TimestampNTZType()

# Links are excluded from the key because their tracking parameters change with every sighting.
LISTING_KEY = ("job_title", "company_name", "location", "listing_date")
LISTING_COLUMNS = ("link", *LISTING_KEY)
# Tables have no inherent row order, so these columns define the order of sightings.
SIGHTING_ORDER = ("run_id", "page_no", "pos")


def schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate schemas and append nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


LISTING_FIELDS = schema(**dict.fromkeys(LISTING_COLUMNS, TEXT))
SIGHTING_FIELDS = schema(run_id=LONG, page_no=INT, pos=INT)

CRAWL_RUNS = schema(run_id=LONG, search_name=TEXT, started_at=TIME)
SIGHTINGS = schema(LISTING_FIELDS, SIGHTING_FIELDS)
LISTING_FILES = schema(file_path=TEXT, content=TEXT)
LISTING_CSV = schema(schema(pos=INT), LISTING_FIELDS)
RESULT_PAGES = schema(run_id=LONG, page_no=INT, html=TEXT)
DETAIL_PAGES = schema(url=TEXT, captured_at=TIME, html=TEXT)
WEB_PAGES = schema(page_id=LONG, url=TEXT, html=TEXT)
RAW_POSTINGS = schema(schema(posting_id=LONG), LISTING_FIELDS, posting_html=TEXT)
PARSED_POSTINGS = schema(schema(posting_id=LONG), LISTING_FIELDS, raw_text=TEXT)
BULLET_LISTS = schema(posting_id=LONG, link=TEXT, list_pos=INT, parsed_lists=TEXT)
FETCH_ATTEMPTS = schema(
    attempt_id=LONG,
    run_id=LONG,
    link=TEXT,
    started_at=TIME,
    ok=FLAG,
    duration_ms=LONG,
    error=TEXT,
)
LIST_LABELS = schema(label_id=LONG, posting_id=LONG, list_pos=INT, kind=TEXT)
SKILL_TERMS = schema(term=TEXT, skill=TEXT, category=TEXT)

INPUT_TABLES = {
    "crawl_runs": CRAWL_RUNS,
    "listing_runs": SIGHTINGS,
    "listing_files": LISTING_FILES,
    "result_pages": RESULT_PAGES,
    "detail_pages": DETAIL_PAGES,
    "pages": WEB_PAGES,
    "raw_postings": RAW_POSTINGS,
    "archived_postings": PARSED_POSTINGS,
    "archived_lists": BULLET_LISTS,
    "fetch_attempts": FETCH_ATTEMPTS,
    "list_labels": LIST_LABELS,
    "skill_terms": SKILL_TERMS,
}
