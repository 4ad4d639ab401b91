"""State tables shared by the pipeline stages."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hirelake import schemas
from hirelake.operators.bloom import BLOOM_FILTER_SCHEMA
from hirelake.operators.listings import blanks_to_null
from hirelake.operators.postings import DESCRIPTION_PATH
from hirelake.schemas import INT, LONG, TEXT, TIME, schema
from hirelake.sources.files import absolute_uri, join_uri
from hirelake.sources.inputs import conform_to_schema
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.state import SortedCopy, StateTable

# Sighting sources in order of precedence within a run, highest first.
SOURCES = ("table", "file", "page")
# merge_no is 0 for the seed history and increases with each merge, so existing listings take precedence.
_PROVENANCE = schema(
    merge_no=INT,
    run_id=LONG,
    source_no=INT,
    file_path=TEXT,
    record_no=INT,
    page_no=INT,
    pos=INT,
)
MERGED_LISTINGS = schema(schemas.LISTING_FIELDS, _PROVENANCE)
MERGED_ORDER = tuple(_PROVENANCE.names)

_STORED_POSTINGS = schema(schemas.RAW_POSTINGS, captured_at=TIME)
# Duplicate pages compress to almost nothing, so file size alone would not bound the parsing cost per file.
_POSTINGS_PER_FILE = 20_000
_VALIDATED_LISTINGS = schema(
    schemas.SIGHTING_FIELDS, schemas.LISTING_FIELDS, listed_at=TIME
)
_LISTING_STATE = schema(
    **dict.fromkeys(schemas.LISTING_KEY, TEXT),
    link=TEXT,
    first_run_id=LONG,
    last_link=TEXT,
    last_run_id=LONG,
    last_page_no=INT,
    last_pos=INT,
    change=TEXT,
)


def to_merged_schema(sightings: DataFrame, source: str, merge_no: int = 0) -> DataFrame:
    """Conform sightings from one of the :data:`SOURCES` to the merged listings schema."""
    tagged = sightings.withColumns(
        {"merge_no": F.lit(merge_no), "source_no": F.lit(SOURCES.index(source))}
    )
    return blanks_to_null(conform_to_schema(tagged, MERGED_LISTINGS))


def source_name() -> Column:
    """Return a column that maps a merged listing's ``source_no`` to its source name."""
    return F.lit(list(SOURCES))[F.col("source_no")]


class RunFolder(NamedTuple):
    """A folder of numbered CSV run files, and the table that tracks which pages have been written to it."""

    path: str
    saved_pages: StateTable


class Workspace:
    """The state of one deployment, stored under ``root``. Tables are created on first write.

    ``history`` (sightings) and ``store`` (raw postings) seed the workspace with existing data. They are
    read in place and never modified. Until the first merge, ``listings`` therefore returns the raw
    history, including duplicates; every job takes the first row per key. Every job that parses pages
    tries the ``description_paths`` in order.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        history: DataFrame | None = None,
        store: DataFrame | None = None,
        description_paths: Sequence[str] = (DESCRIPTION_PATH,),
    ) -> None:
        self.spark = spark
        self.root = root
        self.description_paths = tuple(description_paths)

        self.result_pages = self.table(
            "listings/result_pages", schema(schemas.RESULT_PAGES, file_name=TEXT)
        )
        self.detail_pages = self.table(
            "postings/detail_pages", schema(schemas.DETAIL_PAGES, file_name=TEXT)
        )
        self.runs = self._run_folder("listings/runs")
        self.appended_runs = self._run_folder("listings/appended_runs")
        self.run_numbers = self.table(
            "listings/appended_runs/numbers", schema(run_id=LONG, file_number=LONG)
        )
        seed = None if history is None else to_merged_schema(history, "table")
        self.listings = self.table("listings/merged", MERGED_LISTINGS, seed)
        self.valid_listings = self.table("listings/valid", _VALIDATED_LISTINGS)
        self.listing_state = self.table("listings/state", _LISTING_STATE)

        self.store = self.table(
            "postings/raw", _STORED_POSTINGS, store, rows_per_file=_POSTINGS_PER_FILE
        )
        self.compacted = self.table("postings/compacted", schemas.RAW_POSTINGS)
        self.key_filter = self.table("postings/key_filter", BLOOM_FILTER_SCHEMA)
        self.parsed = self.table(
            "parsed/parsed_postings.parquet", schemas.PARSED_POSTINGS
        )
        self.bullet_lists = self.table(
            "parsed/posting_bullet_lists.parquet", schemas.BULLET_LISTS
        )
        self.postings_by_link = self.table(
            "by_link/postings", schema(schemas.PARSED_POSTINGS, change=TEXT)
        )
        self.lists_by_link = self.table("by_link/bullet_lists", schemas.BULLET_LISTS)

        self.listed_keys = self._sorted_copy(
            "listed_keys", self.listings, schemas.LISTING_KEY, "listing_date"
        )
        self.listings_by_link = self._sorted_copy(
            "listings_by_link", self.listings, MERGED_LISTINGS.names, "link"
        )
        self.stored_keys = self._sorted_copy(
            "stored_keys", self.store, schemas.LISTING_KEY, "listing_date"
        )

        self.rejected_cards = self._quarantine("cards", schemas.SIGHTING_FIELDS)
        self.rejected_records = self._quarantine(
            "records", schema(file_path=TEXT, record_no=INT)
        )
        self.rejected_listings = self._quarantine("listings", _VALIDATED_LISTINGS)
        self.rejected_postings = self._quarantine(
            "postings", schema(posting_id=LONG, link=TEXT)
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        history: str | None = None,
        store: str | None = None,
        more_paths: Sequence[str] = (),
    ) -> "Workspace":
        """Open the workspace at ``root``, with ``history`` and ``store`` given as Parquet locations.

        The locations are persisted, because a later run without the seed store would reuse its ids.
        ``more_paths`` is also persisted, as fallback description paths to try after the existing ones.
        """
        config_table = StateTable(
            spark,
            join_uri(root, "origins"),
            schema(history=TEXT, store=TEXT, paths=ArrayType(TEXT)),
        )
        config_row = config_table.read().first()
        saved_config = (
            {name: value for name, value in config_row.asDict().items() if value}
            if config_row
            else {}
        )
        config = saved_config | {
            name: absolute_uri(spark, path)
            for name, path in (("history", history), ("store", store))
            if path
        }
        if more_paths:
            config["paths"] = list(
                dict.fromkeys([*saved_config.get("paths", []), *more_paths])
            )
        seed_schemas = {"history": schemas.SIGHTINGS, "store": schemas.RAW_POSTINGS}
        seeds = {
            name: spark.read.schema(seed_schemas[name]).parquet(config[name])
            for name in seed_schemas
            if name in config
        }
        if config != saved_config:
            config_table.replace(
                spark.range(1).withColumns(
                    {name: F.lit(value) for name, value in config.items()}
                )
            )
        return cls(
            spark,
            root,
            **seeds,
            description_paths=[DESCRIPTION_PATH, *config.get("paths", [])],
        )

    @classmethod
    def temporary(
        cls,
        spark: SparkSession,
        *,
        history: DataFrame | None = None,
        store: DataFrame | None = None,
    ) -> "Workspace":
        """Create a workspace in shared scratch space that lasts for the lifetime of the application."""
        return cls(
            spark, scratch_folder(spark, "workspace"), history=history, store=store
        )

    def collected_postings(self) -> DataFrame:
        """Return the stage 2 output: stored postings with empty listing values set to null, as in the listings table."""
        return blanks_to_null(self.store.read())

    def table(
        self,
        name: str,
        table_schema: StructType,
        seed: DataFrame | None = None,
        **options,
    ) -> StateTable:
        """Return the table in the subfolder ``name``; ``options`` are passed to :class:`StateTable`."""
        return StateTable(
            self.spark, join_uri(self.root, name), table_schema, seed, **options
        )

    def _sorted_copy(
        self, name: str, source: StateTable, columns: Sequence[str], sorted_by: str
    ) -> SortedCopy:
        projected_schema = StructType([source.schema[column] for column in columns])
        return SortedCopy(
            source, self.table(f"lookup/{name}", projected_schema, sorted_by=sorted_by)
        )

    def _run_folder(self, name: str) -> RunFolder:
        saved_pages = self.table(
            f"{name}/saved_pages", schema(run_id=LONG, page_no=INT)
        )
        return RunFolder(join_uri(self.root, name, "files"), saved_pages)

    def _quarantine(self, name: str, row_schema: StructType) -> StateTable:
        return self.table(f"quarantine/{name}", schema(row_schema, error=TEXT))
