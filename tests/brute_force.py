"""Row-by-row reference implementations of the queries that parse HTML or CSV and cannot be expressed in SQL.

Each public method of :class:`BruteForce` is named after a query and returns its expected rows.
"""

import csv
import hashlib
import io
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from itertools import groupby

from hirelake.schemas import LISTING_KEY, LISTING_COLUMNS, SIGHTING_ORDER
from tests import dom
from tests.support import read_rows


def select_columns(row, *names):
    return {name: row.get(name) for name in names}


def cleaned(row):
    return row | {name: row[name] or None for name in LISTING_COLUMNS}


def key_of(row):
    return tuple(row[name] or None for name in LISTING_KEY)


def order_of(row):
    return tuple(row[name] for name in SIGHTING_ORDER)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return groups


def first_rows_per_key(rows):
    return [cleaned(group[0]) for group in group_by(rows, key_of).values()]


def distinct(rows):
    return list({repr(row): row for row in rows}.values())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def normalize_whitespace(text):
    return " ".join(text.split())


def normalize_date(text):
    """Return the date as a timestamp string, or None if it is missing. Raise ValueError if it is invalid."""
    if text and not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d)?", text, re.ASCII
    ):
        raise ValueError(text)
    return str(datetime.fromisoformat(text)) if text else None


def parse_applicant_count(html):
    label = dom.label(dom.find(dom.parse(html), "span applicant-count")) or ""
    match = re.fullmatch(
        r"(Over |Under |)(\d+|\d{1,3}(,\d{3})+) applicants", label, re.ASCII
    )
    if not match or int(match[2].replace(",", "")) >= 2**63:
        return None, None
    return int(match[2].replace(",", "")), match[1].strip().lower() or "exact"


def parse_csv_records(content):
    """Parse CSV content into records, using None for a record with an unterminated quote."""
    records = [
        record
        for record in csv.reader(io.StringIO(content + "\nEND", newline=""))
        if record
    ]
    return records[:-1] if records[-1] == ["END"] else [*records[:-1], None]


def accepted_postings(postings, steps=dom.DESCRIPTION_STEPS):
    for posting in postings:
        content = dom.description(posting["posting_html"], steps)
        try:
            date = normalize_date(posting["listing_date"])
        except ValueError:
            continue
        if content:
            lists = [dom.text(node) for node in content.find_all("ul")]
            parsed_fields = {
                "listing_date": date,
                "raw_text": dom.text(content),
                "lists": lists,
                "list_count": len(lists),
            }
            yield cleaned(posting) | select_columns(posting, "link") | parsed_fields


def latest_by_url(captures):
    return {
        row["url"]: row
        for row in sorted(captures, key=lambda row: (row["captured_at"], row["html"]))
    }


class BruteForce:
    def __init__(self, data_dir):
        self._table = lambda name: read_rows(data_dir, name)
        self._history = sorted(self._table("listing_runs"), key=order_of)
        self._store = self._table("raw_postings")
        self._captures = [row for row in self._table("detail_pages") if row["html"]]

    def _cards(self):
        return sorted(
            (row for row in self.extract_listing_cards() if not row["error"]),
            key=order_of,
        )

    def _records(self):
        records = (row for row in self.scan_listing_files() if not row["error"])
        return sorted(
            records, key=lambda row: (row["run_id"], row["file_path"], row["record_no"])
        )

    def _collected(self, listings, store):
        pages = latest_by_url(self._captures)
        stored_keys = set(map(key_of, store))
        new_listings = [
            row
            for row in listings
            if key_of(row) not in stored_keys and row["link"] in pages
        ]
        next_id = max((row["posting_id"] for row in store), default=0) + 1
        return [
            row
            | {
                "posting_id": n,
                "posting_html": pages[row["link"]]["html"],
                "is_new": True,
            }
            for n, row in enumerate(new_listings, next_id)
        ]

    def extract_listing_cards(self):
        for page in distinct(self._table("result_pages")):
            base_row = select_columns(
                page, "run_id", "page_no", "pos", *LISTING_COLUMNS, "error"
            )
            results = dom.find(dom.parse(page["html"]), "ul jobs-search__results-list")
            if not results:
                yield base_row | {"error": "no_list"}
                continue
            for pos, card in enumerate(results.find_all("li")):
                info = dom.find(card, "div base-search-card__info")
                values = [dom.attribute(dom.find(card, "a"), "href")]
                values += [
                    dom.label(dom.find(info, tag)) for tag in ("h3", "h4", "span")
                ]
                values += [dom.attribute(dom.find(info, "time"), "datetime")]
                yield base_row | {"pos": pos} | (
                    {"error": "bad_card"}
                    if None in values
                    else dict(zip(LISTING_COLUMNS, values))
                )

    def extract_custom_cards(self):
        for page in self._table("pages"):
            base_row = select_columns(page, "page_id", "pos", "link", "label", "error")
            menu = dom.find(dom.parse(page["html"]), "nav", "ul")
            if not menu:
                yield base_row | {"error": "no_list"}
                continue
            for pos, item in enumerate(menu.find_all("li")):
                values = {
                    "link": dom.attribute(dom.find(item, "a"), "href"),
                    "label": dom.label(dom.find(item, "a")),
                }
                yield base_row | {"pos": pos} | (
                    {"error": "bad_card"} if values["link"] is None else values
                )

    def extract_custom_content(self):
        for page in self._table("pages"):
            root = dom.parse(page["html"])
            nav = dom.find(root, "nav")
            lists = nav and [dom.text(node) for node in nav.find_all("ul")]
            yield select_columns(page, "page_id", "url") | {
                "raw_text": dom.text(dom.find(root, "article")),
                "nav_lists": lists,
            }

    def extract_description_text(self):
        for row in self._store:
            text = dom.text(dom.description(row["posting_html"]))
            error = "no_description" if text is None else None
            yield select_columns(row, "posting_id", "link") | {
                "raw_text": text,
                "error": error,
            }

    def extract_bullet_lists(self):
        for row in self._store:
            content = dom.description(row["posting_html"])
            lists = content and [
                dom.text(node).split("\n") for node in content.find_all("ul")
            ]
            yield select_columns(row, "posting_id", "link") | {"parsed_lists": lists}

    def extract_posting_facts(self):
        for row in self._store:
            facts = dom.find(dom.parse(row["posting_html"]), "ul job-facts")
            items = reversed(facts.find_all("li")) if facts else []
            values = {
                dom.label(dom.find(item, "h3")): dom.label(dom.find(item, "span"))
                or None
                for item in items
            }
            count, bound = parse_applicant_count(row["posting_html"])
            fact_fields = {
                "seniority": values.get("Seniority"),
                "employment": values.get("Employment"),
            }
            yield {
                "posting_id": row["posting_id"],
                "applicants": count,
                "applicants_bound": bound,
            } | fact_fields

    def bullets_with_headings(self):
        for row in self._store:
            content = dom.description(row["posting_html"])
            nodes = content.descendants() if content else []
            for list_pos, ul in enumerate(node for node in nodes if node.tag == "ul"):
                heading_candidates = [
                    n
                    for n in nodes[: nodes.index(ul)]
                    if n.text.strip() and not n.lists_around(content)
                ]
                for item_pos, item in enumerate(
                    node for node in ul.children if node.tag == "li"
                ):
                    item_texts = [
                        n.value()
                        for n in item.descendants()
                        if n.tag is None and not n.lists_around(item)
                    ]
                    yield {
                        "posting_id": row["posting_id"],
                        "list_pos": list_pos,
                        "item_pos": item_pos,
                        "depth": len(ul.lists_around(content)),
                        "heading": (
                            normalize_whitespace(heading_candidates[-1].text)
                            if heading_candidates
                            else None
                        ),
                        "bullet": normalize_whitespace("".join(item_texts)),
                    }

    def scan_listing_files(self):
        for file in self._table("listing_files"):
            digits = re.search("[0-9]+", file["file_path"].rpartition("/")[2])
            run_id = int(digits[0]) if digits and int(digits[0]) < 2**63 else None
            header, *records = parse_csv_records(file["content"]) or [None]
            for record_no, record in enumerate(records):
                row = select_columns(
                    file, "file_path", "pos", *LISTING_COLUMNS, "error"
                ) | {"record_no": record_no, "run_id": run_id}
                if run_id is None:
                    yield row | {"error": "no_run_number"}
                elif not (
                    record
                    and len(record) == len(header)
                    and record[0].isdigit()
                    and int(record[0]) < 2**31
                ):
                    yield row | {"error": "bad_record"}
                else:
                    yield row | cleaned(
                        select_columns(dict(zip(header, record)), *LISTING_COLUMNS)
                    ) | {"pos": int(record[0])}

    def ingest_listings(self):
        rows = [row | {"is_new": False} for row in self._history] + [
            row | {"is_new": True} for row in self._cards()
        ]
        return [
            select_columns(row, *LISTING_COLUMNS, *SIGHTING_ORDER, "is_new")
            for row in first_rows_per_key(rows)
        ]

    def merge_listings(self):
        return [
            select_columns(row, *LISTING_COLUMNS, "run_id", "pos", "file_path")
            for row in first_rows_per_key(self._history + self._records())
        ]

    def union_listings(self):
        for source, rows in {
            "table": self._history,
            "file": self._records(),
            "page": self._cards(),
        }.items():
            for row in rows:
                yield select_columns(
                    cleaned(row), *LISTING_COLUMNS, *SIGHTING_ORDER, "file_path"
                ) | {"source": source}

    def input_quality(self):
        def get_date_error(row):
            try:
                normalize_date(row["listing_date"])
            except ValueError:
                return "bad_date"

        errors = {
            "sightings": [
                get_date_error(row) if row["link"] else "no_link"
                for row in self._history
            ],
            "run_file_records": [row["error"] for row in self.scan_listing_files()],
            "cards": [row["error"] for row in self.extract_listing_cards()],
            "postings": [
                (
                    get_date_error(row)
                    if dom.description(row["posting_html"])
                    else "no_description"
                )
                for row in self._store
            ],
        }
        for name, values in errors.items():
            for error, count in Counter(values).items():
                yield {
                    "input": name,
                    "outcome": error or "accepted",
                    "row_count": count,
                    "share": count / len(values),
                }

    def rebuild_history(self):
        for rows in group_by(
            sorted(self.union_listings(), key=lambda row: row["run_id"]), key_of
        ).values():
            yield select_columns(
                cleaned(rows[0]), *LISTING_COLUMNS, "run_id", "source"
            ) | {"run_count": len(group_by(rows, "run_id"))}

    def append_listing_runs(self):
        matches = [
            re.search("[0-9]+", row["file_path"].rpartition("/")[2])
            for row in self._table("listing_files")
        ]
        max_file_number = max(
            (int(digits[0]) for digits in matches if digits and int(digits[0]) < 2**63),
            default=0,
        )
        cards = group_by(self._cards(), "run_id")
        for n, run_id in enumerate(
            sorted(group_by(self._table("result_pages"), "run_id")), max_file_number + 1
        ):
            name = f"postings_list{n}.csv"
            yield {
                "run_id": run_id,
                "file_number": n,
                "file_name": name,
                "card_count": len(cards[run_id]),
            }

    def pending_from_pages(self):
        stored_keys = set(map(key_of, self._store))
        return [
            select_columns(row, *LISTING_COLUMNS, *SIGHTING_ORDER)
            for row in first_rows_per_key(self._cards())
            if key_of(row) not in stored_keys
        ]

    def parse_postings(self):
        return [
            select_columns(row, "posting_id", *LISTING_COLUMNS, "raw_text")
            for row in accepted_postings(self._store)
        ]

    def stream_parse_postings(self):
        return [
            select_columns(
                row, "posting_id", *LISTING_COLUMNS, "raw_text", "list_count"
            )
            for row in accepted_postings(self._store)
        ]

    def parse_bullet_lists(self):
        for row in accepted_postings(self._store):
            for list_pos, text in list(enumerate(row["lists"])) or [(None, None)]:
                yield select_columns(row, "posting_id", "link") | {
                    "list_pos": list_pos,
                    "parsed_lists": text,
                }

    def run_all_stages(self):
        store = [cleaned(row) | {"is_new": False} for row in self._store]
        store += self._collected(self.ingest_listings(), store)
        return [
            select_columns(
                row, "posting_id", *LISTING_COLUMNS, "raw_text", "list_count", "is_new"
            )
            for row in accepted_postings(store)
        ]

    def audit_published_tables(self):
        listings = self.ingest_listings()
        store = [*map(cleaned, self._store), *self._collected(listings, self._store)]
        tables = {"postings_list.csv": listings, "postings.parquet": store}
        key_sets = {
            "listing_key": LISTING_KEY,
            "listing_key_and_link": LISTING_COLUMNS,
            "link": ["link"],
        }
        for dataset, rows in (
            tables | {"parsed_postings.parquet": self.run_all_stages()}
        ).items():
            for key_set, columns in key_sets.items():
                key_counts = Counter(
                    tuple(row[name] for name in columns) for row in rows
                ).values()
                duplicate_counts = [count for count in key_counts if count > 1]
                yield {
                    "dataset": dataset,
                    "key_set": key_set,
                    "row_count": len(rows),
                    "distinct_values": len(key_counts),
                    "duplicated_values": len(duplicate_counts),
                    "duplicated_rows": sum(duplicate_counts),
                    "has_duplicates": bool(duplicate_counts),
                }

    def continue_after_restore(self):
        listings = self.ingest_listings()
        new_postings = {
            key_of(row): row for row in self._collected(listings, self._store)
        }
        for list_no, row in enumerate(listings, 1):
            posting = new_postings.get(key_of(row))
            id_fields = {
                "posting_id": posting and posting["posting_id"],
                "list_no": list_no,
            }
            yield select_columns(row, *LISTING_COLUMNS) | id_fields | {
                "html_sha256": posting and sha256(posting["posting_html"])
            }

    def recover_changed_layout(self):
        paths = {1: dom.DESCRIPTION_STEPS, 2: dom.ARTICLE_STEPS}
        for row in self._store:
            path_no = next(
                (
                    n
                    for n, steps in paths.items()
                    if dom.description(row["posting_html"], steps)
                ),
                None,
            )
            parsed = next(accepted_postings([row], paths[path_no or 1]), {})
            state = (
                "rejected" if not parsed else "kept" if path_no == 1 else "recovered"
            )
            parsed_fields = {
                name: parsed.get(name) for name in ("raw_text", "list_count")
            }
            yield select_columns(row, "posting_id", "link") | {
                "state": state,
                "path_no": path_no,
            } | parsed_fields

    def first_run_from_empty(self):
        listings = first_rows_per_key(self._cards())
        store = {key_of(row): row for row in self._collected(listings, [])}
        parsed = {row["posting_id"]: row for row in accepted_postings(store.values())}
        for row in listings:
            posting_id = store.get(key_of(row), {}).get("posting_id")
            state = (
                "parsed"
                if posting_id in parsed
                else "rejected" if posting_id else "pending"
            )
            parsed_fields = select_columns(
                parsed.get(posting_id, {}), "raw_text", "list_count"
            )
            yield select_columns(row, *LISTING_COLUMNS) | {
                "state": state,
                "posting_id": posting_id,
            } | parsed_fields

    def upsert_listing_state(self):
        history, batch = (
            group_by(map(cleaned, rows), key_of)
            for rows in (self._history, self._cards())
        )
        for key in {*history, *batch}:
            existing, incoming = history[key], batch[key]
            first = (existing + incoming)[0]
            last = max(existing + incoming, key=order_of)
            change = (
                "inserted"
                if not existing
                else (
                    "updated"
                    if order_of(last) > order_of(existing[-1])
                    else "unchanged"
                )
            )
            state_fields = {
                "first_run_id": first["run_id"],
                "last_link": last["link"],
                "last_run_id": last["run_id"],
            }
            yield select_columns(first, *LISTING_COLUMNS) | state_fields | {
                "change": change
            }

    def upsert_parsed_postings(self):
        lists = group_by(
            (
                row
                for row in self._table("archived_lists")
                if row["list_pos"] is not None
            ),
            "posting_id",
        )
        archive = (
            row | {"list_count": len(lists[row["posting_id"]])}
            for row in self._table("archived_postings")
        )
        existing = group_by(archive, "link")
        incoming = group_by(accepted_postings(self._store), "link")
        for link in {*existing, *incoming}:
            latest = max(
                incoming[link] or existing[link], key=lambda row: row["posting_id"]
            )
            change = (
                "kept"
                if not incoming[link]
                else "updated" if existing[link] else "inserted"
            )
            yield select_columns(latest, *LISTING_COLUMNS, "raw_text", "list_count") | {
                "change": change
            }

    def repair_failed_postings(self):
        pages = latest_by_url(
            row for row in self._captures if dom.description(row["html"])
        )
        for row in self._store:
            if not dom.description(row["posting_html"]):
                page = pages.get(row["link"], {})
                repair_fields = {
                    "repaired": bool(page),
                    "raw_text": dom.text(dom.description(page.get("html"))),
                }
                yield select_columns(row, "posting_id", "link") | select_columns(
                    page, "captured_at"
                ) | repair_fields

    def layout_drift(self):
        captures = distinct(self._table("detail_pages"))
        for row in captures:
            row["kind"] = (
                "blank"
                if not row["html"]
                else "readable" if dom.description(row["html"]) else "unmatched"
            )
        for day, rows in group_by(
            captures, lambda row: row["captured_at"].date()
        ).items():
            kinds = [row["kind"] for row in rows]
            baseline_kinds = [
                row["kind"]
                for row in captures
                if 1 <= (day - row["captured_at"].date()).days <= 7
            ]
            (unmatched, non_blank), (baseline_unmatched, baseline_non_blank) = (
                (values.count("unmatched"), len(values) - values.count("blank"))
                for values in (kinds, baseline_kinds)
            )
            yield {
                kind: kinds.count(kind) for kind in ("blank", "readable", "unmatched")
            } | {
                "capture_day": day,
                "unmatched_share": unmatched / non_blank if non_blank else None,
                "baseline_share": (
                    baseline_unmatched / baseline_non_blank
                    if baseline_non_blank
                    else None
                ),
                "alert": unmatched >= 3
                and unmatched * baseline_non_blank > 3 * baseline_unmatched * non_blank,
            }

    def description_revisions(self):
        for url, rows in group_by(self._captures, "url").items():
            texts = [
                (row["captured_at"], dom.text(dom.description(row["html"])))
                for row in rows
            ]
            text_by_time = dict(sorted(pair for pair in texts if pair[1] is not None))
            previous_lines = None
            for revision_no, (text, times) in enumerate(
                groupby(text_by_time, text_by_time.get), 1
            ):
                times = list(times)
                lines = set(text.split("\n")) - {""}
                yield {
                    "url": url,
                    "revision_no": revision_no,
                    "first_captured_at": times[0],
                    "last_captured_at": times[-1],
                    "capture_count": len(times),
                    "raw_text": text,
                    "lines_added": (
                        None if previous_lines is None else len(lines - previous_lines)
                    ),
                    "lines_removed": (
                        None if previous_lines is None else len(previous_lines - lines)
                    ),
                }
                previous_lines = lines

    def applicant_growth(self):
        for url, rows in group_by(self._captures, "url").items():
            counts = [
                (row["captured_at"], *parse_applicant_count(row["html"]))
                for row in rows
            ]
            readings = dict(
                sorted(
                    (time, count) for time, count, bound in counts if bound == "exact"
                )
            )
            if len(readings) > 1:
                start, end = min(readings), max(readings)
                yield {
                    "url": url,
                    "reading_count": len(readings),
                    "first_captured_at": start,
                    "last_captured_at": end,
                    "first_applicants": readings[start],
                    "last_applicants": readings[end],
                    "applicants_per_day": (readings[end] - readings[start])
                    / ((end - start).total_seconds() / 86400),
                }

    def duplicate_content_check(self):
        for key, rows in group_by(self._store, key_of).items():
            texts = [
                dom.text(node)
                for row in rows
                if (node := dom.description(row["posting_html"]))
            ]
            verdict = (
                "unknown"
                if len(texts) < 2
                else "same_text" if len(set(texts)) == 1 else "different_text"
            )
            if len(rows) > 1:
                yield dict(zip(LISTING_KEY, key)) | {
                    "posting_count": len(rows),
                    "link_count": len({row["link"] for row in rows} - {""}),
                    "readable_count": len(texts),
                    "text_count": len(set(texts)),
                    "applicant_values": len(
                        {parse_applicant_count(row["posting_html"]) for row in rows}
                        - {(None, None)}
                    ),
                    "verdict": verdict,
                }

    def key_spelling_variants(self):
        def normalize_key(row):
            values = [
                normalize_whitespace(
                    unicodedata.normalize("NFKC", row[name] or "").lower()
                )
                or None
                for name in LISTING_KEY[:3]
            ]
            return *values, row["listing_date"]

        for values, rows in group_by(
            first_rows_per_key(self._history), normalize_key
        ).items():
            normalized_fields = dict(
                zip(("folded_title", "folded_company", "folded_location"), values)
            )
            for row in rows if len(rows) > 1 else []:
                yield select_columns(row, *LISTING_KEY) | normalized_fields | {
                    "variant_count": len(rows),
                    "is_first": row is rows[0],
                }

    def collection_funnel(self):
        attempts_by_link = group_by(self._table("fetch_attempts"), "link")
        captures_by_url = group_by(self._captures, "url")
        stored_keys = set(map(key_of, self._store))
        parsed_keys = {
            key_of(row) for row in self._store if any(accepted_postings([row]))
        }
        for company, rows in group_by(
            first_rows_per_key(self._history), "company_name"
        ).items():
            counts = {
                "listed": len(rows),
                "tried": sum(row["link"] in attempts_by_link for row in rows),
                "captured": sum(row["link"] in captures_by_url for row in rows),
                "stored": sum(key_of(row) in stored_keys for row in rows),
                "parsed": sum(key_of(row) in parsed_keys for row in rows),
            }
            yield {
                "company_name": company,
                **counts,
                "parsed_share": counts["parsed"] / len(rows),
            }
