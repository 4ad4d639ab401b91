"""Small synthetic input tables with edge cases: nulls, duplicates, ties and malformed text."""

import csv
import io
import random
from datetime import datetime, timedelta

from hirelake.schemas import LISTING_KEY, LISTING_COLUMNS
from tests import site

TITLES = [
    *[
        "Analyst",
        "ANALYST",
        "Analist",
        "Analysts ",
        "Ａnalyst",
        "Data  Analyst",
        "Data Analyst",
        "a",
        "bc",
        " ",
    ],
    *[
        'Lead "BI"\nAnalyst',
        "IT\\OT \\",
        "Chef 🚀",
        "Chef ￮",
        "Café",
        "Café",
        "two\r\nlines",
        '"',
        "",
        None,
    ],
]
COMPANIES = [
    "Acme",
    "Acme",
    "acme",
    "NA",
    "null",
    "Kiln, Inc.",
    "R&D <Works>",
    "Ünal",
    "",
    None,
]
LOCATIONS = [
    "Oulu, North, Finland",
    "Old Town, Oulu, North, Finland",
    " Oulu ,, Finland",
    "Remote",
    ",",
    "",
    None,
]
DATES = [
    *[
        "2023-12-31",
        "2024-01-01",
        "2024-01-31",
        "2024-02-29",
        "2024-03-01",
        "2024-04-01",
        "2024-03-31T03:30:00",
    ],
    *[
        "2024-01-31 23:59:59",
        "2024-01-31T24:00:00",
        "2024-01-31\n",
        "2023-02-29",
        "2024-1-5",
        "0000-01-01",
    ],
    *["1582-10-10", "yesterday", "NaT", "", None],
]
DESCRIPTIONS = [
    "",
    "<p>Hi</p>",
    "<p>Hi</p><p>there</p><p>Hi</p>",
    "<ul></ul>",
    "<p>Tasks:&nbsp;</p>\n<ul>\n  <li>use <b>SQL</b>  daily</li><li></li></ul>",
    "<ul><li>a<ul><li>b</li></ul> c</li></ul> <ol><li>d<ul><li>e</li></ul></li></ol>",
    "<h2>Offer</h2><ol><li>first</li></ol> <ul><div><li>wrapped</li></div><li>x<ol><li>y</li></ol>z</li></ul>",
    "x &amp;amp; y<br>z<!-- c --><script>q = '</div>'</script><pre> \n </pre> \t ",
    "<p><b>unclosed<p>more</span>",
]
NOTES = [
    None,
    "37 applicants",
    "5 applicants",
    "1,204 applicants",
    "Over 200 applicants",
    "Under 10 applicants",
]
NOTES += [
    "12,34 applicants",
    "9" * 20 + " applicants",
    "over 3 applicants",
    "7  applicants",
]
FACTS = [
    (),
    [("Seniority", "Mid")],
    [("Employment", " "), ("Seniority", "Senior"), ("Seniority", "Junior")],
]
LINES = [
    *[
        "Good SQL",
        "good  sql ",
        "MySQL2",
        "Qel++ and .Vexa",
        "Qel++x a.vexa",
        "K, CI/CD",
        "𝐀K ++",
        "äK",
        "",
        " ",
    ],
    *[
        "data  modeling",
        "Data Modeling (or data modelling)",
        "auditing",
        "a\\E(b",
        "Pay: 3000 - 4,500 EUR per month",
    ],
    *[
        "60 000–48 000 € per year",
        "12345678901-5 € per month",
        "2024 100-200 EUR per month",
        "9-12 € per hour",
    ],
]
TERMS = [
    *[
        ("SQL", "SQL"),
        ("sql", "SQL"),
        ("SQL", "SQL"),
        ("Qel", "Qel"),
        ("Qel++", "Qel++"),
        (".Vexa", ".Vexa"),
    ],
    *[
        ("K", "K"),
        ("CI/CD", "CI/CD"),
        ("++", "plus"),
        ("data modeling", "models"),
        ("data modelling", "models"),
    ],
    *[
        ("auditing", "auditing"),
        ("auditing", "compliance"),
        ("a\\E(b", "odd"),
        ("", "x"),
        (None, "x"),
        ("good", None),
    ],
]
WEB_PAGES = [
    None,
    "",
    "<nav></nav><nav><ul><li><a href=/second>no</a></li></ul></nav><article></article>",
    "<nav><ul></ul></nav><div><article><h1>cut &amp</h1><p><b>a<br><p>b</article>after",
    "<NAV><UL><li><a HREF='/a?b=1&amp;c'> A <i>b</i>\x1f</a><ul><li><a href=''></a></ul><li>plain<li><a>x",
    "<!DOCTYPE html><script>'<article>'</script><article>1 < 2<style>p{}</style><textarea>  </textarea>",
]
# Daylight saving time starts on this night in the session time zone.
START = datetime(2024, 3, 31, 2, 0)


def build_tables(seed):
    """Build all input tables as lists of dicts, skewed so one listing, link and run each have about a third of the rows."""
    rng = random.Random(seed)
    keys = [
        dict(zip(LISTING_KEY, map(rng.choice, (TITLES, COMPANIES, LOCATIONS, DATES))))
        for _ in range(60)
    ]
    keys += [
        dict(zip(LISTING_KEY, (title, "Acme", None, "2024-01-01"))) for title in TITLES
    ]
    keys += [
        dict(zip(LISTING_KEY, ("Baker", "Kiln, Inc.", "", date))) for date in DATES
    ]
    keys += [
        dict.fromkeys(LISTING_KEY),
        dict.fromkeys(LISTING_KEY, ""),
        *(dict.fromkeys(LISTING_KEY) | {name: "x"} for name in LISTING_KEY[:2]),
    ]
    links = [
        f"https://jobs.test/{n}{suffix}"
        for n in range(120)
        for suffix in ("", "?a=1&copy=2", "#top?x")
    ]
    links += ["", None, "?only=tracking"] * 6
    primary_links = [rng.choice(links) for _ in keys]

    def skewed_choice(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def random_listing():
        index = skewed_choice(range(len(keys)))
        return {
            "link": (
                primary_links[index] if rng.random() < 0.8 else skewed_choice(links)
            ),
            **keys[index],
        }

    def random_link():
        return skewed_choice(primary_links) or ""

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 5
        return rng.sample(rows, len(rows))

    def build_detail_page():
        page = site.detail_page(
            rng.choice(DESCRIPTIONS), rng.choice(NOTES), rng.choice(FACTS)
        )
        return rng.choices(
            [page, site.SIGN_IN_PAGE, page[: page.index("</div><button>")], ""],
            [12, 3, 1, 1],
        )[0]

    def build_results_page():
        invalid_cards = [
            "<li>Advert<ul><li>nested</li></ul></li>",
            site.card("x", "y").replace(" datetime", " title"),
        ]
        cards = [
            (
                site.card(**random_listing())
                if rng.random() < 0.9
                else rng.choice(invalid_cards)
            )
            for _ in range(rng.randrange(9))
        ]
        cards += [
            site.card(random_link(), f"Fresh {rng.randrange(25)}")
            for _ in range(rng.randrange(3))
        ]
        pages = [
            site.results_page(*cards),
            site.results_page(),
            site.SIGN_IN_PAGE,
            "",
            None,
        ]
        return rng.choices(pages, [12, 1, 1, 1, 1])[0]

    def build_run_csv():
        columns = rng.choice(
            [
                LISTING_COLUMNS,
                LISTING_COLUMNS,
                LISTING_COLUMNS[::-1],
                LISTING_COLUMNS[:3],
                (*LISTING_COLUMNS, "note"),
            ]
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(["", *columns])
        for pos in range(rng.randrange(12)):
            values = [*map(random_listing().get, columns)]
            records = [
                [pos, *values],
                ["1.5", *values],
                [2**31, *values],
                [pos, *values, "more"],
                [pos],
                [],
            ]
            writer.writerow(rng.choices(records, [20, 1, 1, 1, 1, 1])[0])
        return buffer.getvalue() + rng.choice(
            ["", "", "9,a,b,c,d,e", '9,a,b,c,d,"cut\n10,off', '9,a,b,c,d,e,"cut']
        )

    run_ids = [2, 10, 1, 3, 4, 9, 11, 12, 20, 21, 100, 2**40]
    positions = {
        (skewed_choice(run_ids), rng.randrange(12), rng.randrange(25))
        for _ in range(420)
    }
    file_names = [f"node7/postings_list{n}.csv" for n in (0, 2, 5, 10, 30, 31)]
    file_names += [
        "node7/postings_list5 (2).csv",
        "node8/list007.csv",
        "node9/notes.txt",
        f"list{'9' * 20}.csv",
    ]
    texts = {n: "\n".join(rng.choices(LINES, k=rng.randrange(9))) for n in range(1, 90)}
    archived_postings = [
        {"posting_id": n, **random_listing(), "link": random_link(), "raw_text": text}
        for n, text in texts.items()
    ]
    archived_lists = []
    for posting in archived_postings[3:] + [
        {"posting_id": 500, "link": "lost", "raw_text": "SQL"}
    ]:
        list_texts = [
            posting["raw_text"][start:]
            for start in range(0, len(posting["raw_text"]), 40)
        ]
        list_texts += rng.choices([[], [""], ["from another version: K"]], [8, 1, 1])[0]
        posting_ref = {
            "posting_id": posting["posting_id"],
            "link": posting["link"] if rng.random() < 0.9 else "moved",
        }
        for list_pos, list_text in list(enumerate(list_texts)) or [(None, None)]:
            archived_lists.append(
                {**posting_ref, "list_pos": list_pos, "parsed_lists": list_text}
            )

    return {
        "crawl_runs": [
            {
                "run_id": n,
                "search_name": skewed_choice(["all", "bi", "🚀"]),
                "started_at": START + timedelta(rng.randrange(12)),
            }
            for n in run_ids[:-2] + [7, 2**40]
        ],
        "listing_runs": add_duplicates(
            [
                {"run_id": run_id, "page_no": page, "pos": pos, **random_listing()}
                for run_id, page, pos in sorted(positions)
            ]
        ),
        "listing_files": [
            {"file_path": name, "content": build_run_csv()} for name in file_names
        ]
        + [
            {"file_path": "node7/postings_list40.csv", "content": '""\n'},
            {"file_path": "a/b/41.tmp", "content": ""},
        ],
        "result_pages": add_duplicates(
            [
                {"run_id": n, "page_no": page, "html": build_results_page()}
                for n in (0, 2, 9, 200, 2**41)
                for page in range(4)
            ]
            + [{"run_id": 300, "page_no": 0, "html": site.SIGN_IN_PAGE}]
        ),
        "raw_postings": [
            {
                "posting_id": n,
                **(row := random_listing()),
                "link": row["link"] or "",
                "posting_html": build_detail_page(),
            }
            for n in rng.sample(range(40, 200), 70)
        ],
        "detail_pages": add_duplicates(
            [
                {
                    "url": random_link(),
                    "captured_at": START
                    + timedelta(
                        rng.choice([-9, -8, -1, 0, 0, 1, 20]), hours=rng.randrange(3)
                    ),
                    "html": build_detail_page() if rng.random() < 0.95 else None,
                }
                for _ in range(220)
            ]
        ),
        "fetch_attempts": add_duplicates(
            [
                {
                    "attempt_id": n,
                    "run_id": skewed_choice([2, 3, 77]),
                    "link": random_link() if n % 20 else "https://jobs.test/dead",
                    "started_at": START
                    + timedelta(
                        rng.choice([0, 0, 11]),
                        150 * rng.randrange(50),
                        rng.randrange(2),
                    ),
                    "ok": rng.choice([True, False, False, None]) if n % 20 else False,
                    "duration_ms": rng.choice(
                        [None, 0, rng.randrange(90_000), rng.randrange(90_000)]
                    ),
                    "error": rng.choice([None, "", "timeout", "Blocked"]),
                }
                for n in range(300)
            ]
        ),
        "archived_postings": archived_postings,
        "archived_lists": archived_lists,
        "list_labels": [
            {
                "label_id": n,
                "posting_id": rng.randrange(60),
                "list_pos": rng.randrange(2),
                "kind": kind,
            }
            for n, kind in enumerate(
                rng.choices(["duties", "requirements", "offer", None], k=90)
            )
        ],
        "skill_terms": [
            {"term": term, "skill": skill, "category": rng.choice(["tool", None])}
            for term, skill in TERMS
        ],
        "pages": [
            {"page_id": n, "url": rng.choice([None, "http://site.test"]), "html": html}
            for n, html in enumerate(WEB_PAGES)
        ],
    }
