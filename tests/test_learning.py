"""Evaluate the machine learning jobs on held-out rows. Titles, lists and pages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.learning import predictions
from hirelake.learning.layout import propose_description_paths
from hirelake.learning.titles import standardize_titles
from hirelake.learning.vocabulary import propose_terms
from hirelake.operators.postings import description_text
from hirelake.operators.terms import extract_skill_sets
from hirelake.queries import content, pages
from hirelake.sources.inputs import read_input, read_inputs
from tests import site
from tests.brute_force import BruteForce
from tests.support import read_rows, collect_rows, table, values


@pytest.fixture
def ample_data(sample_data):
    return str(sample_data / "sf0.1")


@pytest.mark.parametrize(
    ("query", "column", "least"),
    [
        (content.classify_bullet_lists, "predicted_kind", 0.85),
        (content.predict_seniority, "predicted_seniority", 0.75),
    ],
)
def test_held_out_accuracy(spark, ample_data, query, column, least):
    held_out_df = query(spark, ample_data).filter("split = 'test'")
    assert np.mean(values(held_out_df, F.col(column) == F.col("label"))) >= least


def test_pay_estimates_beat_mean_baseline_on_held_out_postings(spark, ample_data):
    estimates_pdf = content.estimate_missing_pay(spark, ample_data).toPandas()
    train, test = (
        estimates_pdf[estimates_pdf.split == split] for split in ("train", "test")
    )
    baseline_mae = (test.stated_pay - train.stated_pay.mean()).abs().mean()
    assert (test.stated_pay - test.estimated_pay).abs().mean() <= 0.6 * baseline_mae


def test_classified_lists_have_latest_label_and_valid_prediction(spark, data_dir):
    labels = sorted(read_rows(data_dir, "list_labels"), key=lambda row: row["label_id"])
    latest_labels = {
        (row["posting_id"], row["list_pos"]): row["kind"]
        for row in labels
        if row["kind"] is not None
    }
    texts = {
        (row["posting_id"], row["list_pos"]): row["parsed_lists"]
        for row in read_rows(data_dir, "archived_lists")
    }
    texts = {
        list_id: text
        for list_id, text in texts.items()
        if text is not None and None not in list_id
    }
    rows = content.classify_bullet_lists(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(texts)
    train_labels = {row.label for row in rows if row.split == "train"}
    for row in rows:
        assert (
            row.label == latest_labels.get(row[:2])
            and row.predicted_kind in train_labels
            and 0 <= row.confidence <= 1
        )
        assert row.split == (
            "unlabelled"
            if row.label is None
            else "train" if row.posting_id % 5 else "test"
        )
    assert len({(texts[row[:2]], row.predicted_kind) for row in rows}) == len(
        set(texts.values())
    )


def test_predicts_seniority_for_every_parseable_posting(spark, data_dir):
    reference = BruteForce(data_dir)
    rows = content.predict_seniority(spark, data_dir).collect()
    parseable_ids = {
        row["posting_id"]
        for row in reference.extract_description_text()
        if not row["error"]
    }
    stated_seniority = {
        row["posting_id"]: row["seniority"] for row in reference.extract_posting_facts()
    }
    assert sorted(row[:2] for row in rows) == [
        (n, stated_seniority[n]) for n in sorted(parseable_ids)
    ]
    assert {row.predicted_seniority for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }


def test_every_posting_gets_a_finite_pay_estimate(spark, data_dir):
    estimates_df = content.estimate_missing_pay(spark, data_dir)
    stated_pay = dict(
        values(content.extract_pay_ranges(spark, data_dir), "posting_id", "monthly_mid")
    )
    posting_ids = sorted(
        row["posting_id"] for row in read_rows(data_dir, "archived_postings")
    )
    assert values(estimates_df, "posting_id", "stated_pay") == [
        (n, stated_pay.get(n)) for n in posting_ids
    ]
    assert all(
        0 <= estimate < float("inf")
        for estimate in values(estimates_df, "estimated_pay")
    )


@pytest.mark.parametrize(("labelled_id", "kind"), [(5, None), (6, "offer")])
def test_classifier_fits_on_train_split_only(spark, labelled_id, kind):
    lists_df = table(
        spark, "archived_lists", [(5, "a", 0, "Dental care"), (6, "b", 0, "")]
    )
    labels_df = table(spark, "list_labels", [(1, labelled_id, 0, "offer")])
    assert values(
        predictions.classify_lists(lists_df, labels_df), "predicted_kind"
    ) == [kind, kind]


def test_classifiers_handle_high_cardinality_labels(spark):
    kinds = {n: f"kind{n // 5}" for n in range(750)}
    lists_df = table(
        spark,
        "archived_lists",
        [(n, "link", 0, f"about {kind}") for n, kind in kinds.items()],
    )
    labels_df = table(
        spark, "list_labels", [(n, n, 0, kind) for n, kind in kinds.items()]
    )
    assert (
        dict(
            values(
                predictions.classify_lists(lists_df, labels_df),
                "posting_id",
                "predicted_kind",
            )
        )
        == kinds
    )
    # Use two words per label so that labels stay separable despite feature hash collisions.
    html = {
        n: site.detail_page(f"{kind} {kind}s", facts=[("Seniority", kind)])
        for n, kind in kinds.items()
    }
    rows = [{"posting_id": n, "posting_html": page} for n, page in html.items()]
    predictions_df = predictions.infer_seniority(table(spark, "raw_postings", rows))
    assert dict(values(predictions_df, "posting_id", "predicted_seniority")) == kinds


def test_stated_pay_does_not_leak_into_features(spark):
    texts = [
        f"Same work\n{n}000-{n}000 {'EUR' if n % 2 else '€'} per month"
        for n in range(1, 9)
    ] + ["Same work"]
    postings_df = table(
        spark,
        "archived_postings",
        [{"posting_id": n, "raw_text": text} for n, text in enumerate(texts)],
    )
    assert len(set(values(predictions.estimate_pay(postings_df), "estimated_pay"))) == 1
    assert values(
        predictions.estimate_pay(postings_df.filter("posting_id = 5")), "estimated_pay"
    ) == [None]
    assert values(
        predictions.estimate_pay(postings_df.filter("posting_id = 1")), "estimated_pay"
    ) == [2000.0]


def test_clusters_are_compact_and_report_distance_to_centroid(spark, data_dir):
    skill_sets = dict(
        extract_skill_sets(
            *read_inputs(spark, data_dir, "archived_postings", "skill_terms")
        ).collect()
    )
    pdf = content.cluster_postings_by_skills(spark, data_dir).toPandas()
    assert sorted(zip(pdf.posting_id, pdf.skill_count)) == sorted(
        (n, len(skills)) for n, skills in skill_sets.items()
    )
    if skill_sets:
        vocabulary = sorted({name for skills in skill_sets.values() for name in skills})
        points = np.array(
            [
                np.isin(vocabulary, skill_sets[n]) / len(skill_sets[n]) ** 0.5
                for n in pdf.posting_id
            ]
        )
        centroids = {
            n: points[pdf.cluster_no == n].mean(0) for n in set(pdf.cluster_no)
        }
        distances = {
            n: np.linalg.norm(points - centroid, axis=1)
            for n, centroid in centroids.items()
        }
        assigned_distances = np.array(
            [distances[n][index] for index, n in enumerate(pdf.cluster_no)]
        )
        assert distances.keys() <= set(range(10)) and np.allclose(
            pdf.distance, assigned_distances, atol=1e-6
        )
        assert (
            np.mean(
                assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-9
            )
            >= 0.95
        )
        assert (assigned_distances**2).sum() <= 0.85 * (
            (points - points.mean(0)) ** 2
        ).sum()


def test_titles_are_mapped_to_learned_roles(spark, either_size):
    roles = ["Data Analyst", "BI Analyst", "HR Analyst", "R&D Chemist"]
    common_titles = roles * 6 + [
        template.format(role)
        for role in roles
        for template in ("Senior {}", "Lead {}", "{} II")
    ]
    common_titles += ["Team Lead", "Head of Data and Analytics"] * 3
    expected = {
        "Sr. DATA  analyst II (m/f/d), Night Shift": (
            "data analyst",
            "senior",
            "exact",
        ),
        "［New］ R&D Chemist - Part Time": ("r&d chemist", None, "exact"),
        "HR Analyst": ("hr analyst", None, "exact"),
        "Senior Data Analist": ("data analyst", "senior", "typo"),
        "Brilliant BI Analyst Wanted": ("bi analyst", None, "contained"),
        "Senior Team Lead": ("team lead", "senior", "exact"),
        "Head of Data and Analytics": ("head of data and analytics", None, "exact"),
        "Brilliant Head of Data and Analytics Wanted": (
            "head of data and analytics",
            None,
            "contained",
        ),
        "Remote - Data Analyst": ("data analyst", None, "exact"),
        "Remote, Data Analyst": ("data analyst", None, "exact"),
        "Remote | Lead BI Analyst II": ("bi analyst", "lead", "exact"),
        "Urgent | Data Analyst": ("data analyst", None, "exact"),
        "Baker": (None, None, None),
        "🚀": (None, None, None),
    }
    sightings = [
        {"job_title": title, "location": str(n)}
        for n, title in enumerate([*common_titles, None, ""])
    ]
    postings_df = table(
        spark, "archived_postings", [{"job_title": title} for title in expected]
    )
    standardized = standardize_titles(
        table(spark, "listing_runs", sightings), postings_df
    ).collect()
    assert sorted(row.job_title for row in standardized) == sorted(
        {*common_titles, *expected}
    )
    assert {
        row.job_title: row[2:] for row in standardized if row.job_title in expected
    } == expected


def test_learned_roles_match_manual_labels(spark, ample_data):
    roles = dict(
        values(content.normalize_job_titles(spark, ample_data), "job_title", "role")
    )
    labels = [
        row
        for row in read_rows(ample_data, "title_labels")
        if row["role"] and row["job_title"] in roles
    ]
    assert set(roles.values()) - {None} == {row["role"].lower() for row in labels}
    assert (
        np.mean([roles[row["job_title"]] == row["role"].lower() for row in labels])
        >= 0.95
    )


def test_proposes_terms_added_in_later_dictionary(spark, ample_data):
    early_terms, later_terms = (
        {(row["term"] or "").strip().lower() for row in read_rows(ample_data, name)}
        for name in ("early_skill_terms", "skill_terms")
    )
    dictionary_df = spark.read.parquet(f"{ample_data}/early_skill_terms.parquet")
    proposals_df = propose_terms(
        read_input(spark, ample_data, "archived_lists"), dictionary_df
    )
    likely_terms = set(values(proposals_df.filter("is_likely"), "phrase"))
    assert likely_terms <= later_terms - early_terms and len(likely_terms) >= 0.9 * len(
        later_terms - early_terms
    )


def test_distinguishes_new_skills_and_spelling_variants_from_ordinary_phrases(
    spark, either_size
):
    known_terms = [
        "SQL",
        "Qel++",
        "data modelling",
        "Kapli.io",
        "key account management",
    ]
    templates = [
        "Strong command of {}.",
        "You know {} well",
        "Paid courses in {}, and more",
    ]
    unknown_terms = ["Zo#", "data modeling", "supply chain risk analysis"]
    lines = [
        template.format(term)
        for template in templates
        for term in known_terms + unknown_terms
    ]
    lines += [
        "You know the team well",
        "Lunch with the team",
        "Help the team",
        "Lead the team",
        "",
        None,
    ]
    lists_df = table(
        spark, "archived_lists", [(n, "link", 0, line) for n, line in enumerate(lines)]
    )
    proposals_df = propose_terms(
        lists_df,
        table(spark, "skill_terms", [*zip(known_terms, known_terms), (None, "x")]),
    )
    likely_terms = values(proposals_df.filter("is_likely"), "phrase", "spelling_of")
    assert likely_terms == [
        ("data modeling", "data modelling"),
        ("supply chain risk analysis", None),
        ("zo#", None),
    ]


def test_recovers_held_out_dictionary_terms(spark, ample_data):
    lists_df, terms_df = read_inputs(spark, ample_data, "archived_lists", "skill_terms")
    held_out_terms = [
        ".vexa",
        "etl",
        "finix cloud",
        "inventory control",
        "kapli.io",
        "storuix",
        "vinlumcloud",
    ]
    proposals_df = propose_terms(
        lists_df, terms_df.filter(~F.lower("term").isin(held_out_terms))
    )
    assert values(proposals_df.filter("is_likely"), "phrase") == held_out_terms


def test_proposes_description_path_for_new_layout(spark, either_size):
    rng = random.Random(0)

    def make_description():
        parts = [
            " ".join(
                rng.choices(
                    "we build honest reports for kind customers daily".split(), k=9
                )
            )
            for _ in "ab"
        ]
        return "<p>{}</p><ul><li>{}</li></ul>".format(*parts)

    layouts = ["<div>{}</div>"] * 9 + [
        f'<article id=job><p class="body v{n}">{{}}</p></article>' for n in range(3)
    ]
    html = [
        site.detail_page(make_description(), wrapper=layout) for layout in layouts
    ] + [site.SIGN_IN_PAGE, "", None]
    (proposal,) = collect_rows(
        propose_description_paths(table(spark, "html string", zip(html + html)))
    )
    assert (proposal["path"], proposal["page_count"], proposal["unreadable_share"]) == (
        "article#job > p.body",
        3,
        0.75,
    )


def test_proposed_path_parses_every_page_with_new_layout(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    path = (
        pages.relearn_description_path(spark, data_dir)
        .orderBy(F.desc("page_count"))
        .first()
        .path
    )
    new_layout_df = read_input(spark, data_dir, "raw_postings").filter(
        F.col("posting_html").contains("<article>")
    )
    assert set(values(description_text(new_layout_df), "error")) == {"no_description"}
    assert set(values(description_text(new_layout_df, path), "error")) == {None}


@pytest.mark.parametrize(
    "query",
    [
        content.normalize_job_titles,
        content.discover_new_skills,
        pages.relearn_description_path,
    ],
)
def test_discovery_jobs_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, query
):
    keys = [row[0] for row in query(spark, awkward_dir).collect()]
    assert len(keys) == len(set(keys)) and query(spark, empty_dir).collect() == []
