"""Predict missing attributes: bullet list kind, posting seniority and pay."""

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.pay import contains_currency, parse_pay_range, extract_pay_range
from hirelake.functions.text import join_lines, split_lines, words
from hirelake.learning.training import (
    tokenize_field,
    hash_tokens,
    predict_labels,
    split_by_posting,
)
from hirelake.operators.extraction import extract
from hirelake.operators.postings import FACTS, content_text, get_fact_value
from hirelake.operators.skew import repartition_small_input
from hirelake.sources.scratch import materialize


def classify_lists(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict each bullet list's kind from its words, using naive Bayes trained on the latest annotator labels."""
    key_cols = ["posting_id", "list_pos"]
    latest_labels = (
        labels.dropna(subset="kind")
        .groupBy(key_cols)
        .agg(F.max_by("kind", "label_id").alias("label"))
    )
    df = lists.dropna(subset=["list_pos", "parsed_lists"]).join(
        latest_labels, key_cols, "left"
    )
    df = df.select(*key_cols, "label", words("parsed_lists").alias("tokens"))
    return predict_labels(df, NaiveBayes(smoothing=0.1), 1 << 14).withColumnRenamed(
        "predicted", "predicted_kind"
    )


def infer_seniority(postings: DataFrame) -> DataFrame:
    """Predict the seniority of each parseable posting from the words of its title and description.

    Few words are predictive of seniority, so the logistic regression uses L1 regularization.
    """
    pages = postings.select("posting_id", "job_title", "posting_html")
    extracted = extract(
        pages, "posting_html", raw_text=content_text(), facts=FACTS
    ).dropna(subset="raw_text")
    extracted = materialize(
        extracted.withColumn("label", get_fact_value("facts", "Seniority")).drop(
            "facts"
        )
    )
    df = extracted.select(
        "posting_id",
        "label",
        F.concat(tokenize_field("job_title"), words("raw_text")).alias("tokens"),
    )
    classifier = LogisticRegression(regParam=0.01, elasticNetParam=1.0, maxIter=15)
    predictions = predict_labels(df, classifier, 1 << 13)
    return predictions.select(
        "posting_id", "label", "split", F.col("predicted").alias("predicted_seniority")
    )


def estimate_pay(postings: DataFrame, outlier_fraction: float = 0.01) -> DataFrame:
    """Estimate each posting's monthly pay from its title, location and description lines that mention no currency.

    A lasso model is fitted to log pay, since seniority and location have multiplicative effects.
    To limit the impact of typos, stated amounts and estimates are clamped between the ``outlier_fraction``
    and ``1 - outlier_fraction`` quantiles of the training set.
    """
    text_without_pay = join_lines(
        F.filter(split_lines("raw_text"), lambda line: ~contains_currency(line))
    )
    tokens = F.concat(
        tokenize_field("job_title"), tokenize_field("location"), words(text_without_pay)
    )
    df = repartition_small_input(postings).withColumn(
        "phrase", extract_pay_range("raw_text")
    )
    df = df.select(
        "posting_id",
        parse_pay_range("phrase")["monthly_mid"].alias("stated_pay"),
        tokens.alias("tokens"),
    )
    df = materialize(
        hash_tokens(df.withColumn("split", split_by_posting("stated_pay")), 1 << 13)
    )
    train_df = df.filter(F.col("split") == "train")
    output_cols = ["posting_id", "stated_pay", "split"]
    bounds = train_df.approxQuantile(
        "stated_pay", [outlier_fraction, 1 - outlier_fraction], 0.001
    )
    if not bounds:
        return df.select(
            *output_cols, F.lit(None).cast("double").alias("estimated_pay")
        )

    def clamp(pay: Column) -> Column:
        return F.least(F.greatest(pay, F.lit(bounds[0])), F.lit(bounds[1]))

    regression = LinearRegression(
        regParam=0.002, elasticNetParam=1.0, maxIter=20, solver="l-bfgs"
    )
    model = regression.fit(
        train_df.select("features", F.log1p(clamp(F.col("stated_pay"))).alias("label"))
    )
    return model.transform(df).select(
        *output_cols, clamp(F.expm1("prediction")).alias("estimated_pay")
    )
