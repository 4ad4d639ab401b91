"""Shared helpers for supervised learning: train/test split, feature hashing and label prediction."""

from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import words
from hirelake.sources.scratch import materialize

_HOLDOUT_MODULUS = 5


def split_by_posting(label_col: str) -> Column:
    """Assign each row to ``unlabelled``, ``test`` or ``train``, splitting by posting to prevent data leakage."""
    is_holdout = F.col("posting_id") % _HOLDOUT_MODULUS == 0
    return (
        F.when(F.isnull(label_col), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )


def tokenize_field(column: str) -> Column:
    """Tokenize a short field, prefixing tokens with the column name to distinguish them from those of other fields."""
    return F.transform(words(column), lambda word: F.concat(F.lit(f"{column}:"), word))


def hash_tokens(df: DataFrame, num_features: int) -> DataFrame:
    """Replace ``tokens`` with a binary ``features`` vector. Feature hashing bounds the model size."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df).drop("tokens")


def predict_labels(
    df: DataFrame, classifier: ProbabilisticClassifier, num_features: int
) -> DataFrame:
    """Fit ``label`` on the ``tokens`` of the training split; add ``split``, ``predicted`` and ``confidence``.

    The last two are null if the training split is empty. Every distinct training label becomes a class,
    and the model has ``num_features`` weights per class.
    """
    df = materialize(
        hash_tokens(df.withColumn("split", split_by_posting("label")), num_features)
    )
    train_df = df.filter(F.col("split") == "train")
    output_cols = df.drop("features").columns
    label_counts = train_df.groupBy("label").count().orderBy(F.desc("count"), "label")
    classes = [row.label for row in label_counts.collect()]
    if len(classes) > 1:
        class_index = F.array_position(F.lit(classes), F.col("label")) - 1
        examples = train_df.select("features", class_index.alias("class_no"))
        df = classifier.fit(examples, {classifier.labelCol: "class_no"}).transform(df)
        predicted = F.lit(classes)[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array("probability"))
    else:
        predicted, confidence = map(
            F.lit, (classes[0], 1.0) if classes else (None, None)
        )
    return df.withColumns(
        {"predicted": predicted.cast("string"), "confidence": confidence.cast("double")}
    ).select(*output_cols, "predicted", "confidence")
