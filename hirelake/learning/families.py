"""Cluster postings into job families by required skills, regardless of job title."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.skew import skew_join
from hirelake.operators.terms import extract_skill_sets
from hirelake.sources.scratch import materialize


def cluster_by_skills(
    postings: DataFrame, skill_terms: DataFrame, num_clusters: int = 10, seed: int = 0
) -> DataFrame:
    """Return the k-means cluster and centroid distance of each posting that has skills.

    Each posting is encoded as a unit vector over its skills. Identical skill sets form one weighted point.
    """
    skill_sets = materialize(extract_skill_sets(postings, skill_terms))
    points = skill_sets.groupBy("skills").agg(F.count("*").alias("weight"))
    if skill_sets.isEmpty():
        assignments = points.withColumn("cluster_no", F.lit(0))
    else:
        count_vectors = (
            CountVectorizer(inputCol="skills", outputCol="present")
            .fit(points)
            .transform(points)
        )
        unit_vectors = materialize(
            Normalizer(inputCol="present", outputCol="features")
            .transform(count_vectors)
            .drop("present")
        )
        k_means = KMeans(
            k=num_clusters,
            weightCol="weight",
            predictionCol="cluster_no",
            tol=0.005,
            seed=seed,
        )
        assignments = k_means.fit(unit_vectors).transform(unit_vectors).drop("features")
    return skew_join(
        skill_sets, _with_centroid_distance(assignments), ["skills"]
    ).select(
        "posting_id", F.size("skills").alias("skill_count"), "cluster_no", "distance"
    )


def _with_centroid_distance(points: DataFrame) -> DataFrame:
    """Compute distances to the final cluster centroids, which are one iteration ahead of the model's centres.

    For a unit vector x and a centroid m, the squared distance is 1 - 2 x.m + m.m.
    """
    entries = points.withColumns(
        {"skill": F.explode("skills"), "value": 1 / F.sqrt(F.size("skills"))}
    )
    cluster_sizes = points.groupBy("cluster_no").agg(F.sum("weight").alias("size"))
    skill_sums = entries.groupBy("cluster_no", "skill").agg(
        F.sum(F.col("value") * F.col("weight")).alias("sum")
    )
    mean = F.col("sum") / F.col("size")
    centroid_map = F.map_from_entries(F.collect_list(F.struct("skill", mean))).alias(
        "mean"
    )
    centroids = (
        skill_sums.join(cluster_sizes, "cluster_no")
        .groupBy("cluster_no")
        .agg(centroid_map, F.sum(mean * mean).alias("norm"))
    )
    dot_product = F.aggregate(
        "skills", F.lit(0.0), lambda acc, skill: acc + F.col("mean")[skill]
    )
    squared_distance = 1 - 2 * dot_product / F.sqrt(F.size("skills")) + F.col("norm")
    return skew_join(points, centroids, ["cluster_no"]).select(
        "skills",
        "cluster_no",
        F.sqrt(F.greatest(squared_distance, F.lit(0.0))).alias("distance"),
    )
