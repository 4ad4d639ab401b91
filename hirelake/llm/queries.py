"""Entry points that run each operator with its production settings on a full table in ``data_dir``."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import chat, records, token_rollup
from hirelake.llm.corpus import read_table, words
from hirelake.llm.jaccard_join import cluster_near_duplicates
from hirelake.llm.mixing import MixResult, MixConfig, mix_sources
from hirelake.llm.packing import fill_batches, plan_batches
from hirelake.llm.quality import assess_quality
from hirelake.llm.tokens import Tokenizer
from hirelake.llm.top_k import top_inner_products
from hirelake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from hirelake.llm.url_filter import apply_url_rules
from hirelake.operators.keyed import union_all
from hirelake.operators.skew import repartition_small_input
from hirelake.sources.scratch import materialize, scratch_folder

# Crawl policy: (verdict, host, path) rules, plus a domain blocklist that applies when no rule matches.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
BLOCKED_DOMAINS = (
    "ads-track.example.com",
    "adult-x.example.com",
    "casino-win.example.net",
    "cheap-pills.example.net",
    "free-bets.example.net",
    "spam-farm.example.org",
)
# Weights are assigned round-robin, in source order.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(budget=1.5, max_epochs=2)
END_OF_DOCUMENT = 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it is prose in one of the corpus languages."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's allow or block verdict for each page."""
    rules = spark.createDataFrame(
        pa.table(dict(zip(("verdict", "host", "path"), zip(*URL_RULES))))
    )
    domains = spark.createDataFrame(pa.table({"host": BLOCKED_DOMAINS}))
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules, domains
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "listed_domain"
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
domains AS (SELECT unnest({list(BLOCKED_DOMAINS)}) AS host),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
matched AS (
    SELECT *,
        (SELECT arg_max({{'name': r.host || r.path, 'verdict': r.verdict}}, length(r.host || r.path)) FROM rules r
         WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)) AS best,
        (SELECT arg_max(d.host, length(d.host)) FROM domains d
         WHERE ends_with('.' || u.host, '.' || d.host)) AS listed_domain
    FROM urls u
)
SELECT page_id, host, path, best.name AS rule,
    coalesce(best.verdict, if(listed_domain IS NULL, 'allow', 'block')) AS verdict, listed_domain
FROM matched
"""


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all document tokens to batches of similar-length sequences."""
    return build_production_batches(read_table(spark, data_dir, "documents"))


def padded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and batch them by length into matrices padded with the end-of-document id."""
    texts = repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    ids = F.array_append(Tokenizer.load().ids("text"), END_OF_DOCUMENT)
    tokenized = materialize(texts.select("doc_id", ids.alias("token_ids")))
    plan = plan_batches(tokenized.withColumn("n_tokens", F.size("token_ids")))
    return fill_batches(plan, tokenized, END_OF_DOCUMENT)


def update_token_totals(
    spark: SparkSession,
    path: str,
    batch_id: str,
    added_dir: str | None,
    removed_dir: str | None = None,
) -> DataFrame:
    """Apply inserts from ``added_dir`` and deletes from ``removed_dir`` to the rollup at ``path``; return its totals.

    An updated document appears in both directories, and either directory may be None. Replaying a batch is a no-op.
    """
    tokenizer = Tokenizer.load()
    rollup = token_rollup.TokenRollup(spark, path)
    deltas = [
        to_deltas(
            token_rollup.count_tokens(read_table(spark, folder, "documents"), tokenizer)
        )
        for to_deltas, folder in (
            (token_rollup.inserted, added_dir),
            (token_rollup.deleted, removed_dir),
        )
        if folder is not None
    ]
    if deltas:
        rollup.commit(batch_id, union_all(*deltas))
    return rollup.totals()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every 20th id, with embeddings quantized to 1/64."""
    quantized = F.transform(
        "embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(64 * x))
    )
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    return top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, 20, skip_own=True
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, row_number() OVER () AS row_no,
        list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT q.row_no, q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.steps, v.steps), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. ``held_out`` marks the 20% whose labels are excluded from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, along with its link count."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix 1.5 times the corpus size."""
    return build_production_mix(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).documents


def chat_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training, with the spans that count towards the loss."""
    turns = read_table(spark, data_dir, "conversations")
    return chat.format_conversations(
        turns.withColumn("parts", chat.text_parts("text")), Tokenizer.load()
    )


def write_token_records(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write all documents to ``folder`` as token records."""
    records.write_records(
        read_table(spark, data_dir, "documents"),
        folder,
        Tokenizer.load(),
        END_OF_DOCUMENT,
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read back each record's token offset, token count and checksum."""
    folder = scratch_folder(spark, "records")
    write_token_records(spark, data_dir, folder)
    decoded = records.read_records(records.read_index(spark, folder), folder)
    return decoded.selectExpr(
        "doc_id", "start", "length(ids) div 4 as n_tokens", "crc32(ids) as ids_crc32"
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the held-out labels."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def build_production_mix(docs: DataFrame, key_column: str) -> MixResult:
    """Build the production mix of ``docs``, with sizes in words and rows identified by ``key_column``."""
    sized = repartition_small_input(
        docs.select(key_column, "source", "text")
    ).withColumn("size", F.size(words("text")))
    source_weight = F.lit(list(SOURCE_WEIGHTS))[
        F.col("source_no") % len(SOURCE_WEIGHTS)
    ]
    return mix_sources(sized, source_weight, MIX_CONFIG, [key_column])


def build_production_batches(docs: DataFrame) -> DataFrame:
    """Plan the production batches for ``docs``, counting one end-of-document token per document."""
    texts = repartition_small_input(docs.select("doc_id", "text"))
    return plan_batches(
        texts.withColumn("n_tokens", Tokenizer.load().count("text") + 1)
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
