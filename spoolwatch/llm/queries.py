"""Named queries that apply each corpus operator to a full table, with the signature ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from spoolwatch.llm import identifiers, recipe, toxicity
from spoolwatch.llm.exact_duplicates import find_exact_duplicates
from spoolwatch.llm.licenses import license_scan
from spoolwatch.llm.minhash import MinHash
from spoolwatch.llm.near_duplicates import find_near_duplicates
from spoolwatch.llm.packing import pack_pieces
from spoolwatch.llm.personal_data import detect_pii_spans, train_tagger
from spoolwatch.llm.recipe import read
from spoolwatch.llm.texts import null_to_empty
from spoolwatch.llm.token_counts import count_tokens
from spoolwatch.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from spoolwatch.llm.vector_search import nearest_vectors
from spoolwatch.llm.vocabularies import vocabulary_path
from spoolwatch.sources.storage import materialize

COUNTING_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

# Each rule is (verdict, host suffix, path prefix).
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]

# License names whose exact matches are reported separately.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity of five-word shingles and flag the ones to keep."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), MinHash(similarity_percent=85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag under the source, language and topic targets."""
    profiles = recipe.build_mixing_profiles(read(spark, data_dir, "documents")).drop(
        "row"
    )
    return recipe.mix_to_targets(materialize(profiles))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a 4096-token context window."""
    counts = count_tokens(
        read(spark, data_dir, "documents"), vocabulary_path(COUNTING_VOCABULARY)
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_chunks",
    )


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and text SHA-256, marking the largest id per group as kept."""
    digest_columns = {"text_sha256": sha2(null_to_empty("text"), 256)}
    return find_exact_duplicates(
        read(spark, data_dir, "documents"), keep="largest", carry=digest_columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    docs = read(spark, data_dir, "documents")
    score = toxicity.toxicity_score("text", recipe.train_toxicity_model(docs, data_dir))
    scored = docs.select(
        "doc_id", recipe.held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) ON true
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Unmatched pages are allowed."""
    verdicts = apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"),
        create_rule_table(spark, URL_RULES),
    )
    return verdicts.drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    pieces = recipe.build_training_pieces(read(spark, data_dir, "documents"))
    digests = pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "pack_group",
    )
    return pack_pieces(digests, recipe.SEQUENCE_TOKENS)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, both for exact base-phrase matches and for all fuzzy matches.

    The score is the fraction of unedited characters in the best match, or 0 if nothing matches.
    """
    scans = read(spark, data_dir, "documents").select(
        "doc_id", license_scan("text").alias("scan")
    )
    base_matches = F.filter(
        "scan.matches",
        lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES),
    )
    return scans.select("doc_id", "scan.*", base_matches.alias("base")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(transform(matches, m -> 1 - m.edits / length(m.phrase))), 0D) AS score",
        "array_join(transform(matches, m -> concat_ws(':', m.label, m.start, m.end)), ',') AS spans",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fixed-format identifier counts and digest, plus all PII spans, including the tagger's."""
    detections = read(spark, data_dir, "documents").select(
        "doc_id", detect_pii_spans("text", train_tagger()).alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_KINDS
        ),
        sha2(serialize_spans(filter_spans(*identifiers.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("found")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth embedding, excluding itself."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.filter("vec_id % 20 = 0"), vectors, 20)
