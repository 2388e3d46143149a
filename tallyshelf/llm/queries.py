"""Predefined queries that apply each corpus operator to a directory of Parquet tables."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.llm.decontamination import find_contamination
from tallyshelf.llm.frames import sample_labelled_texts, extract_words
from tallyshelf.llm.jaccard_join import JaccardJoin
from tallyshelf.llm.language_id import fit_language_model, identify_languages
from tallyshelf.llm.line_dedup import dedup_lines
from tallyshelf.llm.mixing import Mix, cyclic_weights, mix_sources
from tallyshelf.llm.quality import METRIC_COLUMNS, fit_quality_model, score_quality
from tallyshelf.llm.substring_dedup import SubstringDedup
from tallyshelf.llm.toxicity import fit_toxicity_chain, score_toxicity
from tallyshelf.llm.url_filter import filter_urls, create_rule_table

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# The trusted distribution is fitted on at most this many documents labelled as good. The raw one uses all documents.
MAX_TRUSTED_DOCUMENTS = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_reference_sql(name: str) -> str:
    """Load the unoptimized DuckDB reference SQL that defines an expected result."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def build_standard_mix(documents: DataFrame) -> Mix:
    """Sample 1.5 times the corpus, with cyclic source weights of 5, 2, 1 and at most two epochs per source."""
    return mix_sources(documents, cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def score_standard_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents with a classifier chain over two labels: `spam` (low quality), then `toxic`.

    Only `toxic` causes rejection. Spam is handled by the quality rules.
    """
    chain = fit_toxicity_chain(
        documents, labels.withColumn("spam", F.col("quality") == 0), ["spam", "toxic"]
    )
    return score_toxicity(documents, chain, rejecting=["toxic"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of 0.8 or more on five-word shingles."""
    components = JaccardJoin().components(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each document as kept or rejected, using documents labelled as good as the trusted set."""
    documents = read_table(spark, data_dir, "documents")
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    model = fit_quality_model(
        sample_labelled_texts(documents, trusted_ids, MAX_TRUSTED_DOCUMENTS), documents
    )
    return score_quality(documents, model).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_removed",
        "removed_runs",
        F.col("kept_text").alias("text"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents and return the probability of each category in the classifier chain."""
    scored = score_standard_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", "toxic", "toxic_probability", "spam_probability")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and return a digest of the remaining text."""
    deduplicated = SubstringDedup().apply(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.array_join(extract_words("kept_text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).usage()
