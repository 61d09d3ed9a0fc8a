"""Corpus jobs that run on a directory of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.attention import Network
from coverlake.llm.decontamination import find_contamination, report_contamination
from coverlake.llm.embeddings import find_near_vectors
from coverlake.llm.language_model import fit_language_model, score_texts
from coverlake.llm.mixing import mix_sources, compute_sampling_rates
from coverlake.llm.quality import MIN_QUALITY_SCORE, fit_quality, quality_score
from coverlake.llm.simhash import find_near_duplicates
from coverlake.llm.tables import is_held_out, read_table
from coverlake.llm.token_counts import count_tokens
from coverlake.llm.token_files import read_token_files, write_token_files
from coverlake.llm.tokenizer import default_tokenizer_path
from coverlake.llm.url_filter import ALLOW, BLOCK, classify_urls, is_low_quality_page
from coverlake.sources.scratch import new_scratch_folder

CONTEXT_TOKENS = 1024
END_ID = 2

# One in N documents is held out from training for model evaluation.
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

# Static URL filter rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the quality threshold."""
    documents = read_table(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        quality_score(train_quality_classifier(documents, data_dir)).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def train_quality_classifier(documents: DataFrame, data_dir: str) -> Network:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_quality(documents, labels.filter(~is_held_out(QUALITY_FOLDS)))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in ascending id order and summarize the output."""
    return write_and_summarize_token_files(
        read_table(spark, data_dir, "documents"), new_scratch_folder(spark)
    )


def write_and_summarize_token_files(
    documents: DataFrame, folder: str, **write_options: object
) -> DataFrame:
    """Write token files, then read back each document's offset, length and checksum."""
    write_token_files(
        documents, folder, default_tokenizer_path(), END_ID, **write_options
    )
    tokenized = read_token_files(documents.sparkSession, folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. Hosts are scored using weak labels derived from page content."""
    pages = read_table(spark, data_dir, "pages")
    weak_labels = pages.select(
        "url", is_low_quality_page(F.col("html")).alias("is_bad")
    )
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1).select(F.inline(rule_structs)).toDF("host", "path", "verdict")
    )
    return classify_urls(pages, weak_labels, rules)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item matches best."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    return report_contamination(documents, matches)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = fit_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.words.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, weighting each source by sqrt(document count)."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_sampling_rates(documents))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's similarity links within its label and its near-duplicate cluster."""
    return find_near_vectors(read_table(spark, data_dir, "embeddings"))
