"""Pipeline that turns raw documents into token files for training.

    spark-submit --conf spark.coverlake.tokenFolder=/corpus/tokens corpus_pipeline.py DATA_DIR

Each stage consumes the output of the previous one. Token files are written to the folder configured
above or, if it is unset, to scratch space that lasts for the lifetime of the application.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.decontamination import decontaminate
from coverlake.llm.mixing import (
    SHUFFLE_KEY,
    mix_sources,
    compute_sampling_rates,
    with_shuffle_keys,
)
from coverlake.llm.quality import drop_low_quality
from coverlake.llm.queries import (
    train_quality_classifier,
    write_and_summarize_token_files,
)
from coverlake.llm.simhash import drop_near_duplicates
from coverlake.llm.tables import SCHEMAS, read_table
from coverlake.llm.token_files import choose_shard_count
from coverlake.session import build_session
from coverlake.sources.scratch import materialize, new_scratch_folder

TOKEN_FOLDER_CONF_KEY = "spark.coverlake.tokenFolder"

_COLUMNS = list(SCHEMAS["documents"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality classifier. Null text scores as empty; duplicates score the same."""
    return drop_low_quality(
        docs.select(_COLUMNS), train_quality_classifier(docs, sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest id per group. Null and empty texts are one group."""
    return drop_near_duplicates(docs.select(_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with null or empty text are kept."""
    return decontaminate(docs.select(_COLUMNS), read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Rebalance sources (null counts as one) and shuffle. Upsampled rows keep their ``doc_id``."""
    return mix_sources(docs.select(_COLUMNS), compute_sampling_rates(docs)).select(
        _COLUMNS
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in shuffle-key order and summarize them. Null text is treated as empty."""
    output_dir = spark.conf.get(TOKEN_FOLDER_CONF_KEY, None) or new_scratch_folder(
        spark
    )
    keyed_df = with_shuffle_keys(docs.select("doc_id", "text"))
    return write_and_summarize_token_files(
        keyed_df, output_dir, order=[SHUFFLE_KEY], shards=choose_shard_count(docs)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Every stage drops extra input columns and returns an empty result for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    written = run(build_session(), sys.argv[1])
    written.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
