"""Tests that Poisson resampling reaches the target source weights deterministically."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverlake.llm import queries
from coverlake.llm.mixing import (
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    with_shuffle_keys,
)
from tests.llm.corpus import documents, make_df, read_rows
from tests.support import collect_sorted_rows


def make_corpus(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return documents(
        spark, [(n, f"text {n}", "en", source, 10) for n, source in enumerate(sources)]
    )


@pytest.mark.parametrize("mean", [1e-9, 0.3, 1, 7.5, 900, 20_000])
def test_poisson_quantile_inverts_cdf(spark, mean):
    log_pmf = (
        k * math.log(mean) - mean - math.lgamma(k + 1)
        for k in range(int(2 * mean) + 50)
    )
    cdf = list(accumulate(map(math.exp, log_pmf)))
    probabilities = [1e-9, *np.linspace(0.001, 0.999, 99).tolist(), 1 - 1e-7]
    quantiles_df = make_df(spark, {"u": "double"}, zip(probabilities)).select(
        "u", poisson_quantile(F.col("u"), F.lit(float(mean)))
    )
    assert collect_sorted_rows(quantiles_df) == [
        (u, np.searchsorted(cdf, u, side="right")) for u in probabilities
    ]


def test_mix_matches_target_weights_and_is_shuffled(spark):
    docs_df = make_corpus(
        spark, {"web": 6000, "books": 1500, None: 500, "unwanted": 1999, "rare": 1}
    )
    weights = {"web": 3, "books": 3, None: 1, "rare": 3, "absent": 5}
    mixed_pdf = mix_sources(
        docs_df, compute_sampling_rates(docs_df, weights)
    ).toPandas()
    shares = (mixed_pdf["source"].fillna("none").value_counts() / 10_000).to_dict()
    assert shares == pytest.approx(
        {"web": 0.3, "books": 0.3, "none": 0.1, "rare": 0.3}, abs=0.02
    )

    copies = mixed_pdf.groupby("doc_id")["copy"]
    assert (copies.nunique() == copies.size()).all() and (
        copies.max() + 1 == copies.size()
    ).all()
    book_copy_counts = copies.size().reindex(range(6000, 7500), fill_value=0)
    assert (book_copy_counts.mean(), book_copy_counts.var()) == pytest.approx(
        (2, 2), rel=0.12
    )
    assert mixed_pdf["shuffle_key"].is_monotonic_increasing
    assert abs(np.corrcoef(mixed_pdf.index, mixed_pdf["doc_id"])[0, 1]) < 0.05


def test_mix_is_deterministic_per_seed_and_shuffle_keys_are_reproducible(spark):
    docs_df = make_corpus(spark, {"a": 300, "b": 30}).select("doc_id", "text", "source")
    rates_df = compute_sampling_rates(docs_df)
    mixed_df = mix_sources(docs_df, rates_df)
    assert mix_sources(docs_df.repartition(5), rates_df).collect() == mixed_df.collect()
    assert collect_sorted_rows(
        mix_sources(docs_df, rates_df, seed=1)
    ) != collect_sorted_rows(mixed_df)
    assert collect_sorted_rows(
        with_shuffle_keys(mixed_df.select(docs_df.columns))
    ) == collect_sorted_rows(mixed_df)


def test_sampling_rates_use_temperature_and_size(spark):
    rows = [
        (1, "x", None, "a", 900),
        (2, "x", None, "b", 100),
        (3, "x", None, "c", None),
    ]
    rates_df = compute_sampling_rates(
        documents(spark, rows), size=F.col("n_chars"), total=3600
    )
    assert collect_sorted_rows(rates_df) == [
        ("a", 900, 0.75, 3),
        ("b", 100, 0.25, 9),
        ("c", 0, 0, 0),
    ]


def test_handles_edge_case_rows(spark):
    docs_df = documents(spark, [(None, None), (1, ""), (1, ""), (2, "long " * 100_000)])
    mixed_df = mix_sources(docs_df, compute_sampling_rates(docs_df, total=60))
    counts = Counter(row[0] for row in collect_sorted_rows(mixed_df.select("doc_id")))
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)
    assert counts.keys() == {None, 1, 2} and counts[1] % 2 == 0
    empty_df = documents(spark, [])
    assert (
        collect_sorted_rows(mix_sources(empty_df, compute_sampling_rates(empty_df)))
        == []
    )


def test_query_preserves_row_values_and_approximate_corpus_size(spark, medium_dir):
    rows = read_rows(medium_dir, "documents")
    mixed_rows = [
        row[:5] for row in collect_sorted_rows(queries.source_mix(spark, medium_dir))
    ]
    assert set(mixed_rows) < set(rows) and len(mixed_rows) == pytest.approx(
        len(rows), rel=0.12
    )
