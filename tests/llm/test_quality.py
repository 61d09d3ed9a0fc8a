"""Tests for the quality classifier on held-out documents. The low-quality text is synthetic."""

import zlib

import numpy as np
import pytest

from coverlake.llm import attention, queries
from coverlake.llm.quality import drop_low_quality, fit_quality, quality_score
from tests.llm.corpus import documents, make_df, generate_text, read_rows, write_corpus
from tests.support import collect_sorted_rows


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.random((9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    untrained = attention.fit(instances[:0], sizes[:0], labels[:0])
    network = attention.Network(
        *(rng.normal(size=values.shape) / 2 for values in untrained)
    )

    def compute_loss(name, step):
        perturbed = network._replace(**{name: getattr(network, name) + step})
        return -np.log(np.abs(1 - labels - perturbed.score([instances], sizes))).mean()

    for name, grad in network.gradient(instances, sizes, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=grad.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * np.sum(grad * step)
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = collect_sorted_rows(queries.quality_scores(spark, medium_dir))
    labels = {doc_id: quality for doc_id, quality, _ in read_rows(medium_dir, "labels")}
    held_out = {
        doc_id for doc_id, *_ in scores if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert all(row[1:] == (row[0] in held_out, row[2], row[2] >= 0.3) for row in scores)
    is_correct = [
        row[3] == labels[row[0]] for row in scores if row[0] in held_out & labels.keys()
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97

    flipped_labels = [
        (doc_id, 1 - quality if doc_id in held_out else quality)
        for doc_id, quality in labels.items()
    ]
    rows = [row[:2] for row in read_rows(medium_dir, "documents")]
    rescored_df = queries.quality_scores(
        spark, write_corpus(tmp_path, documents=rows, labels=flipped_labels)
    )
    assert np.allclose(
        [row[2] for row in collect_sorted_rows(rescored_df)], [row[2] for row in scores]
    )


def test_attention_detects_single_spam_passage_in_long_text(spark):
    def make_text(seed, num_words):
        spam = "BUY NOW!!! $$$ " * 70 if seed % 2 else ""
        return f"{generate_text(seed, num_words // 2 + seed % 7)} {spam} {generate_text(-seed, num_words // 2)}"

    train_df = documents(spark, [(n, make_text(n, 900)) for n in range(80)])
    model = fit_quality(
        train_df, make_df(spark, "labels", [(n, 1 - n % 2) for n in range(80)])
    )
    held_out_df = documents(spark, [(n, make_text(n, 1800)) for n in range(100, 110)])
    filtered_df = drop_low_quality(held_out_df, model)
    assert filtered_df.columns == held_out_df.columns
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [
        100,
        102,
        104,
        106,
        108,
    ]


def test_scores_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1)),
        (4, generate_text(1)),
        (4, generate_text(1)),
        (5, " \n"),
    ]
    docs_df = documents(spark, [*rows, (6, generate_text(2, 200_000))])
    labels_df = make_df(
        spark, "labels", [(1, 0), (4, 1), (4, 1), (5, None), (None, 1), (6, 1), (9, 7)]
    )
    model = fit_quality(docs_df, labels_df, max_bytes=10_000)
    scores = [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", quality_score(model))
        )
    ]
    assert len(scores) == 7 and all(0 <= score <= 1 for score in scores)
    assert scores[1] == pytest.approx(scores[2]) and scores[0] == pytest.approx(
        scores[3]
    )


def test_handles_empty_training_set(spark):
    model = fit_quality(documents(spark, []), make_df(spark, "labels", []))
    assert collect_sorted_rows(drop_low_quality(documents(spark, []), model)) == []
    assert collect_sorted_rows(
        documents(spark, [(1, "text")]).select(quality_score(model))
    ) == [(0.5,)]
