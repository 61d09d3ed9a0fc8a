"""End-to-end pipeline tests on a synthetic corpus with rows for every filter stage to remove."""

import zlib
from itertools import accumulate

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from coverlake.llm.tables import SCHEMAS
from coverlake.llm.tokenizer import default_tokenizer_path
from coverlake.sources.scratch import materialize
from tests.llm.corpus import documents, generate_text, write_corpus
from tests.support import collect_sorted_rows


def test_each_stage_produces_expected_output(spark, tmp_path):
    benchmark_item = generate_text(-1000.5, 30)
    clean = [
        (n, generate_text(n, 400), None, "web" if n % 4 else None) for n in range(40)
    ]
    clean += [(None, generate_text(40)), (41, generate_text(41, 30_000))]
    low_quality = [(n, "CLICK HERE!!! " * n) for n in range(50, 70)] + [
        (70, None),
        (71, ""),
    ]
    duplicates = [
        clean[1],
        (80, clean[2][1].replace(" ", "\n")),
        (81, f"{clean[-1][1]} more"),
    ]
    contaminated = [(90, f"{generate_text(90)} {benchmark_item} {generate_text(91)}")]
    labels = [(row[0], 1) for row in clean] + [(row[0], 0) for row in low_quality]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, benchmark_item)])

    *filters, (_, mix), (_, encode) = corpus_pipeline.STAGES
    docs_df = documents(spark, clean + low_quality + duplicates + contaminated)
    for (_, stage), expected in zip(
        filters, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == list(SCHEMAS["documents"].items())
        assert sorted(str(row[0]) for row in collect_sorted_rows(docs_df)) == sorted(
            str(row[0]) for row in expected
        )

    mixed_df = mix(spark, docs_df, data_dir)
    mixed_rows = mixed_df.collect()
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    ids_by_doc = [
        np.array([*tokenizer.encode(row.text).ids, 2], "<u4") for row in mixed_rows
    ]
    encoded_rows = (
        encode(spark, materialize(mixed_df), data_dir).orderBy("start").collect()
    )
    assert mixed_df.dtypes == docs_df.dtypes and len(set(mixed_rows)) < len(mixed_rows)
    assert encoded_rows == [
        (row.doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for row, token_ids, start in zip(
            mixed_rows, ids_by_doc, accumulate(map(len, ids_by_doc), initial=0)
        )
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
