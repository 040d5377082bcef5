"""End-to-end tests from documents to tokens. All texts are synthetic, and junk documents are deliberately corrupted."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from redloom.llm.queries import TOKENIZER_FILE
from redloom.session import shared_folder, stored
from tests.llm.corpora import (
    assert_input_columns_preserved,
    to_multiset,
    documents,
    prose,
    add_conflicting_columns,
)

ITEM = prose(1001, 30)
PASSAGE = prose(1002, 60)
LONG = prose(1003, 60_000)

CLEAN_DOCS = [(k, prose(k)) for k in range(60)] + [
    (60, f"{prose(60)} a{PASSAGE}"),
    (61, LONG),
    (None, prose(62)),
]
JUNK_DOCS = [(k, prose(k).replace(" ", "$$$ ")) for k in range(100, 130)] + [
    (130, None),
    (131, ""),
]
DUPLICATE_DOCS = [CLEAN_DOCS[0], (200, CLEAN_DOCS[1][1]), (201, LONG + " one")]
QUOTING = (300, f"{prose(300)} e{PASSAGE}")
EXCERPT = (301, LONG[7000:7600])
LEAKING = (400, f"{prose(400)} {ITEM}")


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(k, 1) for k in range(60)] + [(k, 0) for k in range(100, 125)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([(0, ITEM)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_content(spark, folder):
    docs_df = add_conflicting_columns(
        documents(
            spark, [*CLEAN_DOCS, *JUNK_DOCS, *DUPLICATE_DOCS, QUOTING, EXCERPT, LEAKING]
        )
    )
    trimmed_doc = (300, f"{prose(300)} e")
    extra_docs_by_stage = [
        [*DUPLICATE_DOCS, QUOTING, EXCERPT, LEAKING],
        [QUOTING, EXCERPT, LEAKING],
        [trimmed_doc, LEAKING],
        [trimmed_doc],
    ]
    for (name, stage), extra_docs in zip(
        corpus_pipeline.PIPELINE_STAGES, extra_docs_by_stage
    ):
        output_df = stored(stage(spark, docs_df, folder), name)
        assert output_df.dtypes == docs_df.dtypes
        assert to_multiset(rows := output_df.collect(), "doc_id", "text") == Counter(
            CLEAN_DOCS + extra_docs
        ), name
        assert_input_columns_preserved(rows)
        docs_df = output_df

    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    token_rows = corpus_pipeline.PIPELINE_STAGES[-1][1](
        spark, docs_df, folder
    ).collect()
    expected = {
        doc_id: reference.encode(text, add_special_tokens=False).ids
        for doc_id, text in [*CLEAN_DOCS, trimmed_doc]
    }
    assert {
        row.doc_id: np.frombuffer(row.token_bytes, "<u4").tolist() for row in token_rows
    } == expected


@pytest.mark.parametrize(
    "stage, rows",
    list(enumerate([0, 1, 3, 3, 3])),
    ids=list(dict(corpus_pipeline.PIPELINE_STAGES)),
)
def test_each_stage_handles_null_and_empty_rows(spark, folder, stage, rows):
    docs_df = documents(spark, [(None, None), (None, None), (1, "")], lang=[None] * 3)
    assert (
        len(corpus_pipeline.PIPELINE_STAGES[stage][1](spark, docs_df, folder).collect())
        == rows
    )


def test_empty_input_produces_no_tokens(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_benchmark_change_reruns_only_last_two_stages(spark, folder, capsys):
    def run_job():
        corpus_pipeline.main([folder, f"{folder}/output"])
        return [line.split("\t") for line in capsys.readouterr().out.splitlines()]

    documents(spark, [*CLEAN_DOCS[:5], LEAKING]).write.parquet(
        f"{folder}/documents.parquet"
    )
    before = run_job()
    new_item_df = spark.createDataFrame(
        [(1, CLEAN_DOCS[0][1])], "item_id bigint, text string"
    )
    new_item_df.write.parquet(f"{folder}/benchmark.parquet", mode="append")
    after = run_job()
    assert after[:3] == before[:3]
    assert [[int(stage[2]) for stage in stages] for stages in (before, after)] == [
        [6, 6, 6, 5, 5],
        [6, 6, 6, 4, 4],
    ]


def test_retains_most_high_quality_documents_and_filters_most_junk(
    spark, medium_tables
):
    retained_ids = corpus_pipeline.run(spark, medium_tables).toPandas().doc_id
    labels = spark.read.parquet(f"{medium_tables}/labels.parquet").toPandas()
    retention_rates = labels.doc_id.isin(retained_ids).groupby(labels.quality).mean()
    assert (
        retained_ids.is_unique
        and retention_rates[0] < 0.05
        and retention_rates[1] > 0.85
    )


def test_run_leaves_only_final_output_in_shared_folder(spark, small_tables):
    shared_dir = Path(shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    tokens_df = corpus_pipeline.run(spark, small_tables)
    assert [
        path.name.split("-")[0] for path in set(shared_dir.iterdir()) - existing_paths
    ] == ["bpe_encoding"]
    assert tokens_df.count() > 100
