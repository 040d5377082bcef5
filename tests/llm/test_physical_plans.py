"""Test properties of the corpus operators' physical plans that matter at scale."""

import re
from contextlib import nullcontext

import pytest

from redloom.llm import bloom, decontamination, queries
from redloom.llm.hidden_markov import HiddenMarkovModel, TokenBlocks
from redloom.llm.simhash import drop_near_duplicates
from redloom.llm.url_filter import classify_urls
from redloom.plans.tables import table
from tests.test_physical_plans import get_shuffled_columns


@pytest.fixture
def plan(capsys, session_settings, monkeypatch):
    """Return a function that renders a DataFrame's physical plan, simulating a many-partition input with auto-broadcast off."""
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(queries, "spread", lambda df: df)

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_decontamination_avoids_python_udfs_and_text_shuffles(
    spark, small_tables, plan, monkeypatch
):
    monkeypatch.setattr(decontamination, "stored", lambda df, purpose: df)
    monkeypatch.setattr(
        decontamination,
        "interim_tables",
        lambda spark: nullcontext(decontamination.stored),
    )
    plan_text = plan(queries.benchmark_overlap(spark, small_tables))
    assert "BroadcastHashJoin LeftSemi" in plan_text and not re.search(
        "Python|Pandas|Arrow|RDD", plan_text
    )
    assert not {"row", "text", "words"} & get_shuffled_columns(plan_text)


@pytest.mark.parametrize(
    "query",
    [queries.document_tokens, queries.document_languages, queries.quality_scores],
)
def test_model_inference_is_single_scan_of_id_and_text(
    spark, small_tables, plan, query
):
    plan_text = plan(query(spark, small_tables))
    assert re.findall("ReadSchema: (.*)", plan_text) == [
        "struct<doc_id:bigint,text:string>"
    ]
    assert "Exchange" not in plan_text and plan_text.count("by_block(") == 1


def test_classify_urls_prunes_html_column_and_avoids_shuffle(spark, small_tables, plan):
    pages = table(spark, small_tables, "pages")
    plan_text = plan(
        classify_urls(pages, [], pages.limit(3)).select("page_id", "verdict")
    )
    assert "html" not in plan_text and not get_shuffled_columns(plan_text)


@pytest.mark.parametrize("stage", ["near copies", "benchmark"])
def test_text_is_shuffled_only_for_bloom_filter_matches(
    spark, medium_tables, plan, monkeypatch, stage
):
    def run_stage():
        docs, benchmark = (
            table(spark, medium_tables, name) for name in ("documents", "benchmark")
        )
        if stage == "near copies":
            return drop_near_duplicates(docs)
        return decontamination.drop_contaminated(docs, benchmark)

    assert not get_shuffled_columns(plan(broadcast_df := run_stage()))
    monkeypatch.setattr(bloom, "FEW_BYTES", 0)
    join_branch, bypass_branch = (
        plan(bloom_df := run_stage()).split("\n\n")[0].split("\n   +- ")
    )
    assert "SortMergeJoin" in join_branch and "Exchange" not in bypass_branch.replace(
        "BroadcastExchange", ""
    )
    assert sorted(bloom_df.collect()) == sorted(broadcast_df.collect())


def test_hidden_markov_model_does_not_shuffle_tokens(spark, small_tables, plan):
    tokens = TokenBlocks.of(table(spark, small_tables, "documents"))
    shuffled_columns = get_shuffled_columns(
        plan(HiddenMarkovModel.fit(tokens, iterations=1).score(tokens))
    )
    assert "counts" in shuffled_columns and "codes" not in shuffled_columns
