"""Turn raw documents into training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their names.
Empty input produces empty output, and texts are never truncated for processing.

To run as a resumable job: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse
import hashlib
import logging
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from redloom.llm.decontamination import drop_contaminated
from redloom.llm.queries import quality_classifier, token_report, tokenizer_path
from redloom.llm.repeats import remove_repeats
from redloom.llm.simhash import drop_near_duplicates
from redloom.llm.stages import CompletedStage, run_stages, table_stamp
from redloom.plans.tables import table, table_path
from redloom.session import (
    build_session,
    interim_tables,
    scratch_scope,
    shared_folder,
    stored,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null and empty texts. Duplicate rows get the same result."""
    with interim_tables(spark) as store:
        return quality_classifier(docs, sf_dir, store).filter(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the smallest id, nulls last. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes after their first occurrence, and drop documents left empty.

    Null and empty texts pass through, null ids sort last, and duplicate rows are not matched against each other.
    """
    return remove_repeats(docs, min_length=100)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a 10-word n-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"), window_words=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's tokens, with hashes of the tokens and the decoded text. Null and empty texts have no tokens."""
    return token_report(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet for the next stage to read.

    Intermediate outputs and their stages' temporary tables are deleted once consumed. Only the final output is kept.
    """
    docs = table(spark, sf_dir, "documents")
    store_final = partial(stored, folder=shared_folder(spark))
    with ExitStack() as cleanup_stack:
        for stage_number, (name, stage) in enumerate(PIPELINE_STAGES, 1):
            with cleanup_stack.pop_all():
                store = (
                    store_final
                    if stage_number == len(PIPELINE_STAGES)
                    else cleanup_stack.enter_context(interim_tables(spark))
                )
                with scratch_scope(spark):
                    docs = store(stage(spark, docs, sf_dir), name)
    return docs


def build_corpus(
    spark: SparkSession, sf_dir: str, output_folder: str
) -> list[CompletedStage]:
    """Like ``run``, but write to a persistent directory and run only the stages that are incomplete or stale."""
    dependency_fingerprints = {
        "quality_classifier": table_stamp(spark, table_path(sf_dir, "labels")),
        "benchmark_decontamination": table_stamp(
            spark, table_path(sf_dir, "benchmark")
        ),
        "bpe_encoding": hashlib.sha256(Path(tokenizer_path()).read_bytes()).hexdigest(),
    }
    return run_stages(
        spark, PIPELINE_STAGES, sf_dir, output_folder, dependency_fingerprints
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Turn raw documents into training tokens, and print each stage's input and output row counts and table path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for the stages' tables; give it again to resume"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("redloom").setLevel(logging.INFO)
    for stage in build_corpus(
        SparkSession.getActiveSession() or build_session("corpus-pipeline"),
        args.tables,
        args.output,
    ):
        print(stage.name, stage.rows_in, stage.rows_out, stage.path, sep="\t")


if __name__ == "__main__":
    main()
