"""Queries that run each corpus operator on a full standard table and summarise the results as counts and digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redloom.llm.bpe import BpeTokenizer, round_trip
from redloom.llm.decontamination import find_contamination
from redloom.llm.hidden_markov import HiddenMarkovModel, TokenBlocks
from redloom.llm.html_extraction import MainTextExtractor
from redloom.llm.language_id import LanguageIdentifier
from redloom.llm.quality_classifier import THRESHOLD, QualityClassifier
from redloom.llm.quality_rules import QualityBaselines, add_text_statistics
from redloom.llm.repeats import find_repeats
from redloom.llm.rows import project
from redloom.llm.simhash import near_duplicate_groups
from redloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from redloom.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from redloom.operators.joins import spread
from redloom.plans.tables import table
from redloom.session import Materializer, interim_tables, scratch_path, stored

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
]


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings, and a digest of the rest."""
    return find_repeats(
        _load_documents(spark, folder).select("doc_id", "text"), min_length=100
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page with payload deduplication, then read the archives back and report each record."""
    archive_path = scratch_path(spark, "web-archives")
    write_archives(table(spark, folder, "pages"), archive_path, min_revisit_bytes=100)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_records(read_index(spark, archive_path))
    record_stats = project(
        records, "record_id", "record_type", "page_id", "refers_to", **payload_cols
    )
    resolved = resolve_revisits(record_stats, list(payload_cols))
    return project(
        resolved,
        "page_id",
        *payload_cols,
        "record_type",
        refers_to=F.col("original_page_id")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        _load_documents(spark, folder), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents (text and label) from training."""
    docs = _load_documents(spark, folder).withColumn("held_out", _fold_id(5) == 0)
    with interim_tables(spark) as store:
        identifier = LanguageIdentifier.fit(docs.filter("NOT held_out"), store=store)
        return identifier.predict(docs).select(
            "doc_id", "held_out", "lang_pred", "score"
        )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    contamination = find_contamination(
        table(spark, folder, "documents"),
        table(spark, folder, "benchmark"),
        window_words=10,
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def page_texts(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Extract each page's main text, using the extractor saved at ``model_path`` or the standard one by default."""
    extractor = (
        MainTextExtractor.load(spark, model_path)
        if model_path
        else MainTextExtractor.standard(spark)
    )
    pages = extractor.extract(spread(table(spark, folder, "pages")))
    return project(
        pages, "page_id", "url", "text", n_chars=F.length("text").cast("long")
    )


def url_verdicts(
    spark: SparkSession, folder: str, banned: DataFrame | None = None
) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to a URL blocklist (by default the ``banned_urls`` table)."""
    banned = table(spark, folder, "banned_urls") if banned is None else banned
    return classify_urls(
        table(spark, folder, "pages").select("page_id", "url"), URL_RULES, banned
    ).drop("url")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and of the decoded text."""
    return token_report(_load_documents(spark, folder)).drop("token_bytes")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one quarter of the documents from training."""
    docs = _load_documents(spark, folder)
    with interim_tables(spark) as store:
        scored = quality_classifier(docs, folder, store).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return project(
        scored,
        "doc_id",
        held_out=_fold_id(4) == 2,
        score=F.col("score"),
        predicted=predicted,
    )


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers within its language and source."""
    docs = _load_documents(spark, folder).select("doc_id", "lang", "source", "text")
    stats_df = stored(add_text_statistics(docs).drop("text"), "text-statistics")
    return (
        QualityBaselines.fit(stats_df).judge(stats_df).drop("lang", "source", "n_lines")
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's likelihood under hidden Markov and unigram models, holding out one seventh from training."""
    docs = _load_documents(spark, folder)
    is_held_out = _fold_id(7) == 2
    with interim_tables(spark) as store:
        train_blocks, test_blocks = (
            TokenBlocks.of(docs.filter(condition), store)
            for condition in (~is_held_out, is_held_out)
        )
        model = HiddenMarkovModel.fit(train_blocks, store=store)
        scores = stored(
            model.score(train_blocks).union(model.score(test_blocks)), "likelihoods"
        )
    extra_cols = {
        "held_out": is_held_out,
        "train_tokens": F.lit(model.chain.train_tokens).cast("long"),
    }
    return scores.withColumns(extra_cols).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_classifier(
    docs: DataFrame, folder: str, store: Materializer = stored
) -> QualityClassifier:
    """Train a quality classifier on ``docs``, using three quarters of the labels in ``folder``."""
    return QualityClassifier.fit(
        docs,
        table(docs.sparkSession, folder, "labels").filter(_fold_id(4) != 2),
        store=store,
    )


def token_report(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Return each document's token count, digests and packed token ids."""
    tokenizer = BpeTokenizer.from_file(tokenizer_path(tokenizer_folder))
    return round_trip(docs, tokenizer).selectExpr(
        "doc_id",
        "length(token_bytes) div 4 AS n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_bytes",
    )


def tokenizer_path(tokenizer_folder: str | None = None) -> str:
    """Return the path of the standard tokenizer. The folder defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(table(spark, folder, "documents"))


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
