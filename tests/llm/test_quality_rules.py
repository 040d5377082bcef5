"""Test text statistics against SQL and robust MCD estimates against a NumPy reference implementation."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from redloom.llm import queries, queries_sql
from redloom.llm.quality_rules import QualityBaselines, add_text_statistics
from redloom.llm.robust import (
    chi_square_limit,
    chi_square_cdf,
    fit_mcd,
    with_mahalanobis_distance,
)
from redloom.plans.tables import table
from redloom.session import stored
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)


def distances(points, centre, scatter):
    return np.einsum(
        "ij,jk,ik->i", points - centre, np.linalg.inv(scatter), points - centre
    )


def reference_mcd(points, floors=(0, 0), prior=None):
    """Return the best raw MCD fit from multi-start C-steps and its reweighted fit. A prior has the weight of 12 rows."""
    n_dims = points.shape[1]
    prior_weight = 12 if prior else 0
    prior_centre, prior_scatter = prior or (0, 0)

    def estimate(weights, share):
        if not weights.any():
            return prior
        mean = np.average(points, 0, weights)
        total_weight = weights.sum() + prior_weight
        sample_cov = consistency(share, n_dims) * np.cov(
            points.T, aweights=weights, bias=True
        ) + np.diag(np.square(floors))
        centre = (weights.sum() * mean + prior_weight * prior_centre) / total_weight
        parts = [
            (weights.sum(), sample_cov, mean - centre),
            (prior_weight, prior_scatter, prior_centre - centre),
        ]
        return (
            centre,
            sum(
                weight * (scatter + np.outer(shift, shift))
                for weight, scatter, shift in parts
            )
            / total_weight,
        )

    fits = []
    for fit in [
        (start, np.diag(np.square(floors) + 1e-9))
        for start in points[:: -(-len(points) // 4)]
    ] + [prior]:
        for _ in range(12 if fit else 0):
            ranks = distances(points, *fit).argsort().argsort()
            fits.append(
                fit := estimate(
                    np.clip(
                        0.75 * (len(points) + prior_weight) - prior_weight - ranks, 0, 1
                    ),
                    0.75,
                )
            )
    best_fit = min(fits[11::12], key=lambda fit: np.linalg.det(fit[1]))
    return best_fit, estimate(
        1.0 * (distances(points, *best_fit) <= cached_chi_square_limit(0.975, n_dims)),
        0.975,
    )


cached_chi_square_limit = cache(chi_square_limit)


@cache
def consistency(share, size):
    return share / chi_square_cdf(cached_chi_square_limit(share, size), size + 2)


def reference_distances(stats_pdf):
    """Return each row's squared Mahalanobis distance, using hierarchical corpus, language and source estimates."""
    words = stats_pdf.n_words
    lines = stats_pdf.n_lines
    ratios = [
        stats_pdf.n_symbols / stats_pdf.word_chars,
        stats_pdf.n_dup_lines / lines,
        stats_pdf.n_repeat_words / words,
    ]
    ratios = np.arcsin(np.sqrt(ratios))
    points = np.column_stack(
        [np.log(words), np.log(stats_pdf.word_chars / words), *ratios]
    )
    floors = np.sqrt(
        np.mean([1 / words, 1 / words, 0.25 / words, 0.25 / lines, 1.5 / words], axis=1)
    )
    corpus_fit = reference_mcd(points, floors)[0]
    result = np.empty(len(stats_pdf))
    lang_fits = {
        lang: reference_mcd(points[idx], floors, corpus_fit)[0]
        for lang, idx in stats_pdf.groupby("lang").indices.items()
    }
    for (lang, _), idx in stats_pdf.groupby(["lang", "source"]).indices.items():
        result[idx] = distances(
            points[idx], *reference_mcd(points[idx], floors, lang_fits[lang])[1]
        )
    return result


def make_corrupted_text(seed):
    """Return synthetic text deliberately corrupted with symbols."""
    return prose(seed).replace(" ", " #$%")


def test_chi_square_limits_match_published_critical_values():
    limits = [chi_square_limit(0.975, dof) for dof in (1, 2, 5)]
    assert limits == pytest.approx([5.024, 7.378, 12.833], abs=1e-3)


@pytest.mark.parametrize("huge", [False, True], ids=["broadcast", "shuffled"])
def test_mcd_is_robust_to_20_percent_outliers(spark, monkeypatch, huge):
    if huge:
        monkeypatch.setattr("redloom.operators.joins.BROADCAST_BYTES", 0)
        monkeypatch.setattr("redloom.operators.joins.ROWS_PER_TASK", 500)
    rng = np.random.default_rng(0)
    distributions = [
        ([0, 0], [[1, 0.9], [0.9, 1]], [4, -4]),
        ([50, -3], [[9, -1], [-1, 0.5]], [55, 4]),
    ]
    groups = [
        np.vstack(
            [
                rng.multivariate_normal(centre, scatter, 1600),
                rng.normal(outlier_centre, 0.3, (400, 2)),
            ]
        )
        for centre, scatter, outlier_centre in distributions
    ]
    columns = {
        "group": np.repeat([0, 1], 2000),
        "vector": np.vstack(groups).tolist(),
        "place": np.arange(4000) % 2000,
    }
    vectors = spark.createDataFrame(pa.table(columns)).repartition(3)
    estimates = fit_mcd(
        vectors.selectExpr("vector", "array(group) AS groups"), floors=[0.01, 0.01]
    )
    for row in estimates.collect():
        centre, scatter = reference_mcd(groups[row.group])[1]
        assert row.centre == pytest.approx(centre, abs=0.02)
        assert np.linalg.inv(np.reshape(row.precision, (2, 2))) == pytest.approx(
            scatter, rel=0.03
        )
    assert (
        with_mahalanobis_distance(vectors, estimates, 2)
        .where("(distance > 25) != (place >= 1600)")
        .count()
        == 0
    )


def test_text_statistics_match_sql_for_edge_case_and_long_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        "a b c x a b c",
        "l\n\nl\n \n \nl\r\nl",
        "<é>\v#*$%&|\x1c!",
    ]
    texts += [
        prose(1, 49),
        prose(1, 50),
        prose(2, 25) + "\n" + prose(2, 25),
        prose(3, 100_000) + " x y z" * 2,
    ]
    documents(spark, texts).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    stats_df = add_text_statistics(table(spark, str(tmp_path), "documents")).drop(
        "text", "n_lines"
    )
    assert_same_rows(stats_df, run_duckdb_query(tmp_path, queries_sql.TEXT_STATISTICS))


def test_documents_are_scored_against_their_group_baseline_for_any_group_size(
    spark, tmp_path
):
    rows = [("en", "code", make_corrupted_text(k % 15), True) for k in range(900)] + [
        ("en", "code", prose(71), False)
    ]
    for size in (1, 2, 5, 49, 50, 4000):
        rows += [("en", f"news {size}", prose(k % 60), True) for k in range(size - 1)]
        rows += [("en", f"news {size}", make_corrupted_text(70), False)]
    rows += [
        ("en", "news 50", None, False),
        ("en", None, make_corrupted_text(72), False),
        ("en", "rare", prose(73), True),
    ]
    rows += [
        ("zz", "en", make_corrupted_text(74), False),
        ("yy", "en", prose(76), True),
    ]
    rows += [(None, None, prose(75), True)] * 20
    langs, sources, texts, _ = zip(*rows)
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts], lang=langs, source=sources)
    )
    docs = docs.selectExpr("*", "'own' AS kept", "1 AS distance", "'x' AS n_words")
    stats_df = stored(add_text_statistics(docs), "measured")
    baselines = QualityBaselines.fit(stats_df)
    actual = baselines.judge(stats_df).collect()
    assert len(actual) == len(rows) and {
        (row.lang, row.source, row.text, row.kept) for row in actual
    } == set(rows)
    assert all((row.distance is None) == row.base_failed for row in actual)
    assert_input_columns_preserved(actual)

    baselines.save(str(tmp_path / "norms"))
    new_docs = documents(
        spark,
        [prose(80), make_corrupted_text(81)] * 2,
        lang=["en", "en", "new", "new"],
        source=["new"] * 4,
    )
    scored_df = QualityBaselines.load(spark, str(tmp_path / "norms")).judge(
        add_text_statistics(new_docs)
    )
    assert [row.kept for row in scored_df.orderBy("doc_id").collect()] == [
        True,
        False,
    ] * 2


def test_fit_mcd_logs_non_convergence(spark, caplog):
    fit_mcd(
        spark.range(50).selectExpr(
            "array(double(id)) AS vector", "array(0L) AS groups"
        ),
        [0.1],
        max_steps=1,
    )
    assert "still changing after 1 steps" in caplog.text


def test_handles_empty_input(spark):
    stats_df = add_text_statistics(documents(spark, [], lang=[], source=[]))
    assert QualityBaselines.fit(stats_df).judge(stats_df).collect() == []


def test_quality_outliers_report_matches_reference_and_keeps_high_quality_documents(
    spark, medium_tables
):
    report = queries.quality_outliers(spark, medium_tables)
    assert_same_rows(
        report.drop("kept", "distance"),
        run_duckdb_query(medium_tables, queries_sql.TEXT_STATISTICS),
    )
    labeled_pdf = report.join(
        table(spark, medium_tables, "labels"), "doc_id"
    ).toPandas()
    keep_rates = labeled_pdf[~labeled_pdf.base_failed].groupby("quality").kept.mean()
    assert (
        not labeled_pdf[labeled_pdf.base_failed].kept.any()
        and keep_rates[0] < 0.05
        and keep_rates[1] > 0.98
    )

    stats_df = add_text_statistics(table(spark, medium_tables, "documents")).where(
        "NOT base_failed"
    )
    scored_pdf = (
        stats_df.drop("text")
        .join(report.select("doc_id", "kept", "distance"), "doc_id")
        .toPandas()
    )
    expected = reference_distances(scored_pdf)
    threshold = chi_square_limit(1 - 1e-8, 5)
    assert np.median(np.abs(np.log(scored_pdf.distance / expected))) < 0.02
    assert (scored_pdf.kept == (expected <= threshold))[
        np.abs(np.log(expected / threshold)) > 0.1
    ].all()
