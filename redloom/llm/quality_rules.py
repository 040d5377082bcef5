"""Filter low-quality documents without labels, using two fixed rules and per-group outlier detection.

Text statistics vary by language and source, so each (language, source) pair gets its own robust location and
scatter estimate (see ``robust``) over five features. A document is an outlier if its Mahalanobis distance from
that location would be extremely unlikely for a typical document. The smaller a source is, the more its estimate
is shrunk towards its language's; language estimates are likewise shrunk towards the corpus-wide estimate.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redloom.llm.model_files import load_model_parts, save_model_parts
from redloom.llm.robust import chi_square_limit, fit_mcd, with_mahalanobis_distance
from redloom.llm.rows import pack_rows, project, text_or_empty, unpack_rows
from redloom.llm.texts import (
    TokenizedTexts,
    block_udf,
    build_byte_class_table,
    byte_view,
    split_words,
    segment_sums,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]

# Maps each feature (a statistic transformed to be roughly normal) to its sampling variance within one text.
# Symbols are modelled as occurring per word, and repeated words in groups of six (two trigrams).
_FEATURE_VARIANCES = {
    "ln(n_words)": "1 / n_words",
    "ln(word_chars / n_words)": "1 / n_words",
    "asin(sqrt(n_symbols / word_chars))": "1 / (4 * n_words)",
    "asin(sqrt(n_dup_lines / n_lines))": "1 / (4 * n_lines)",
    "asin(sqrt(n_repeat_words / n_words))": "6 / (4 * n_words)",
}

_IS_SYMBOL = build_byte_class_table(0, {SYMBOLS: 1})
_IS_CHAR_START = build_byte_class_table(1, {bytes(range(0x80, 0xC0)): 0})
_NOT_LINE_BREAK = build_byte_class_table(1, {b"\n": 0})


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text, and ``base_failed``, true if it is too short or repetitive.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, and ``n_repeat_words`` counts
    the words covered by a trigram that occurs more than once in the text. ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` counts those that duplicate an earlier line. A null or empty text gets 0 for every
    statistic and fails. Each row is processed independently.
    """
    return_type = f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>"
    stats = block_udf(_compute_statistics, return_type)(
        F.make_valid_utf8(text_or_empty())
    )
    failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return docs.withColumns({name: stats[name] for name in STATISTICS}).withColumn(
        "base_failed", failed
    )


@dataclass(frozen=True)
class QualityBaselines:
    """Location and scatter estimates per (language, source) pair, per language, and for the whole corpus."""

    estimates: DataFrame

    @classmethod
    def fit(cls, stats_df: DataFrame, **options: float) -> Self:
        """Fit on the ``add_text_statistics`` rows that pass the fixed rules. Fitting iterates, so materialize them first.

        A null language or source forms its own group, and duplicate rows are all counted. Each variance is floored at
        the mean sampling variance of these texts. ``options`` are passed to ``fit_mcd``.
        """
        passed_df = stats_df.filter("NOT base_failed")
        std_floors = passed_df.selectExpr(
            *(
                f"sqrt(nvl(avg({variance}), 1))"
                for variance in _FEATURE_VARIANCES.values()
            )
        ).first()
        return cls(
            fit_mcd(
                project(
                    passed_df,
                    vector=_feature_vector(),
                    groups=F.array(*_group_id_columns()),
                ),
                std_floors,
                **options,
            )
        )

    def judge(
        self, stats_df: DataFrame, false_positive_rate: float = 1e-8
    ) -> DataFrame:
        """Add the squared Mahalanobis ``distance``, and ``kept``, true for non-outliers that pass the fixed rules.

        ``false_positive_rate`` is the fraction of normally distributed data that would be rejected; the default is tiny
        because real text has heavier tails. An unseen source or language falls back to its parent group's estimate, as
        an empty group would. ``distance`` is therefore null only if the row fails the fixed rules, or if no training
        row passed them, in which case only the fixed rules apply. Identical rows get identical results, an empty input
        returns no rows, and existing ``distance`` and ``kept`` columns are replaced.
        """
        vector = F.when(~F.col("base_failed"), _feature_vector())
        n_features = len(_FEATURE_VARIANCES)
        groups = _group_id_columns()
        rows = pack_rows(
            stats_df, vector=vector, groups=F.array(*groups), innermost=F.lit(None)
        )
        for level in range(len(groups)):
            rows = with_mahalanobis_distance(
                rows.withColumn("group", F.col("groups")[level]),
                self.estimates,
                n_features,
            )
            rows = rows.withColumn(
                "innermost", F.coalesce("distance", "innermost")
            ).drop("distance")
        is_inlier = F.coalesce(
            F.col("innermost") <= chi_square_limit(1 - false_positive_rate, n_features),
            F.lit(True),
        )
        return unpack_rows(
            rows,
            kept=~F.col("row.base_failed") & is_inlier,
            distance=F.col("innermost"),
        )

    def save(self, path: str) -> None:
        """Save the baselines to a new directory."""
        save_model_parts(self.estimates.sparkSession, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load saved baselines."""
        return cls(**load_model_parts(spark, path))


def _group_id_columns() -> list[Column]:
    """Return a row's group id at each level: corpus, language, and (language, source)."""
    lang, source = (
        [F.col(name).isNull(), F.col(name).cast("string")]
        for name in ("lang", "source")
    )
    return [F.lit(0).cast("long"), F.xxhash64(*lang), F.xxhash64(*lang, *source)]


def _feature_vector() -> Column:
    return F.array(*map(F.expr, _FEATURE_VARIANCES))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = split_words(texts, _NOT_LINE_BREAK)
    data, offsets = byte_view(words.distinct)

    def count_word_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return segment_sums(
            segment_sums(byte_mask.take(data), offsets, np.int64)[words.codes],
            words.offsets,
            np.int64,
        )

    has_word = np.asarray(
        pc.match_substring_regex(lines.distinct, r"[^\x20\x09-\x0D]")
    )[lines.codes]
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(_factorize_pairs(lines.owners, lines.codes), return_index=True)[1]
    ] = False
    columns = [
        words.counts,
        count_word_bytes(_IS_CHAR_START),
        count_word_bytes(_IS_SYMBOL),
        segment_sums(is_duplicate, lines.offsets, np.int64),
        segment_sums(_repeated_trigram_mask(words), words.offsets, np.int64),
        segment_sums(has_word, lines.offsets, np.int64),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _repeated_trigram_mask(words: TokenizedTexts) -> np.ndarray:
    # Codes are unique per (text, word), so a trigram that crosses a text boundary can occur only once.
    codes = _factorize_pairs(words.owners, words.codes)
    trigrams = _factorize_pairs(_factorize_pairs(codes[:-2], codes[1:-1]), codes[2:])
    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    mask = np.zeros(len(codes), dtype=bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct (``first``, ``second``) pair."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
