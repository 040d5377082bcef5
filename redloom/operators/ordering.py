"""Skew-resistant running totals, ranks and medians within groups of any size.

A window function sorts a whole group in one task, and a single file or log may hold a third of all
rows. To avoid this skew, each group is split into *blocks* of consecutive rows, identified by the
``_block`` column. Windows run within each block, and a second window over one summary row per block
propagates state across blocks.

This adds a few stages. Callers that have verified that no group exceeds the block size can pass
``split=False`` to use plain window functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from redloom.functions.expressions import all_of, with_columns, named, quoted
from redloom.session import materialize

BLOCK = "_block"
BLOCK_BITS = 16


def block_id_expr(number: str) -> str:
    """Return a SQL expression for the block ID of an integer that is unique within its group, such as a line number."""
    return f"shiftright({number}, {BLOCK_BITS})"


def exceeds_block_size(rows: DataFrame, number: str) -> bool:
    """Return whether the range of ``number``, unique within each group, exceeds the block size. Reads only that column."""
    min_value, max_value = rows.selectExpr(f"min({number})", f"max({number})").first()
    return min_value is not None and max_value - min_value >= 2**BLOCK_BITS


def has_large_group(rows: DataFrame, group: Sequence[str]) -> bool:
    """Return whether any group's row count exceeds the block size."""
    return (
        not rows.groupBy(*group).count().filter(f"`count` > {2**BLOCK_BITS}").isEmpty()
    )


@dataclass(frozen=True)
class OrderedRows:
    """Window operations over rows ordered within groups. Each operation adds a column to ``rows``."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    # The input rows without derived columns, used to compute block summaries; None if groups are not split.
    blocked: DataFrame | None = None

    @classmethod
    def by_number(
        cls, rows: DataFrame, group: Sequence[str], number: str, split: bool = True
    ) -> Self:
        """Order rows by an integer column that is unique within each group, deriving block IDs from its value."""
        if not split:
            return cls(rows, group, [number])
        # Spark infers this filter for the summary side of the joins. Applying it up front lets both sides share their input.
        non_null_df = rows.filter(
            all_of(f"{quoted(key)} IS NOT NULL" for key in [*group, number])
        )
        blocked_df = with_columns(non_null_df, **{BLOCK: block_id_expr(number)})
        return cls(blocked_df, group, [number], blocked_df)

    @classmethod
    def by_range(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        split: bool = True,
    ) -> Self:
        """Order rows by arbitrary columns, using range partitioning to form blocks of roughly equal size.

        The blocks are materialized so that every step sees the same boundaries.
        """
        if not split:
            return cls(rows, group, order)
        blocked_df = materialize(_assign_range_blocks(rows, group, order))
        return cls(blocked_df, group, order, blocked_df)

    def running_total(
        self, amount: str, name: str, total: str | None = None, per: Sequence[str] = ()
    ) -> Self:
        """Add the inclusive cumulative sum of ``amount`` and, if ``total`` is set, the group total under that name.

        ``per`` lists additional partition columns, each value of which is summed separately.
        """
        group = [*self.group, *per]

        def build_sum_exprs(value: str, order: Sequence[str]) -> dict[str, str]:
            total_exprs = (
                {total: f"sum({value}) OVER (PARTITION BY {_column_list_sql(group)})"}
                if total
                else {}
            )
            return {
                name: f"sum({value}) {_cumulative_window(group, order)}"
            } | total_exprs

        if self.blocked is None:
            return replace(
                self,
                rows=with_columns(self.rows, **build_sum_exprs(amount, self.order)),
            )
        summary_df = with_columns(
            self._summaries(group, f"sum({amount})"),
            **build_sum_exprs("_summary", [BLOCK]),
        )
        block_sum_expr = (
            f"sum({amount}) {_cumulative_window([*group, BLOCK], self.order)}"
        )
        rows = with_columns(
            self.rows.join(summary_df, [*group, BLOCK]),
            **{name: f"{quoted(name)} - _summary + {block_sum_expr}"},
        )
        return replace(self, rows=rows.drop("_summary"))

    def rank(self, name: str, total: str | None = None) -> Self:
        """Add the 1-based row number within each group and, if ``total`` is set, the group size under that name."""
        return self.running_total("1", name, total)

    def next_value(self, name: str) -> Self:
        """Add the next row's value of the first ordering column; null for the last row of a group."""
        order_col = quoted(self.order[0])
        block_keys = [*self.group, BLOCK]
        if self.blocked is None:
            return replace(
                self,
                rows=with_columns(
                    self.rows,
                    **{
                        name: f"lead({order_col}) {_over_clause(self.group, self.order)}"
                    },
                ),
            )
        summary_df = self._summaries(self.group, f"min({order_col})")
        rows = self.rows.join(
            with_columns(
                summary_df,
                _summary=f"lead(_summary) {_over_clause(self.group, [BLOCK])}",
            ),
            block_keys,
        )
        rows = with_columns(
            rows,
            **{
                name: f"coalesce(lead({order_col}) {_over_clause(block_keys, self.order)}, _summary)"
            },
        )
        return replace(self, rows=rows.drop("_summary"))

    def previous_value(self, value: str, name: str) -> Self:
        """Add the previous row's ``value``; null for the first row of a group. ``value`` must be non-null."""
        block_keys = [*self.group, BLOCK]
        if self.blocked is None:
            return replace(
                self,
                rows=with_columns(
                    self.rows,
                    **{name: f"lag({value}) {_over_clause(self.group, self.order)}"},
                ),
            )
        summary_df = self._summaries(
            self.group, f"max_by({value}, struct({_column_list_sql(self.order)}))"
        )
        rows = self.rows.join(
            with_columns(
                summary_df,
                _summary=f"lag(_summary) {_over_clause(self.group, [BLOCK])}",
            ),
            block_keys,
        )
        rows = with_columns(
            rows,
            **{
                name: f"coalesce(lag({value}) {_over_clause(block_keys, self.order)}, _summary)"
            },
        )
        return replace(self, rows=rows.drop("_summary"))

    def carry_forward(self, value: str, name: str) -> Self:
        """Forward-fill the last non-null ``value`` up to and including each row, as in a backward as-of join."""
        last_value_expr = f"last({value}) IGNORE NULLS"
        block_keys = [*self.group, BLOCK]
        if self.blocked is None:
            return replace(
                self,
                rows=with_columns(
                    self.rows,
                    **{
                        name: f"{last_value_expr} {_cumulative_window(self.group, self.order)}"
                    },
                ),
            )
        summary_df = self._summaries(
            self.group,
            f"max_by({value}, nvl2({value}, struct({_column_list_sql(self.order)}), NULL))",
        )
        fill_values_df = with_columns(
            summary_df,
            _summary=f"lag(_summary) IGNORE NULLS {_over_clause(self.group, [BLOCK])}",
        )
        rows = with_columns(
            self.rows,
            **{name: f"{last_value_expr} {_cumulative_window(block_keys, self.order)}"},
        )
        rows = rows.join(
            fill_values_df.filter("_summary IS NOT NULL"), block_keys, "left"
        )
        return replace(
            self,
            rows=with_columns(
                rows, **{name: f"coalesce({quoted(name)}, _summary)"}
            ).drop("_summary"),
        )

    def _summaries(self, group: Sequence[str], agg_expr: str) -> DataFrame:
        return self.blocked.groupBy(*group, BLOCK).agg(*named(_summary=agg_expr))


def max_running_total(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    amount: str,
    name: str,
    split: bool = True,
) -> DataFrame:
    """Return the maximum running total of ``amount`` for each group, with a lower bound of 0."""
    amounts_df = rows.select(*group, *order, *named(_amount=amount))
    if split:
        totals_df = with_columns(
            _assign_range_blocks(amounts_df, group, order),
            _level=f"sum(_amount) {_cumulative_window([*group, BLOCK], order)}",
        )
        summary_df = totals_df.groupBy(*group, BLOCK).agg(
            *named(_sum="sum(_amount)", _highest="max(_level)")
        )
        totals_df = with_columns(
            summary_df,
            _level=f"sum(_sum) {_cumulative_window(group, [BLOCK])} - _sum + _highest",
        )
    else:
        totals_df = with_columns(
            amounts_df, _level=f"sum(_amount) {_cumulative_window(group, order)}"
        )
    return totals_df.groupBy(*group).agg(*named(**{name: "greatest(max(_level), 0)"}))


def exact_median(
    rows: DataFrame, group: Sequence[str], value: str, name: str, split: bool = True
) -> DataFrame:
    """Return the median of each group's non-null values, averaging the middle two for an even count.

    Spark's built-in ``median`` holds all distinct values of a group in one task, so large groups are ranked instead.
    """
    values_df = rows.select(*group, *named(_value=value)).filter("_value IS NOT NULL")
    if not split:
        return values_df.groupBy(*group).agg(*named(**{name: "median(_value)"}))
    counts_df = values_df.groupBy(*group, "_value").agg(*named(_copies="count(*)"))
    ranked_df = (
        OrderedRows.by_range(counts_df, group, ["_value"])
        .running_total("_copies", "_upto", total="_n")
        .rows
    )
    middle_df = ranked_df.filter("2 * _upto >= _n AND 2 * (_upto - _copies) <= _n")
    return middle_df.groupBy(*group).agg(
        *named(**{name: "(min(_value) + max(_value)) / 2"})
    )


def _assign_range_blocks(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return with_columns(
        rows.repartitionByRange(*group, *order), **{BLOCK: "spark_partition_id()"}
    )


def _column_list_sql(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))


def _over_clause(group: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {_column_list_sql(group)} ORDER BY {_column_list_sql(order)} {frame})"


def _cumulative_window(group: Sequence[str], order: Sequence[str]) -> str:
    return _over_clause(
        group, order, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
