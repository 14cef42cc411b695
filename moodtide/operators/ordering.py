"""Rankings and running aggregates that avoid sorting an entire large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.sources.workspace import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark pushes the ``row_number`` limit below the shuffle, so each task shuffles only a few rows even for a
    skewed group.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return ranked.filter(F.col(rank_col) <= limit)


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    single_block: bool = False,
) -> DataFrame:
    """Add ``earlier_<column>``, the sum (initially 0) or maximum (initially null) over a group's preceding rows.

    ``block`` must split the sort order into contiguous ranges of bounded size. Each block is aggregated in its own
    window, then combined with the totals of the preceding blocks. ``single_block`` skips the second step, for
    callers whose options guarantee that there is only one block.
    """

    def build_preceding_aggs(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            **{name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in sums},
            **{name: F.max(name).over(window) for name in maxima},
        }

    df = df.withColumn("block", block)
    if not single_block:
        df = materialize(df)
    within_block = df.withColumns(
        {
            f"earlier_{name}": agg
            for name, agg in build_preceding_aggs(
                [*group_cols, "block"], order_cols
            ).items()
        }
    )
    if single_block:
        return within_block.drop("block")

    block_totals = df.groupBy(*group_cols, "block").agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
    preceding_totals = F.struct(
        *(
            agg.alias(name)
            for name, agg in build_preceding_aggs(group_cols, ["block"]).items()
        )
    )
    joined = within_block.join(
        block_totals.select(*group_cols, "block", preceding_totals.alias("carried")),
        [*group_cols, "block"],
    )
    return joined.withColumns(
        {
            **{
                f"earlier_{name}": F.col(f"earlier_{name}") + F.col(f"carried.{name}")
                for name in sums
            },
            **{
                f"earlier_{name}": F.greatest(f"earlier_{name}", f"carried.{name}")
                for name in maxima
            },
        }
    ).drop("block", "carried")
