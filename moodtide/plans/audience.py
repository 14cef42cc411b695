"""Plans for analyzing authors, audiences and the mention graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.graph.communities import find_communities
from moodtide.graph.components import connected_components, reciprocal_edges
from moodtide.graph.pagerank import pagerank
from moodtide.operators import authors, estimates, reposts
from moodtide.options import DEFAULT_SCOPE, Scope
from moodtide.plans.inputs import DataLocation, Inputs
from moodtide.sources.tables import KeyedTable


def relevance_weighted_terms(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Score terms, weighting each post by its author's relevance instead of a constant 1."""
    inputs = Inputs(spark, data_dir)
    return authors.weighted_scores(inputs.tagged(scope), inputs.table("authors"))


def top_authors_per_term(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 5,
) -> DataFrame:
    """Return the most active authors for each term, with their share of its posts and their sentiment."""
    return authors.top_authors(Inputs(spark, data_dir).tagged(scope), limit)


def term_scores_one_vote(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Score terms counting each author once per day, to show how much prolific authors bias the monitor's score."""
    return authors.author_deduplicated_scores(Inputs(spark, data_dir).tagged(scope))


def author_opinion_changes(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count how often authors keep or change their stance on a term between consecutive posts."""
    return authors.opinion_changes(Inputs(spark, data_dir).tagged(scope))


def approx_term_reach(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate the number of distinct authors per term, overall and by stance."""
    return estimates.term_reach(Inputs(spark, data_dir).tagged(scope))


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    work_dir: str | None = None,
) -> DataFrame:
    """Estimate each term's audience over the trailing week from stored daily sketches.

    Sketches for the days in scope are upserted into the work directory. A daily run therefore needs only the latest
    complete UTC days as its scope and does not reread older posts.
    """
    inputs = Inputs(spark, data_dir, work_dir)
    path = f"{inputs.work_dir}/daily_audiences"
    sketch_table = KeyedTable(
        spark, path, estimates.DAILY_AUDIENCE_SCHEMA, key=["term", "post_day"]
    )
    sketch_table.upsert(estimates.daily_audiences(inputs.tagged(scope)))
    return estimates.weekly_reach(sketch_table.read())


def approx_audience_overlap(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    threshold: float = 0.1,
) -> DataFrame:
    """Estimate the overlap in authors between pairs of terms."""
    return estimates.audience_overlap(Inputs(spark, data_dir).tagged(scope), threshold)


def repost_cascades(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Trace reposts to their original post and summarize each cascade's size, speed and sentiment."""
    return reposts.summarize_cascades(Inputs(spark, data_dir).table("posts"), scope)


def mention_edges(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return @mention edges between accounts, with counts and sentiment. Report queries cannot match mentions."""
    return authors.mention_edges(Inputs(spark, data_dir).table("posts"))


def _build_mention_graph(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    return mention_edges(spark, data_dir).selectExpr(
        "from_nick AS src", "to_nick AS dst", "post_count AS weight"
    )


def author_influence(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute each account's influence as its PageRank in the mention graph, scaled to a mean of 1."""
    ranks = pagerank(_build_mention_graph(spark, data_dir), damping, tolerance)
    return ranks.withColumnsRenamed(
        {"name": "nick", "in_degree": "mentioned_by", "rank": "influence"}
    )


def conversation_circles(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Find the connected components of accounts linked by reciprocal mentions."""
    return connected_components(
        reciprocal_edges(_build_mention_graph(spark, data_dir))
    ).select(
        F.col("name").alias("nick"),
        F.col("degree").alias("partners"),
        F.col("group").alias("circle"),
        F.col("group_size").alias("circle_size"),
    )


def author_communities(
    spark: SparkSession, data_dir: DataLocation, *, tolerance: float = 0.005
) -> DataFrame:
    """Cluster all accounts into communities whose members mention each other more often than expected by chance."""
    return find_communities(_build_mention_graph(spark, data_dir), tolerance).select(
        F.col("name").alias("nick"),
        "strength",
        F.col("group").alias("community"),
        F.col("group_size").alias("community_size"),
    )
