"""Recommend the products that a customer is most likely to buy for the first time.

Customers are clustered into taste groups by label propagation on the customer-product graph
(Barber and Clark, "Detecting network communities by propagating labels under constraints", 2009).
The number of groups is inferred from the data. A product's score is its purchase rate in the
customer's group, smoothed toward the global rate for small groups. Every step is linear in the
number of purchases: there are no product pairs and no customer-product cross join.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence, when

from tillhouse.analytics.lines import get_current_lines
from tillhouse.functions.times import timestamp_literal
from tillhouse.learning.evaluation import report_evaluation
from tillhouse.operators.changes import get_top_n_per_key
from tillhouse.operators.joins import denormalize, lookup
from tillhouse.operators.ordered import with_row_number
from tillhouse.operators.skew import HotKeys, find_hot_keys, find_hot_keys_by_column
from tillhouse.session import (
    run_concurrently,
    map_concurrently,
    materialize,
    new_scratch_path,
)
from tillhouse.sources.feeds import Feeds

PURCHASE_KEY = ["customer_id", "product_id"]

# Label propagation has converged when an iteration reassigns at most this fraction of customers.
_CONVERGENCE_THRESHOLD = 0.02
# Smooth each group's purchase rates toward the global rates by adding this many average customers.
_PRIOR_CUSTOMERS = 20
# Subtracted from per-group buyer counts so that a one-off purchase does not outrank a best seller.
_DISCOUNT = 0.5


def taste_groups(bought: DataFrame) -> DataFrame:
    """Assign a ``group`` to each ``customer_id``. Expects materialized, deduplicated purchases."""
    degrees = [
        (bought.groupBy(c).agg(F.count("*").alias(f"{c}_degree")), c)
        for c in PURCHASE_KEY
    ]
    hot_keys = find_hot_keys_by_column(bought, PURCHASE_KEY)
    edges = materialize(
        denormalize(bought, degrees, spread_by=PURCHASE_KEY, hot=hot_keys),
        "purchase-graph",
    )
    num_edges = max(edges.count(), 1)

    # Initialize each product as its own group.
    labelled_edges = edges.withColumns(
        {"group": col("product_id"), "volume": col("product_id_degree")}
    )
    labels = _select_best_groups(labelled_edges, "customer_id", num_edges)
    num_customers = num_reassigned = labels.count()
    # This converges because reassignments never lower modularity and ties go to the lower group id.
    while num_reassigned > _CONVERGENCE_THRESHOLD * num_customers:
        previous_labels = labels
        for src_col, dst_col in (PURCHASE_KEY, PURCHASE_KEY[::-1]):
            labels = _select_best_groups(
                _propagate_labels(edges, labels, src_col, hot_keys[src_col]),
                dst_col,
                num_edges,
            )
        num_reassigned = labels.join(
            previous_labels, ["customer_id", "group"], "left_anti"
        ).count()
    return labels.select("customer_id", "group")


def most_popular(bought: DataFrame, depths: DataFrame, count: int) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products by number of ``buyers``."""
    buyer_counts = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranking = _rank_products(buyer_counts.withColumn("group", lit(0)), "buyers").drop(
        "group"
    )
    candidates = lookup(
        depths, ranking, "position", how="inner", spread_by="customer_id"
    )
    return materialize(
        _select_top_unpurchased(candidates, bought, "buyers", count), "popular"
    )


def recommend(bought: DataFrame, count: int = 10) -> tuple[DataFrame, DataFrame]:
    """Return each customer's top ``count`` unpurchased products by taste group and by popularity.

    For a customer with n purchased products, the best unpurchased ones are in the first
    ``count`` + n positions of the group and global rankings, so truncating there is still exact.
    """
    depths = materialize(_generate_candidate_positions(bought, count), "reading-depths")
    jobs = [partial(taste_groups, bought), partial(most_popular, bought, depths, count)]
    groups, popular = run_concurrently(bought.sparkSession, jobs)
    prior = _PRIOR_CUSTOMERS / max(groups.count(), 1)

    ranking = _rank_products(_compute_group_weights(bought, groups, prior), "weight")
    positions = materialize(
        lookup(depths, groups, "customer_id", spread_by="position"), "readers"
    )
    by_group = lookup(
        positions, ranking, ["group", "position"], how="inner", spread_by="customer_id"
    )
    by_popularity = popular.select(
        *PURCHASE_KEY, (col("buyers") * prior).alias("weight")
    )
    candidates = by_group.select(*PURCHASE_KEY, "weight").unionByName(by_popularity)
    deduplicated = candidates.groupBy(*PURCHASE_KEY).agg(
        F.max("weight").alias("weight")
    )

    group_sizes = groups.groupBy("group").agg(
        (F.count("*") + _PRIOR_CUSTOMERS).alias("size")
    )
    members = lookup(groups, group_sizes, "group", spread_by="customer_id")
    top_products = _select_top_unpurchased(deduplicated, bought, "weight", count).join(
        members, "customer_id"
    )
    score = (col("weight") / col("size")).alias("score")
    return top_products.select("customer_id", "rec_rank", "product_id", score), popular


def product_recommendations(
    spark: SparkSession,
    source: str,
    cutoff: date = date(2026, 9, 1),
    target: str | None = None,
) -> DataFrame:
    """Recommend ten new products per customer, training on purchases before ``cutoff``.

    Writes the number of hits (recommendations purchased later) to ``target/evaluation``, for both
    the model and a popularity baseline.
    """
    lines = get_current_lines(Feeds(spark, source)).dropna(
        subset=[*PURCHASE_KEY, "order_timestamp"]
    )
    is_before_cutoff = F.min("order_timestamp") < timestamp_literal(cutoff)
    first_purchases = materialize(
        lines.groupBy(*PURCHASE_KEY).agg(is_before_cutoff.alias("past")), "purchases"
    )
    recommended, popular = recommend(first_purchases.filter("past").drop("past"))
    recommended = materialize(recommended, "recommendations")

    holdout = first_purchases.filter("NOT past")
    hits = map_concurrently(
        spark, [recommended, popular], lambda df: df.join(holdout, PURCHASE_KEY).count()
    )
    report_evaluation(
        spark, target or new_scratch_path(spark, "recommendations"), "hits", *hits
    )
    return recommended


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, src_col: str, hot: HotKeys
) -> DataFrame:
    """Label each edge with its source node's group and that group's ``volume`` (edge count)."""
    volumes = labels.groupBy("group").agg(F.sum(f"{src_col}_degree").alias("volume"))
    src_labels = lookup(
        labels.select(src_col, "group"), volumes, "group", spread_by=src_col
    )
    return lookup(edges, src_labels, src_col, spread_by=PURCHASE_KEY, hot=hot)


def _select_best_groups(
    labelled_edges: DataFrame, node_col: str, num_edges: int
) -> DataFrame:
    """Select each node's group by highest modularity gain (observed minus expected edges)."""
    degree_col = f"{node_col}_degree"
    edge_counts = labelled_edges.groupBy(
        node_col, degree_col, "group", "volume"
    ).count()
    modularity_gain = col("count") - col(degree_col) * (col("volume") / num_edges)
    best_groups = get_top_n_per_key(
        edge_counts, node_col, [modularity_gain.desc(), "group"], 1, "rank"
    )
    return materialize(
        best_groups.select(node_col, degree_col, "group"), "taste-groups"
    )


def _compute_group_weights(
    bought: DataFrame, groups: DataFrame, prior: float
) -> DataFrame:
    """Compute ``weight`` per group and product: discounted buyers + ``prior`` * global buyers."""
    product_priors = bought.groupBy("product_id").agg(
        (F.count("*") * prior).alias("prior")
    )
    group_purchases = lookup(bought, groups, "customer_id", spread_by="product_id")
    buyer_counts = group_purchases.groupBy("group", "product_id").count()
    hot_keys = find_hot_keys(bought, "product_id")
    weight = (col("count") - _DISCOUNT + col("prior")).alias("weight")
    joined = lookup(
        buyer_counts, product_priors, "product_id", spread_by="group", hot=hot_keys
    )
    return joined.select("group", "product_id", weight)


def _generate_candidate_positions(bought: DataFrame, count: int) -> DataFrame:
    """Generate ``position`` 1 to ``count`` + n for each customer with n purchased products."""
    numbered = with_row_number(bought, "customer_id", "product_id")
    position = col("position")
    positions = sequence(
        when(position == 1, 1).otherwise(position + count), position + count
    )
    return numbered.select("customer_id", explode(positions).alias("position"))


def _rank_products(products: DataFrame, score_col: str) -> DataFrame:
    """Rank each group's products by ``score_col`` descending, breaking ties by lowest id."""
    with_sort_key = materialize(
        products.withColumn("_deficit", -col(score_col)), "measures"
    )
    ranked = with_row_number(with_sort_key, "group", ["_deficit", "product_id"])
    return materialize(ranked.drop("_deficit"), "ranking")


def _select_top_unpurchased(
    candidates: DataFrame, bought: DataFrame, score_col: str, count: int
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased candidates, ranked in ``rec_rank``."""
    unpurchased = candidates.join(bought, PURCHASE_KEY, "left_anti")
    return get_top_n_per_key(
        unpurchased, "customer_id", [desc(score_col), "product_id"], count, "rec_rank"
    )
