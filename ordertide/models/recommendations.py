"""Product recommendations based on the purchases of customers in the same cluster.

Clusters (the `taste` column) come from label propagation on the customer-product graph (Raghavan,
Albert and Kumara, 2007). Each product starts in its own cluster. Each customer then takes the label
with the most weight among their products, each product the most common label among its buyers, and
so on. All purchases are used and no step is pairwise, so the cost is linear in the number of purchases.

A product's score for a customer is its number of buyers in the customer's cluster, plus a small
popularity prior. The top k is exact over the whole catalogue: for a customer with n products, it
lies within the first n + k entries of their cluster's ranking and of the best-seller ranking.

Customer and product ids are mapped to numeric surrogate keys once and restored only for the final
top k: purchases are shuffled in every iteration, and the two ids would dominate the row size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from ordertide.functions.numbers import order_count, sum_measures
from ordertide.models.holdout import hold_out_last_week
from ordertide.operators.frequent import hot_keys
from ordertide.operators.joins import fits_broadcast, lookup
from ordertide.operators.keyed import top_per_key
from ordertide.operators.ordered import MIN_HOT_ROWS, running
from ordertide.operators.silver import filter_timestamped_orders
from ordertide.operators.totals import global_aggregate
from ordertide.sources.scratch import materialize
from ordertide.sources.tables import Table

DEFAULT_TOP_K = 5
# Clusters merge with every iteration and would eventually collapse into one.
NUM_ITERATIONS = 3
# Pseudo-count of purchases added to each cluster, distributed by each product's share of all orders.
PRIOR_PURCHASES = 100

_LIST_PIECE = 1000


class Recommender:
    """Label propagation recommender. Input orders must have non-null customer and product ids."""

    def __init__(self, orders: DataFrame):
        surrogate_key = monotonically_increasing_id()
        # Assign surrogate keys in id order so that they break ties the same way as the ids.
        sales = orders.groupBy("product_id").agg(order_count()).orderBy("product_id")
        sales = materialize(sales.withColumn("product", surrogate_key))
        self._products = sales.drop("order_count")
        self._customers = materialize(
            orders.select("customer_id")
            .distinct()
            .withColumn("customer", surrogate_key)
        )
        # Later product and customer tables have the same row counts, so check the broadcast size only once.
        self._few_products, self._few_customers = fits_broadcast(sales), fits_broadcast(
            self._customers
        )

        ids = orders.select("customer_id", "product_id")
        purchases = lookup(
            ids, self._products, ["product_id"], small=self._few_products
        ).drop("product_id")
        purchases = lookup(
            purchases,
            self._customers,
            ["customer_id"],
            typical_rows=ids,
            small=self._few_customers,
        )
        self._purchases = materialize(
            purchases.select("customer", "product").distinct()
        )
        self._busy = {
            key: list(hot_keys(self._purchases, [key], MIN_HOT_ROWS))
            for key in ("customer", "product")
        }

        hashed_sales = sales.select(
            "product", "order_count", pmod(xxhash64("product_id"), 2**20).alias("lot")
        )
        ranked = running(
            hashed_sales,
            [],
            [desc("order_count"), "product"],
            sums={"position": lit(1)},
        )
        prior = (
            PRIOR_PURCHASES
            * col("order_count")
            / global_aggregate(sales, F.sum("order_count"))
        )
        self._best_sellers = materialize(
            ranked.select("position", "product", prior.alias("score"), "lot")
        )
        self._unowned_best_sellers: dict[int, DataFrame] = {}

    def tastes(self, num_iterations: int = NUM_ITERATIONS) -> DataFrame:
        """Return each customer's cluster (`taste`) and distinct product count (`purchases`)."""
        return (
            self._members(num_iterations)
            .join(self._customers, "customer")
            .select("customer_id", "taste", "purchases")
        )

    def recommend(self, top_k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return each customer's `top_k` unpurchased products, ranked in `rank_no`."""
        assignments = self._members(NUM_ITERATIONS)
        purchases = materialize(
            lookup(
                self._purchases, assignments, ["customer"], small=self._few_customers
            )
        )
        buyer_counts = purchases.groupBy("taste", "product").count()
        priors = self._best_sellers.select("product", "score")
        scored = lookup(
            buyer_counts,
            priors,
            ["product"],
            typical_rows=self._purchases,
            small=self._few_products,
        )
        scored = scored.select(
            "taste", "product", (col("count") + col("score")).alias("score")
        )
        rankings = materialize(
            running(
                scored, ["taste"], [desc("score"), "product"], sums={"position": lit(1)}
            )
        )
        candidates = _top_unpurchased_products(
            assignments, purchases, rankings, ["taste"], top_k, fits_broadcast(rankings)
        )
        return self._best(candidates.unionByName(self._new_best_sellers(top_k)), top_k)

    def recommend_best_sellers(self, top_k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the popularity baseline: the most ordered products that each customer has not purchased."""
        return self._best(self._new_best_sellers(top_k), top_k)

    def _members(self, num_iterations: int) -> DataFrame:
        """Run label propagation and return cluster assignments by customer surrogate key."""
        # Hash-based weights make customers who share products tend to pick the same label. Best sellers
        # are down-weighted because everyone buys them, so they would pull all customers into one cluster.
        initial_weight = col("lot") / sqrt("score")
        products = self._best_sellers.select(
            "product", col("position").alias("taste"), initial_weight.alias("weight")
        )
        customers = self._adopt("customer", products, "product", self._few_products)
        for _ in range(num_iterations - 1):
            products = self._adopt(
                "product",
                customers.withColumn("weight", lit(1)),
                "customer",
                self._few_customers,
            )
            customers = self._adopt("customer", products, "product", self._few_products)
        return customers.drop("weight")

    def _adopt(
        self, node_key: str, neighbours: DataFrame, neighbour_key: str, small: bool
    ) -> DataFrame:
        """Assign each node a cluster by weighted vote of its neighbours. The output `weight` is the vote's confidence."""
        # Integer sums are order-independent, which keeps the clusters deterministic.
        neighbour_votes = neighbours.select(
            neighbour_key, "taste", ceil(col("weight") * 1000).alias("votes")
        )
        votes = lookup(
            self._purchases, neighbour_votes, [neighbour_key], small=small
        ).drop(neighbour_key)
        # Most keys need one shuffle. Hot keys, too large for one task, use two with partial aggregation.
        is_hot_key = xxhash64(node_key).isin(self._busy[node_key])
        regular = votes.filter(~is_hot_key).repartition(node_key)
        skewed = votes.filter(is_hot_key)
        return materialize(
            _assign_cluster_by_vote(regular, node_key).unionByName(
                _assign_cluster_by_vote(skewed, node_key)
            )
        )

    def _new_best_sellers(self, top_k: int) -> DataFrame:
        """Return each customer's top unpurchased best sellers, cached because the model and baseline both use them."""
        if top_k not in self._unowned_best_sellers:
            customers = materialize(
                self._purchases.groupBy("customer").agg(count("*").alias("purchases"))
            )
            purchases = materialize(
                lookup(
                    self._purchases, customers, ["customer"], small=self._few_customers
                )
            )
            candidates = _top_unpurchased_products(
                customers, purchases, self._best_sellers, [], top_k, self._few_products
            )
            self._unowned_best_sellers[top_k] = materialize(candidates)
        return self._unowned_best_sellers[top_k]

    def _best(self, candidates: DataFrame, top_k: int) -> DataFrame:
        """Return each customer's `top_k` candidates with their original ids. Duplicates keep the highest score."""
        scores = (
            candidates.repartition("customer")
            .groupBy("customer", "product")
            .agg(F.max("score").alias("score"))
        )
        top_products = top_per_key(
            scores, ["customer"], [desc("score"), "product"], top_k
        )
        # No skew handling is needed, since each customer has only a few rows.
        top_products = materialize(
            top_products.join(self._customers, "customer").select(
                "customer_id", "rank_no", "product"
            )
        )
        with_ids = lookup(
            top_products, self._products, ["product"], small=self._few_products
        )
        return with_ids.select("customer_id", "rank_no", "product_id")


def recommend_products(silver: DataFrame, top_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Train on all orders to date and return each customer's recommendations."""
    return Recommender(
        filter_timestamped_orders(silver, "customer_id", "product_id")
    ).recommend(top_k)


def backtest_recommendations(
    silver: DataFrame, recommendations: Table, scores: Table
) -> None:
    """Hold out the latest week, then write the recommendations and how many customers bought one that week."""
    split = hold_out_last_week(
        filter_timestamped_orders(silver, "customer_id", "product_id")
    )
    model = Recommender(split.training)
    recommendations.replace(model.recommend())
    holdout_purchases = split.held_out.select("customer_id", "product_id").distinct()

    def count_hits(method: str, recommended: DataFrame) -> DataFrame:
        matched = recommended.join(
            holdout_purchases, ["customer_id", "product_id"], "left_semi"
        )
        return matched.agg(
            lit(method).alias("method"), count_distinct("customer_id").alias("hits")
        )

    scores.replace(
        count_hits("model", recommendations.read()).union(
            count_hits("best_sellers", model.recommend_best_sellers())
        )
    )


def _assign_cluster_by_vote(votes: DataFrame, node_key: str) -> DataFrame:
    vote_totals = votes.groupBy(node_key, "taste").agg(
        *sum_measures("votes"), count("*").alias("purchases")
    )
    return vote_totals.groupBy(node_key).agg(
        max_by("taste", struct("votes", xxhash64("taste"))).alias("taste"),
        (F.max("purchases") / (F.sum("purchases") + 1)).alias("weight"),
        *sum_measures("purchases"),
    )


def _top_unpurchased_products(
    customers: DataFrame,
    purchases: DataFrame,
    rankings: DataFrame,
    ranking_keys: Sequence[str],
    top_k: int,
    small: bool,
) -> DataFrame:
    """Return at least the first `top_k` unpurchased products in each customer's ranking, with their scores.

    `purchases` repeats a customer's row for each product they bought. Only the few highly ranked purchases are
    collected, and only the remaining positions between them are looked up.
    """
    max_position = col("purchases") + top_k
    position = col("position")
    ranked = lookup(
        purchases,
        rankings.select(*ranking_keys, "product", "position"),
        [*ranking_keys, "product"],
        "inner",
        small=small,
    )
    # Chunk the positions so that a high-volume customer, such as a reseller, is spread across tasks.
    excluded = ranked.filter(position <= max_position).withColumn(
        "first", position - (position - 1) % _LIST_PIECE
    )
    chunks = (
        customers.withColumn(
            "first", explode(sequence(lit(1), max_position, lit(_LIST_PIECE)))
        )
        .unionByName(excluded, allowMissingColumns=True)
        .groupBy(*customers.columns, "first")
        .agg(collect_list("position").alias("taken"))
    )
    unpurchased = array_except(
        sequence("first", least(max_position, col("first") + _LIST_PIECE - 1)), "taken"
    )
    candidates = materialize(
        chunks.select(
            "customer",
            *ranking_keys,
            explode(F.slice(unpurchased, 1, top_k)).alias("position"),
        )
    )
    entries = rankings.select(*ranking_keys, "position", "product", "score")
    return lookup(
        candidates, entries, [*ranking_keys, "position"], "inner", small=small
    ).select("customer", "product", "score")
