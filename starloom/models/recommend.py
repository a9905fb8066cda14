"""Product recommendations using cluster-based collaborative filtering.

Each best seller defines a preference cluster (the `taste` column). Customers are assigned to the cluster with the
highest affinity to their purchases and are recommended its most popular products. No step builds all product pairs
or scores every product for every customer: the cost is linear in the number of purchases or the catalogue size.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.files import materialize
from starloom.operators.joins import HotKeys, find_hot_keys, salted_join
from starloom.operators.windows import with_row_number
from starloom.session import run_concurrently

# Pseudo-count of average buyers used to smooth product affinities, so that rare products carry little weight.
PRIOR_BUYERS = 20
RANKS_PER_BLOCK = 1024


def _assign_preference_clusters(
    purchases: DataFrame,
    best_sellers: list[str],
    hot_customers: HotKeys,
    hot_products: HotKeys,
) -> DataFrame:
    """Return each customer's cluster (`taste`, an index into best_sellers) and number of purchased products."""
    product = F.col("product_id")
    clusters = range(len(best_sellers))
    ownership_flags = purchases.groupBy("customer_id").agg(
        *(
            F.bool_or(product == best_seller).alias(f"owns_{cluster}")
            for cluster, best_seller in enumerate(best_sellers)
        )
    )
    cooccurrences = materialize(
        salted_join(
            purchases, ownership_flags, ["customer_id"], "inner", hot=hot_customers
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("buyers"),
            *(
                F.count_if(f"owns_{cluster}").alias(f"shared_{cluster}")
                for cluster in clusters
            ),
        ),
        "overlaps",
    )
    base_rates = cooccurrences.agg(
        *(F.sum(f"shared_{cluster}") / F.sum("buyers") for cluster in clusters)
    ).first()

    # Affinity is log lift: the rate at which a product's buyers own the best seller, relative to the base rate.
    affinities = []
    for cluster, base_rate in enumerate(base_rates):
        smoothed_rate = (F.col(f"shared_{cluster}") + PRIOR_BUYERS * base_rate) / (
            F.col("buyers") + PRIOR_BUYERS
        )
        affinities.append(F.log(smoothed_rate / base_rate).alias(f"affinity_{cluster}"))
    scores = F.array(*(F.sum(f"affinity_{cluster}") for cluster in clusters))
    return (
        salted_join(
            purchases,
            cooccurrences.select("product_id", *affinities),
            ["product_id"],
            "inner",
            hot=hot_products,
        )
        .groupBy("customer_id")
        .agg(
            (F.array_position(scores, F.array_max(scores)) - 1)
            .cast("int")
            .alias("taste"),
            F.count("*").alias("owned"),
        )
    )


def _rank_products(
    purchases: DataFrame, customers: DataFrame, hot_customers: HotKeys
) -> DataFrame:
    """Rank all products for each cluster by their buyer count in that cluster, smoothed towards overall popularity."""
    cluster_sizes = dict(customers.groupBy("taste").agg(F.sum("owned")).collect())
    buyer_count = F.count("*")
    scores = []
    for cluster, size in cluster_sizes.items():
        prior = PRIOR_BUYERS * size / sum(cluster_sizes.values())
        score = (
            buyer_count
            * (F.count_if(F.col("taste") == cluster) + prior)
            / (buyer_count + PRIOR_BUYERS)
        )
        scores.append(F.struct(F.lit(cluster).alias("taste"), score.alias("score")))
    scored = (
        salted_join(purchases, customers, ["customer_id"], "inner", hot=hot_customers)
        .groupBy("product_id")
        .agg(F.array(*scores).alias("scores"))
        .select("product_id", F.inline("scores"))
    )
    return with_row_number(scored, ["taste"], [F.desc("score"), "product_id"], "rank")


def recommend_products(
    purchases: DataFrame, top_n: int = 5, num_clusters: int = 16
) -> DataFrame:
    """Return each customer's top N unpurchased products, ranked by `place`, from (customer_id, product_id) pairs."""
    purchases = materialize(
        purchases.select("customer_id", "product_id").distinct(), "purchases"
    )
    product_counts = (
        purchases.groupBy("product_id").count().sort(F.desc("count"), "product_id")
    )
    best_sellers, hot_customers, hot_products = run_concurrently(
        purchases.sparkSession,
        [
            partial(product_counts.take, num_clusters),
            partial(find_hot_keys, purchases, None, ["customer_id"]),
            partial(find_hot_keys, purchases, None, ["product_id"]),
        ],
    )
    if not best_sellers:
        return purchases.select("customer_id", F.lit(1).alias("place"), "product_id")
    customers = materialize(
        _assign_preference_clusters(
            purchases,
            [row.product_id for row in best_sellers],
            hot_customers,
            hot_products,
        ),
        "tastes",
    )
    ranking = _rank_products(purchases, customers, hot_customers)

    # The first owned + top_n ranks always contain enough unpurchased products. Generate them in blocks, so that
    # a customer who owns most of the catalogue is spread over many tasks.
    max_rank = F.col("owned") + top_n
    candidates = (
        customers.withColumn(
            "block", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_BLOCK)))
        )
        .repartition("customer_id", "block")
        .withColumn(
            "rank",
            F.explode(
                F.sequence(
                    "block", F.least(max_rank, F.col("block") + RANKS_PER_BLOCK - 1)
                )
            ),
        )
        .join(ranking, ["taste", "rank"])
        .join(purchases, ["customer_id", "product_id"], "anti")
    )
    # Spark optimises a filter on row_number into a per-task window group limit before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("customer_id").orderBy("rank"))
    return candidates.select(
        "customer_id", row_number.alias("place"), "product_id"
    ).filter(F.col("place") <= top_n)
