"""Store and receipt segmentation by category mix: the fraction of lines in each category."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
)

from tillworks.functions.vectors import to_ml_vector
from tillworks.operators.joins import join_lookup
from tillworks.operators.neighbours import nearest_neighbours
from tillworks.operators.ordering import running_totals
from tillworks.operators.tickets import filter_ticket_lines
from tillworks.schemas import TICKET_KEY
from tillworks.scratch import materialize


def category_mixes(
    sales: DataFrame, catalog: DataFrame, keys: Sequence[str], min_lines: int = 1
) -> DataFrame:
    """Return each group's line count in catalogue categories (`lineas`) and sparse `mix` vector."""
    categories = running_totals(
        catalog.select("categoria").distinct(), [], ["categoria"], lit(1)
    )
    category_index = materialize(
        categories.select("categoria", col("preceding").cast("int").alias("axis"))
    )
    indexed_sales = join_lookup(sales, category_index, ["categoria"], TICKET_KEY)

    def to_share(entry: Column) -> Column:
        value = entry["count"] / col("lineas")
        return struct(entry["axis"].alias("axis"), value.alias("value"))

    counts = sort_array(collect_list(struct("axis", "count"))).alias("counts")
    return materialize(
        indexed_sales.groupBy(*keys, "axis")
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("lineas"), counts)
        .filter(col("lineas") >= min_lines)
        .select(*keys, "lineas", transform("counts", to_share).alias("mix"))
    )


def store_mixes(sales: DataFrame, catalog: DataFrame, min_lines: int = 30) -> DataFrame:
    """Return the category mix of each store with enough sales lines for a reliable estimate."""
    return category_mixes(
        sales.filter(isnotnull("tienda_id")), catalog, ["tienda_id"], min_lines
    )


def peer_stores(sales: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Find each store's `k` nearest neighbours by mix, a fairer benchmark than the chain mean."""
    store_vectors = store_mixes(sales, catalog).select(
        col("tienda_id").alias("id"), col("mix").alias("vector")
    )
    peers = nearest_neighbours(store_vectors, k).select(
        "id", "puesto", "neighbour", "distance"
    )
    return peers.toDF("tienda_id", "puesto", "tienda_par", "distancia")


def store_segments(sales: DataFrame, catalog: DataFrame, k: int = 4) -> DataFrame:
    """Cluster stores into `k` segments by category mix."""
    return cluster_mixes(store_mixes(sales, catalog), k, tolerance=1e-6)


def basket_segments(sales: DataFrame, catalog: DataFrame, k: int = 6) -> DataFrame:
    """Cluster all receipts into `k` segments by category mix."""
    return cluster_mixes(
        category_mixes(filter_ticket_lines(sales), catalog, TICKET_KEY),
        k,
        tolerance=1e-3,
    )


def cluster_mixes(
    mixes: DataFrame, k: int, tolerance: float, num_runs: int = 3
) -> DataFrame:
    """Replace `mix` with its k-means cluster, `segmento`, from the best of `num_runs` runs.

    A run converges when no centroid moves by more than `tolerance`. Identical mixes, which are very
    common among short receipts, are deduplicated and weighted by count for training.
    """
    (max_index,) = mixes.agg(F.max(array_max("mix.axis"))).first()
    features = to_ml_vector(col("mix"), (max_index or 0) + 1)
    distinct_mixes = materialize(
        mixes.groupBy("mix").count().withColumn("features", features)
    )
    k = min(k, distinct_mixes.count())
    if k < 2:
        return mixes.drop("mix").withColumn("segmento", lit(0))

    @inheritable_thread_target(mixes.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        # With only k distinct mixes, each initialisation step selects at least one more of them.
        kmeans = KMeans(k=k, seed=seed, initSteps=k - 1, maxIter=100, tol=tolerance)
        return (
            kmeans.setWeightCol("count")
            .setPredictionCol("segmento")
            .fit(distinct_mixes)
        )

    with ThreadPoolExecutor(num_runs) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(num_runs)),
            key=lambda model: model.summary.trainingCost,
        )
    assignments = materialize(
        best_model.transform(distinct_mixes).select("mix", "segmento")
    )
    return join_lookup(mixes, assignments, ["mix"], mixes.columns).drop("mix")
