"""Product recommendations learned from product page views (implicit-feedback matrix factorisation).

Alternating least squares gives each client and each product a short vector; a client is recommended the products
whose vectors fit best among those not yet viewed. No pairs of products or clients are ever formed, so one client
with very many views costs no more than its views.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import with_one_row
from ..workspace import materialized

#: Length of the vectors, rounds of fitting, confidence in repeated views and damping.
RANK, ROUNDS, ALPHA, REG = 16, 8, 5.0, 1.0
#: Weight of a product's popularity beside a client's own taste.
POPULARITY = 0.3
#: Products that are scored at once; their vectors go to all tasks (64 bytes a product).
BLOCK = 100_000
#: Scores that a task holds at once (8 bytes each, and as much again to choose the best).
SCORES = 500_000
PRODUCT_PATH = "^/products/([0-9]+)$"


def product_views(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """``ip, product, views`` of successful product page requests; clients labelled as bots are left out."""
    product = F.regexp_extract(F.substring_index("endpoint", "?", 1), PRODUCT_PATH, 1)
    seen = requests.where("status < 400").select("ip", product.alias("product")).where("product != ''")
    per_pair = seen.groupBy("ip", "product").agg(F.count(F.lit(1)).alias("views"))
    return per_pair.join(labels.where("is_bot").select("ip"), "ip", "left_anti")


def _number(column: str):
    """A stable 31-bit number for a text, as the factorisation wants. Texts that share one share a vector, no more."""
    return F.pmod(F.xxhash64(column), F.lit(2**31 - 1)).cast("int")


def _best(products: np.ndarray, vectors: np.ndarray, n: int):
    """The ``n`` best unseen products of each client, from one block of products.

    A task holds at most ``SCORES`` scores at a time, whatever the number of clients and of their views.
    """
    names, opposite = pa.array(products, pa.string()), -vectors.T

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, k = max(1, SCORES // len(names)), min(n, len(names))
        for batch in batches:
            seen = batch.column("seen")
            places = pc.fill_null(pc.index_in(seen.flatten(), value_set=names), -1).to_numpy()
            ends = np.cumsum(np.append(0, pc.list_value_length(seen).to_numpy()))
            for lo in range(0, batch.num_rows, step):
                part = batch.slice(lo, step)
                own = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)
                low = own.astype(np.float64) @ opposite
                at = ends[lo : lo + part.num_rows + 1]
                row, place = np.repeat(np.arange(part.num_rows), np.diff(at)), places[at[0] : at[-1]]
                low[row[place >= 0], place[place >= 0]] = np.inf
                top = np.argpartition(low, k - 1, axis=1)[:, :k]
                found = -np.take_along_axis(low, top, 1)
                who, which = np.nonzero(np.isfinite(found))
                yield pa.RecordBatch.from_arrays(
                    [part.column("ip").take(pa.array(who)), names.take(pa.array(top[who, which])), pa.array(found[who, which])],
                    ["ip", "product", "score"],
                )

    return score


def recommend(views: DataFrame, n: int = 10, seed: int = 5) -> DataFrame:
    """``ip, rank, product, score``: for every client of ``views`` the ``n`` best products it has not viewed, or all there are."""
    spark = views.sparkSession
    numbered = materialized(views.select("ip", "product", F.log1p("views").alias("weight"), _number("ip").alias("client_no"), _number("product").alias("product_no")))
    if numbered.isEmpty():
        return spark.createDataFrame([], "ip string, rank int, product string, score double")
    model = ALS(
        rank=RANK, maxIter=ROUNDS, implicitPrefs=True, alpha=ALPHA, regParam=REG, seed=seed,
        userCol="client_no", itemCol="product_no", ratingCol="weight",
    ).fit(numbered)
    # One more dimension, in which all clients are alike, holds how popular a product is.
    popular = numbered.groupBy("product", "product_no").agg((F.log1p(F.count(F.lit(1))) * POPULARITY).cast("float").alias("popular"))
    products = popular.join(model.itemFactors, F.col("product_no") == F.col("id")).select("product", F.array_append("features", F.col("popular")).alias("features"))
    clients = numbered.groupBy("ip", "client_no").agg(F.collect_list("product").alias("seen"))
    clients = materialized(clients.join(model.userFactors, F.col("client_no") == F.col("id")).select("ip", "seen", F.array_append("features", F.lit(1.0).cast("float")).alias("vector")))
    blocks = -(-products.count() // BLOCK)
    found = None
    for block in range(blocks):
        one = products.where(F.pmod(F.xxhash64("product"), F.lit(blocks)) == block).orderBy("product").toPandas()
        if len(one):
            score = _best(one["product"].to_numpy(object), np.stack(one["features"].to_numpy()).astype(np.float64), n)
            part = clients.mapInArrow(score, "ip string, product string, score double")
            found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("ip").orderBy(F.col("score").desc(), "product")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("ip", "rank", "product", "score")


def hit_rates(views: DataFrame, n: int = 10) -> DataFrame:
    """One row: ``clients`` with a held-out view, the share whose held-out product is among their ``n``
    recommendations (``hit_rate``), and among the ``n`` most viewed products (``popular_hit_rate``).

    One product of every client with two or more is held out, chosen by hash.
    """
    chosen = F.row_number().over(Window.partitionBy("ip").orderBy(F.xxhash64("product", "ip")))
    marked = materialized(views.withColumns({"order": chosen, "products": F.count(F.lit(1)).over(Window.partitionBy("ip"))}))
    held = marked.where("order = 1 AND products > 1").select("ip", "product")
    known = marked.where("order > 1 OR products = 1").select("ip", "product", "views")
    hits = held.join(recommend(known, n).select("ip", "product", F.lit(1.0).alias("hit")), ["ip", "product"], "left")
    top = known.groupBy("product").agg(F.count(F.lit(1)).alias("c")).orderBy(F.desc("c"), "product").limit(n)
    popular = held.join(F.broadcast(top.select("product")), "product", "left_semi").agg(F.count(F.lit(1)).alias("popular"))
    rates = hits.agg(F.count(F.lit(1)).alias("clients"), F.avg(F.coalesce("hit", F.lit(0.0))).alias("hit_rate"))
    return with_one_row(rates, popular).select("clients", "hit_rate", (F.col("popular") / F.col("clients")).alias("popular_hit_rate"))
