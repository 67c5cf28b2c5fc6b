"""Products bought together, and suggestions to customers that follow from them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage
from souq.schemas import REVENUE_STATUSES

# Reported scores are rounded to this many decimals before they are ranked.
_DECIMALS = 6
# Customers are dealt into so many blocks, or more where a block would hold more of what they bought than one task should.
_CROWDS = 8
_BOUGHT_ROWS = 2_000_000
# Rows of partners that one task holds at most, on average.
_PARTNER_ROWS = 4_000_000
# Partners of one product that travel in one row at most.
_LISTED = 1_000


def _baskets(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, basket, buyers``: the different known products of every sold order, in ascending order, and who placed it (nobody or one user)."""
    sold = orders.where(F.col("status").isin(list(REVENUE_STATUSES))).select(F.col("id").alias("order_id"), "user_id")
    lines = items.select("order_id", "product_id").join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    return lines.join(sold, "order_id").groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"), F.collect_set("user_id").alias("buyers"))


def _pairs(baskets: DataFrame) -> DataFrame:
    """``product_a, product_b, orders_together`` for products that share an order, lower id first.

    One product is unfolded after the other, so a large order never holds its
    pairs in one row.
    """
    first = baskets.select("basket", F.posexplode("basket").alias("place", "product_a"))
    rest = F.slice("basket", F.col("place") + 2, F.size("basket"))
    return first.select("product_a", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))


def _orders_with(baskets: DataFrame) -> DataFrame:
    return baskets.select(F.explode("basket").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("orders"))


def bought_together(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products that one sold order contains, with its lift over chance.

    Lines whose product is gone are left out, and a product counts once in an
    order.  ``lift`` is above 1 for products that are bought together more
    often than their own popularity explains.
    """
    baskets = _baskets(orders, items, products)
    single = _orders_with(baskets)
    everything = baskets.agg(F.count("*").alias("_all"))  # one row
    counted = _pairs(baskets).join(single.toDF("product_a", "orders_a"), "product_a").join(single.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.join(F.broadcast(everything)).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def _partners(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """``product_id, other, share``: the share of a product's orders that also hold ``other``, a product on sale."""
    side = lambda product, other: F.struct(F.col(product).alias("product_id"), F.col(other).alias("other"))
    both = F.inline(F.array(side("product_a", "product_b"), side("product_b", "product_a")))
    on_sale = products.where("is_active AND stock > 0").select(F.col("id").alias("other"))
    shares = _pairs(baskets).select("orders_together", both).join(on_sale, "other", "left_semi").join(_orders_with(baskets), "product_id")
    return shares.select("product_id", "other", (F.col("orders_together") / F.col("orders")).alias("share"))


def _listed(partners: DataFrame) -> DataFrame:
    """``product_id, shelf, page, others, shares``: what a product has on a shelf, the closest partners on the first page."""
    place = F.row_number().over(Window.partitionBy("product_id", "shelf").orderBy(F.desc("share"), "other"))
    pages = partners.withColumn("page", F.floor((place - 1) / _LISTED)).groupBy("product_id", "shelf", "page")
    listed = pages.agg(F.sort_array(F.collect_list(F.struct("share", "other")), asc=False).alias("partners"))
    return listed.select("product_id", "shelf", "page", F.col("partners.other").alias("others"), F.col("partners.share").alias("shares"))


def _best_of_block(bought: pd.DataFrame, partners: pd.DataFrame, top: int, probe: int, widest: int) -> pd.DataFrame:
    """``user_id, other, score``: what suits some customers best among some of the products on sale."""
    partners, bought = partners.sort_values(["product_id", "page"]), bought.sort_values("user_id")
    others, other = np.unique(np.concatenate([np.empty(0, int), *partners["others"]]), return_inverse=True)
    share = np.concatenate([np.empty(0), *partners["shares"]])
    products, first_pages = np.unique(partners["product_id"].to_numpy(), return_index=True)
    starts = np.cumsum([0, *map(len, partners["others"])])[first_pages]
    ends = np.append(starts[1:], len(share))
    # One place more than there are products takes what isn't among them.
    size = len(others) + 1
    wide = {p: np.bincount(other[starts[p] : ends[p]], share[starts[p] : ends[p]], size) for p in np.flatnonzero(ends - starts > size // 8)}
    known = pd.Index(products).get_indexer(bought["product_id"])
    owned = pd.Index(others).get_indexer(bought["product_id"])
    users, firsts = np.unique(bought["user_id"].to_numpy(), return_index=True)

    found, scores = [], np.empty(size)
    for user, first, last in zip(users, firsts, np.append(firsts[1:], len(bought))):
        scores.fill(0)
        basket = [p for p in known[first:last] if p >= 0]
        for p in basket:
            if p in wide:
                scores += wide[p]
            else:
                scores[other[starts[p] : ends[p]]] += share[starts[p] : ends[p]]
        scores[owned[first:last]] = 0
        certain = 0.0
        if basket and last - first <= widest:
            close = scores[np.unique(np.concatenate([other[starts[p] : min(ends[p], starts[p] + probe)] for p in basket]))]
            certain = np.partition(close, -top)[-top] if len(close) >= top else 0.0
        # Rounding may lift a score by half a unit and lower the certain one by as much.
        picks = np.flatnonzero(scores >= max(certain - 2 * 10.0**-_DECIMALS, 10.0**-_DECIMALS / 4))
        picks = picks[np.lexsort((picks, -np.floor(scores[picks] * 10**_DECIMALS + 0.5)))[:top]]
        found.append((np.full(len(picks), user), others[picks], scores[picks]))
    columns = [np.concatenate(column) for column in zip(*found)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(["user_id", "other", "score"], columns)))


def suggest_products(orders: DataFrame, items: DataFrame, products: DataFrame, users: DataFrame, *, top: int = 10, probe: int = 20, widest: int = 1_000) -> DataFrame:
    """The ``top`` products on sale that go best with what each customer bought: ``user_id, position, product_id, score``.

    A product scores, for every different product the customer bought, the
    share of that product's orders that also hold it.  Products the customer
    has bought are left out; equal scores go by ascending id.

    Popular products have partners all over the catalog, so a row for every
    customer and partner would outgrow the tables by far.  Instead, blocks of
    customers meet blocks of products on sale, and only the ``top`` of each
    customer leave a block.  The ``probe`` closest partners of each product
    give a customer a score that ``top`` products reach for certain, so
    only products that reach it too are ranked.  Customers who bought more than
    ``widest`` products do without that bound; neither number changes the result.
    """
    baskets = cut_lineage(_baskets(orders, items, products))
    partners = cut_lineage(_partners(baskets, products))
    lines = baskets.select(F.explode("buyers").alias("user_id"), "basket").select("user_id", F.explode("basket").alias("product_id"))
    per_user = lines.groupBy("user_id").agg(F.collect_set("product_id").alias("products")).join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    bought = cut_lineage(per_user.select("user_id", F.explode("products").alias("product_id")))

    n = bought.count()
    crowds = max(1, min(_CROWDS, n // 10_000), n // _BOUGHT_ROWS)
    shelves = 1 + partners.count() // _PARTNER_ROWS
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = lambda key, blocks: F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    dealt = lambda rows, crowd, shelf: rows.withColumn("crowd", crowd).withColumn("shelf", shelf).repartition(4 * crowds * shelves, "crowd", "shelf").groupBy("crowd", "shelf")
    # Every crowd gets a copy of all partners, so they travel in lists.
    listed = _listed(partners.withColumn("shelf", block("other", shelves)))
    best_of_block = lambda bought, partners: _best_of_block(bought, partners, top, probe, widest)
    met = dealt(bought, block("user_id", crowds), every(shelves)).cogroup(dealt(listed, every(crowds), F.col("shelf")))
    scored = met.applyInPandas(best_of_block, "user_id long, other long, score double")

    ranked = scored.withColumn("score", F.round("score", _DECIMALS)).where("score > 0")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "other")
    ranked = ranked.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    return ranked.select("user_id", "position", F.col("other").alias("product_id"), "score")


BOUGHT_TOGETHER_SQL = """
WITH l AS (
  SELECT DISTINCT i.order_id, i.product_id AS p FROM order_items i
  WHERE i.product_id IN (SELECT id FROM shop_products)
    AND i.order_id IN (SELECT id FROM shop_orders WHERE status IN ('confirmed','processing','shipped','delivered'))),
c AS (SELECT p, count(*) AS n FROM l GROUP BY p),
t AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS n FROM l a JOIN l b ON a.order_id = b.order_id AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, t.n AS orders_together, ca.n AS orders_a, cb.n AS orders_b,
  t.n * (SELECT count(DISTINCT order_id) FROM l) / (ca.n * cb.n) AS lift
FROM t JOIN c ca ON ca.p = product_a JOIN c cb ON cb.p = product_b
"""

SUGGEST_PRODUCTS_SQL = """
WITH l AS (
  SELECT DISTINCT o.id AS order_id, o.user_id, i.product_id AS p FROM order_items i JOIN shop_orders o ON o.id = i.order_id
  WHERE o.status IN ('confirmed','processing','shipped','delivered') AND i.product_id IN (SELECT id FROM shop_products)),
c AS (SELECT p, count(*) AS n FROM l GROUP BY p),
t AS (SELECT a.p, b.p AS other, count(*) AS n FROM l a JOIN l b ON a.order_id = b.order_id AND a.p <> b.p GROUP BY 1, 2),
u AS (SELECT DISTINCT user_id, p FROM l WHERE user_id IN (SELECT id FROM shop_users)),
s AS (
  SELECT u.user_id, t.other AS product_id, round(sum(t.n / c.n), 6) AS score
  FROM u JOIN t ON t.p = u.p JOIN c ON c.p = u.p JOIN shop_products s ON s.id = t.other AND s.is_active AND s.stock > 0
  WHERE NOT EXISTS (SELECT 1 FROM u v WHERE v.user_id = u.user_id AND v.p = t.other) GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INT) AS position, product_id, score
FROM s WHERE score > 0 QUALIFY position <= 10
"""
