"""Products to offer to customers who never bought them, by what similar customers buy.

Customers buy many products each, so joining purchases with purchases, or with all products
alike, makes far more rows than there are purchases. While the catalogue is small enough,
each task instead multiplies its customers' purchases, as rows of a matrix, with a matrix
of the catalogue. Larger catalogues are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Likeness is summed in whole units of this size, so a score doesn't depend on the order of rows.
UNITS = 10**14
#: Scores have six decimals.
STEP = 10**8
#: Up to so many products a matrix of all pairs is small (32 MB).
MATRIX_PRODUCTS = 2000
#: Customers whose purchases are multiplied at once.
ROWS = 1024


def _catalogue(purchases: DataFrame, most: int) -> pa.Array | None:
    """The products bought, in order, or None if they are more than ``most``."""
    found = purchases.select("sku").distinct().limit(most + 1).collect()
    return pa.array(sorted((r["sku"] for r in found), key=str.encode), pa.string()) if len(found) <= most else None


def _baskets(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(F.collect_list("sku").alias("skus"))


def _bought(batches: Iterator[pa.RecordBatch], skus: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Customers with a matrix of 1 for each product that they bought, else 0."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            lists = part.column(1)
            rows = np.repeat(np.arange(len(part)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            matrix = np.zeros((len(part), len(skus)))
            matrix[rows, pc.index_in(lists.flatten(), skus).to_numpy(zero_copy_only=False)] = 1
            yield part.column(0), matrix


def _bought_together(purchases: DataFrame, most: int) -> DataFrame:
    """Customers who bought both of two products: sku, other, both, with sku <= other."""
    skus = _catalogue(purchases, most)
    if skus is None:
        left, right = purchases.select("customer_id", "sku"), purchases.select("customer_id", F.col("sku").alias("other"))
        return left.join(right, "customer_id").where("sku <= other").groupBy("sku", "other").agg(F.count("*").alias("both"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((len(skus), len(skus)))
        for _, matrix in _bought(batches, skus):
            both += matrix.T @ matrix
        one, two = np.nonzero(np.triu(both))
        yield pa.record_batch([skus.take(pa.array(one)), skus.take(pa.array(two)), pa.array(both[one, two].astype(np.int64))], ["sku", "other", "both"])

    parts = _baskets(purchases).mapInArrow(counted, "sku string, other string, both long")
    return parts.groupBy("sku", "other").agg(F.sum("both").alias("both"))


def product_likeness(purchases: DataFrame, most_in_matrix: int = MATRIX_PRODUCTS) -> DataFrame:
    """How alike the buyers of two products are: sku, other, likeness (0 to 1).

    ``purchases`` has a row for each customer_id and sku that the customer bought. Likeness is
    the number of customers who bought both, divided by the root of the product of each one's
    buyers. Each product also stands beside itself. The pairs are counted within the tasks
    before they are shuffled, and the result grows with the catalogue, not with the customers.
    """
    buyers = purchases.groupBy("sku").agg(F.count("*").alias("buyers"))
    both = _bought_together(purchases, most_in_matrix)
    counted = both.join(buyers, "sku").join(buyers.toDF("other", "other_buyers"), "other")
    likeness = F.col("both") / F.sqrt(F.col("buyers").cast("double") * F.col("other_buyers"))
    half = counted.select("sku", "other", likeness.alias("likeness"))
    return half.unionByName(half.where("sku != other").select(F.col("other").alias("sku"), F.col("sku").alias("other"), "likeness"))


def _ranked_by_matrix(purchases: DataFrame, toward: DataFrame, skus: pa.Array, most: int) -> DataFrame:
    """The best new products of each customer: customer_id, other, score, rank."""
    cells = toward.select("sku", "other", "units").toArrow()  # at most a row for each pair of a small catalogue
    place = [pc.index_in(cells[c].combine_chunks(), skus).to_numpy(zero_copy_only=False) for c in ("sku", "other")]
    units = np.zeros((len(skus), len(skus)), np.int64)
    units[place[0], place[1]] = cells["units"].to_numpy()
    # Two halves of 24 bits, whose sums a double holds exactly.
    high, low = (units >> 24).astype(float), (units & 0xFFFFFF).astype(float)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, k = len(skus), min(most, len(skus))
        for customers, matrix in _bought(batches, skus):
            total = ((matrix @ high).astype(np.int64) << 24) + (matrix @ low).astype(np.int64)
            steps = np.where(matrix > 0, 0, (total + STEP // 2) // STEP)
            order = steps * n + np.arange(n)[::-1]  # equal scores stand by sku
            first = np.argpartition(-order, k - 1, axis=1)[:, :k]
            first = np.take_along_axis(first, np.argsort(-np.take_along_axis(order, first, 1), axis=1), 1)
            score = np.take_along_axis(steps, first, 1)
            row, rank = np.nonzero(score > 0)
            yield pa.record_batch(
                [customers.take(pa.array(row)), skus.take(pa.array(first[row, rank])), pa.array(score[row, rank] / (UNITS // STEP)), pa.array((rank + 1).astype(np.int32))],
                ["customer_id", "other", "score", "rank"],
            )

    return _baskets(purchases).mapInArrow(best, f"customer_id {purchases.schema['customer_id'].dataType.simpleString()}, other string, score double, rank int")


def _ranked_by_joins(purchases: DataFrame, toward: DataFrame, most: int) -> DataFrame:
    """The same for any number of products.

    A product that the customer has meets itself, so no second join has to take it out.
    """
    scored = purchases.join(toward, "sku").groupBy("customer_id", "other").agg(
        F.sum("units").alias("units"), F.max(F.col("sku") == F.col("other")).alias("own")
    )
    new = scored.where(~F.col("own")).select("customer_id", "other", F.round(F.col("units") / UNITS, 6).alias("score")).where("score > 0")
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "other")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def cross_sell_suggestions(
    purchases: DataFrame, likeness: DataFrame, products: DataFrame, stock: DataFrame, most: int = 5, most_in_matrix: int = MATRIX_PRODUCTS
) -> DataFrame:
    """Up to ``most`` products for each customer, best first.

    A product's score is the sum of its likeness to all that the customer bought. Products that
    the customer has, discontinued ones and those scoring 0 are left out; equal scores stand by
    sku. The newest stock balance is shown but doesn't filter.
    """
    offered = products.where(~F.col("is_discontinued")).select(F.col("sku").alias("other"), "description")
    units = F.round(F.col("likeness") * UNITS).cast("long")
    toward = likeness.join(offered.select("other"), "other").select("sku", "other", units.alias("units"))
    skus = _catalogue(purchases, most_in_matrix)
    ranked = _ranked_by_joins(purchases, toward, most) if skus is None else _ranked_by_matrix(purchases, toward, skus, most)
    balances = stock.select(F.col("sku").alias("other"), "balance")
    return ranked.join(offered, "other").join(balances, "other", "left").select(
        "customer_id", "rank", F.col("other").alias("sku"), "description", "score", "balance"
    )
