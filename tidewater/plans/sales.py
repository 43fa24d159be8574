"""Sales over a product hierarchy: ``purchases`` facts and ``products`` nodes listing all ancestors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import hierarchy
from tidewater.session import scratch_path, use_utc
from tidewater.sources.files import table


def purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "purchases")


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "products")


def distinct_sales(df: DataFrame) -> DataFrame:
    """Rows with the same sale_id are copies of one sale: keep one."""
    return df.dropDuplicates(["sale_id"])


def node_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.hierarchy_totals(
        distinct_sales(purchases(spark, base_dir)), products(spark, base_dir), "product", "price"
    )


def write_summary(spark: SparkSession, totals: DataFrame) -> DataFrame:
    """Write per-node totals to a summary table and read them back."""
    path = scratch_path(spark, "hierarchy-summary")
    totals.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def hierarchy_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_summary(spark, node_totals(spark, base_dir))


def hierarchy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    summary = write_summary(spark, node_totals(spark, base_dir))
    nodes = products(spark, base_dir)
    return hierarchy.hierarchy_report(
        nodes, summary, "id", [F.col("name"), F.size("parents").alias("depth")]
    )


def purchases_refunds_by_node(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales (price of zero or more) and refunds (below zero) per node, credited up the hierarchy.

    A total is null when there is nothing to sum. Purchases are summed per product before they fan out
    to its ancestors.
    """
    refund, sale = F.col("price") < 0, F.col("price") >= 0
    per_product = distinct_sales(purchases(spark, base_dir)).groupBy(F.col("product").alias("id")).agg(
        F.count_if(sale).alias("sales"), F.sum(F.when(sale, F.col("price"))).alias("sales_total"),
        F.count_if(refund).alias("refunds"), F.sum(F.when(refund, F.col("price"))).alias("refunds_total"),
    )
    credited = per_product.join(products(spark, base_dir), "id").withColumn(
        "node_id", F.explode(F.concat(F.array("id"), "parents"))
    )
    return credited.groupBy("node_id").agg(
        *[F.sum(c).cast(per_product.schema[c].dataType).alias(c) for c in per_product.columns[1:]]
    )


def nodes_at_depth(spark: SparkSession, base_dir: str, depth: int = 2) -> DataFrame:
    return hierarchy.nodes_at_depth(products(spark, base_dir), depth).select("id", "name", "parents")


def purchases_with_products(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes = products(spark, base_dir).select("id", "name", "parents")
    return hierarchy.join_dimension(purchases(spark, base_dir), nodes, "product", "id").select(
        "sale_id", "product", "price", "sold_at", "name", "parents"
    )


def sale_product_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchases(spark, base_dir).groupBy("product").agg(F.count(F.lit(1)).alias("rows"))


def purchases_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batches that purchases fall into, one per UTC day of sale, with each batch's content.

    Only the one row per day that is left after grouping is put in order to number the batches.
    """
    use_utc(spark)
    days = purchases(spark, base_dir).groupBy(F.to_date("sold_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("price").alias("amount")
    )
    return days.select((F.row_number().over(Window.orderBy("day")) - 1).alias("batch"), "day", "rows", "amount")


def weekly_changes(sales: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node's total per week, its change from the week before and the child that drove the change.

    Sales are summed per product and week before they fan out to the ancestors. Weeks without a sale of a node
    count as 0, from the first to the last week of any sale. The driver is the child that changed most in the
    node's own direction, ties to the smallest id.
    """
    spark = sales.sparkSession
    amount = "decimal(28,2)"
    per_product = sales.where("price is not null").groupBy(
        F.col("product").alias("id"), F.to_date(F.date_trunc("week", "sold_at")).alias("week")
    ).agg(F.sum("price").cast(amount).alias("total"))
    line = F.concat(F.array("id"), F.filter("parents", lambda p: p.isNotNull()))
    path = scratch_path(spark, "weekly-totals")
    per_product.join(nodes.select("id", "parents"), "id").select(F.explode(line).alias("node_id"), "week", "total").groupBy("node_id", "week").agg(
        F.sum("total").cast(amount).alias("total")
    ).write.parquet(path)
    totals = spark.read.parquet(path)
    first, last = totals.agg(F.min("week"), F.max("week")).first()
    weeks = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 7 days"))
    every = totals.select("node_id").distinct().select("node_id", F.explode(weeks).alias("week"))
    filled = every.join(totals, ["node_id", "week"], "left").withColumn("total", F.coalesce("total", F.lit(0).cast(amount)))
    before = F.lag("total").over(Window.partitionBy("node_id").orderBy("week"))
    changes = filled.withColumn("change", (F.col("total") - before).cast(amount)).where("change is not null")
    children = changes.join(nodes.select(F.col("id").alias("node_id"), F.try_element_at("parents", F.lit(-1)).alias("parent")), "node_id")
    drivers = children.where("parent is not null and change != 0").groupBy("parent", "week", (F.col("change") > 0).alias("up")).agg(
        F.min(F.struct((-F.abs("change")).alias("less"), F.col("node_id").alias("driver"), F.col("change").alias("driver_change"))).alias("most")
    ).select(F.col("parent").alias("node_id"), "week", "up", "most.driver", "most.driver_change")
    moved = changes.withColumn("up", F.when(F.col("change") != 0, F.col("change") > 0))
    return moved.join(drivers, ["node_id", "week", "up"], "left").select("node_id", "week", "total", "change", "driver", "driver_change")


def node_sales_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return weekly_changes(distinct_sales(purchases(spark, base_dir)), products(spark, base_dir))


_SALES = "(SELECT DISTINCT ON (sale_id) * FROM purchases)"
_CREDITS = (
    f"SELECT unnest(list_prepend(p.id, p.parents)) AS node_id, s.price FROM {_SALES} s "
    "JOIN products p ON s.product = p.id"
)

# Reference SQL: credited sales and totals per node.
HIERARCHY_TOTALS_SQL = (
    f"SELECT node_id, count(*) AS sales, CAST(sum(price) AS DECIMAL(28,2)) AS total FROM ({_CREDITS}) GROUP BY node_id"
)

# Reference SQL: sales and refunds credited per node.
PURCHASES_REFUNDS_BY_NODE_SQL = (
    "SELECT node_id, count(*) FILTER (price >= 0) AS sales, CAST(sum(price) FILTER (price >= 0) AS DECIMAL(28,2)) AS sales_total, "
    "count(*) FILTER (price < 0) AS refunds, CAST(sum(price) FILTER (price < 0) AS DECIMAL(28,2)) AS refunds_total "
    f"FROM ({_CREDITS}) GROUP BY node_id"
)

# Reference SQL: every node with name, depth and credited total.
HIERARCHY_REPORT_SQL = (
    "SELECT p.id, p.name, CAST(len(p.parents) AS INTEGER) AS depth, t.total FROM products p LEFT JOIN "
    f"(SELECT node_id, CAST(sum(price) AS DECIMAL(28,2)) AS total FROM ({_CREDITS}) GROUP BY node_id) t ON t.node_id = p.id ORDER BY p.id"
)

# Reference SQL: nodes with exactly two ancestors.
NODES_AT_DEPTH_SQL = "SELECT id, name, parents FROM products WHERE len(parents) = 2"

# Reference SQL: purchases of known products with the node's name and ancestry.
PURCHASES_WITH_PRODUCTS_SQL = (
    "SELECT s.sale_id, s.product, s.price, s.sold_at, p.name, p.parents FROM purchases s JOIN products p ON s.product = p.id"
)

# Reference SQL: stored rows per product value.
SALE_PRODUCT_COUNTS_SQL = "SELECT product, count(*) AS rows FROM purchases GROUP BY product"

# Reference SQL: one batch per UTC day of sale.
PURCHASES_REPLAY_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY day) - 1 AS INTEGER) AS batch, day, rows, amount FROM "
    "(SELECT CAST(timezone('UTC', sold_at) AS DATE) AS day, count(*) AS rows, CAST(sum(price) AS DECIMAL(28,2)) AS amount FROM purchases GROUP BY 1)"
)

# Reference SQL: weekly totals per node, their changes and the child that changed most the same way.
NODE_SALES_CHANGES_SQL = (
    "WITH c AS (SELECT unnest(list_prepend(p.id, list_filter(p.parents, lambda x: x IS NOT NULL))) AS node_id, "
    "CAST(date_trunc('week', timezone('UTC', s.sold_at)) AS DATE) AS week, s.price "
    f"FROM {_SALES} s JOIN products p ON s.product = p.id WHERE s.price IS NOT NULL), "
    "w AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM c), "
    "t AS (SELECT n.node_id, w.week, coalesce(sum(c.price), 0) AS total FROM (SELECT DISTINCT node_id FROM c) n CROSS JOIN w "
    "LEFT JOIN c ON c.node_id = n.node_id AND c.week = w.week GROUP BY ALL), "
    "d AS (SELECT *, total - lag(total) OVER (PARTITION BY node_id ORDER BY week) AS change FROM t), "
    "k AS (SELECT d.*, p.parents[-1] AS parent FROM d JOIN products p ON p.id = d.node_id) "
    "SELECT d.node_id, d.week, CAST(d.total AS DECIMAL(28,2)) AS total, CAST(d.change AS DECIMAL(28,2)) AS change, k.node_id AS driver, "
    "CAST(k.change AS DECIMAL(28,2)) AS driver_change FROM d LEFT JOIN k ON k.parent = d.node_id AND k.week = d.week AND sign(k.change) = sign(d.change) "
    "AND d.change <> 0 WHERE d.change IS NOT NULL QUALIFY row_number() OVER (PARTITION BY d.node_id, d.week ORDER BY abs(k.change) DESC, k.node_id) = 1"
)
