"""Data-catalog operators over ``data_products`` and ``load_jobs``.

Products list the tables they own; loads write one target table each.  Lineage
questions join product table entries to load targets.  Loads are reduced to one
row per target before any join, so a target written by many loads (or listed
by many products) never multiplies into product-by-load pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import anti_join

MAX_CRITICAL_SLA = 4
DEFAULT_SCHEDULE = "daily"
DEFAULT_CATALOG = "catalog"
LOADED_LAYERS = ("silver.", "gold.")


def is_critical(sla_hours: str = "sla_hours", max_sla: int = MAX_CRITICAL_SLA):
    """Freshness promise set and at most ``max_sla`` hours (zero and negatives count)."""
    return F.col(sla_hours).isNotNull() & (F.col(sla_hours) <= max_sla)


def critical_products(products: DataFrame, max_sla: int = MAX_CRITICAL_SLA) -> DataFrame:
    """Products whose SLA is set and at most ``max_sla`` hours."""
    return products.filter(is_critical("sla_hours", max_sla))


def resolve_load_jobs(load_jobs: DataFrame, catalog: str = DEFAULT_CATALOG) -> DataFrame:
    """Default a missing schedule to daily and missing tags to an empty list; qualify targets."""
    return load_jobs.select(
        "name", "source", "target",
        F.coalesce("schedule", F.lit(DEFAULT_SCHEDULE)).alias("schedule"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        F.concat(F.lit(f"{catalog}."), F.col("target")).alias("full_target"))


def product_entries(products: DataFrame) -> DataFrame:
    """One row per product and distinct entry of its tables list."""
    return products.select("name", F.explode(F.array_distinct("tables")).alias("table_name"))


def loads_per_target(load_jobs: DataFrame) -> DataFrame:
    """Each target with its number of loads and their sorted names."""
    return (load_jobs.groupBy(F.col("target").alias("table_name"))
            .agg(F.count(F.lit(1)).alias("load_count"),
                 F.array_sort(F.collect_list("name")).alias("loads")))


def product_table_lineage(products: DataFrame, load_jobs: DataFrame) -> DataFrame:
    """For each product table entry, the loads that write it (sorted), and how many."""
    return (product_entries(products)
            .join(loads_per_target(load_jobs), "table_name", "left")
            .select("name", "table_name",
                    F.coalesce("load_count", F.lit(0).cast("long")).alias("load_count"),
                    F.coalesce("loads", F.array().cast("array<string>")).alias("loads")))


def orphan_load_targets(products: DataFrame, load_jobs: DataFrame) -> DataFrame:
    """Load targets that no product lists, with how many loads write each."""
    counts = load_jobs.groupBy("target").agg(F.count(F.lit(1)).alias("load_count"))
    listed = product_entries(products).select(F.col("table_name").alias("target")).distinct()
    return anti_join(counts, listed, "target")


def owner_sla_summary(products: DataFrame) -> DataFrame:
    """Per owner: products, critical products, tightest SLA and total table entries."""
    return (products.groupBy("owner")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.count_if(is_critical()).alias("critical_products"),
                 F.min("sla_hours").alias("min_sla"),
                 F.sum(F.size("tables")).cast("long").alias("table_entries")))


def critical_products_without_loads(products: DataFrame, load_jobs: DataFrame,
                                    max_sla: int = MAX_CRITICAL_SLA) -> DataFrame:
    """Critical products listing a silver or gold table that no load writes."""
    critical = critical_products(products, max_sla)
    entries = (critical.select("name", F.explode(F.array_distinct("tables")).alias("entry"))
               .filter(F.col("entry").startswith(LOADED_LAYERS[0])
                       | F.col("entry").startswith(LOADED_LAYERS[1])))
    targets = load_jobs.select(F.col("target").alias("entry")).distinct()
    unloaded = (anti_join(entries, targets, "entry")
                .groupBy("name").agg(F.array_sort(F.collect_set("entry")).alias("unloaded_tables")))
    return (critical.select("name", "owner", "sla_hours")
            .join(unloaded, "name")
            .select("name", "owner", "sla_hours", "unloaded_tables"))


def load_target_layers(products: DataFrame, load_jobs: DataFrame) -> DataFrame:
    """Per layer of load targets (the text before the first '.'), targets, loads and products.

    ``products_listing`` counts products whose tables list at least one of the
    layer's load targets.  Loads are reduced to one row per target before the
    join with product entries.
    """
    targets = (load_jobs.groupBy("target").agg(F.count(F.lit(1)).alias("loads"))
               .withColumn("layer", F.substring_index("target", ".", 1)))
    listing = (product_entries(products).join(
        targets.select(F.col("target").alias("table_name"), "layer"), "table_name")
        .groupBy("layer").agg(F.count_distinct("name").alias("products_listing")))
    per_layer = targets.groupBy("layer").agg(F.count(F.lit(1)).alias("targets"),
                                             F.sum("loads").alias("loads"))
    return (per_layer.join(listing, "layer", "left")
            .select("layer", "targets", "loads",
                    F.coalesce("products_listing", F.lit(0).cast("long"))
                    .alias("products_listing")))


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

CRITICAL_PRODUCTS_SQL = """
SELECT * FROM data_products WHERE sla_hours IS NOT NULL AND sla_hours <= 4
"""

RESOLVE_LOAD_JOBS_SQL = """
SELECT name, source, target, COALESCE(schedule, 'daily') AS schedule,
  COALESCE(tags, []::VARCHAR[]) AS tags, 'catalog.' || target AS full_target
FROM load_jobs
"""

PRODUCT_TABLE_LINEAGE_SQL = """
WITH entries AS (SELECT DISTINCT name, unnest(tables) AS table_name FROM data_products)
SELECT e.name, e.table_name, COUNT(l.name) AS load_count,
  COALESCE(list_sort(list(l.name) FILTER (WHERE l.name IS NOT NULL)), []::VARCHAR[]) AS loads
FROM entries e LEFT JOIN load_jobs l ON l.target = e.table_name
GROUP BY e.name, e.table_name
"""

ORPHAN_LOAD_TARGETS_SQL = """
SELECT target, COUNT(*) AS load_count FROM load_jobs l
WHERE NOT EXISTS (SELECT 1 FROM data_products p WHERE list_contains(p.tables, l.target))
GROUP BY target
"""

OWNER_SLA_SUMMARY_SQL = """
SELECT owner, COUNT(*) AS products,
  COUNT(*) FILTER (WHERE sla_hours IS NOT NULL AND sla_hours <= 4) AS critical_products,
  MIN(sla_hours) AS min_sla, CAST(SUM(len(tables)) AS BIGINT) AS table_entries
FROM data_products GROUP BY owner
"""

CRITICAL_PRODUCTS_WITHOUT_LOADS_SQL = """
WITH critical AS (SELECT * FROM data_products WHERE sla_hours IS NOT NULL AND sla_hours <= 4),
entries AS (SELECT DISTINCT name, unnest(tables) AS entry FROM critical),
unloaded AS (
  SELECT name, list_sort(list(entry)) AS unloaded_tables FROM entries
  WHERE (starts_with(entry, 'silver.') OR starts_with(entry, 'gold.'))
    AND entry NOT IN (SELECT target FROM load_jobs)
  GROUP BY name)
SELECT c.name, c.owner, c.sla_hours, u.unloaded_tables
FROM critical c JOIN unloaded u ON c.name = u.name
"""

LOAD_TARGET_LAYERS_SQL = """
WITH targets AS (
  SELECT target, split_part(target, '.', 1) AS layer, COUNT(*) AS loads
  FROM load_jobs GROUP BY target),
entries AS (SELECT DISTINCT name, unnest(tables) AS table_name FROM data_products),
listing AS (
  SELECT t.layer, COUNT(DISTINCT e.name) AS products_listing
  FROM entries e JOIN targets t ON e.table_name = t.target GROUP BY t.layer)
SELECT t.layer, COUNT(*) AS targets, CAST(SUM(t.loads) AS BIGINT) AS loads,
  COALESCE(MAX(l.products_listing), 0) AS products_listing
FROM targets t LEFT JOIN listing l ON t.layer = l.layer
GROUP BY t.layer
"""
