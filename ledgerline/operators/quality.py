"""Contract validation and data-quality rules, evaluated as table operations.

* :func:`validate_contracts` checks every submitted contract row and lists all
  of its errors instead of stopping at the first bad row.
* :func:`quality_checks` evaluates a rules table: all rules of one table are
  measured in a single aggregate over that table, one scan per checked table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Error messages of contract validation, in the order they are reported.
NAME_MISSING = "name missing"
OWNER_MISSING = "owner missing"
COLUMNS_MISSING = "columns missing"
SLA_MISSING = "sla_hours missing"
SLA_NOT_INTEGER = "sla_hours not an integer"
SLA_NOT_POSITIVE = "sla_hours must be positive"

# Whole numbers as text: optional sign, digits, optionally '.' and one or more zeros.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.0+)?\s*$"

# Status values the unknown-value rule accepts.
KNOWN_STATUSES = ("completed", "pending", "failed")

CHECK_KINDS = ("null_fraction", "negative_fraction", "unknown_value_fraction",
               "duplicate_fraction")


def parse_integer_text(text: Column) -> Column:
    """The 64-bit integer a text spells (``'4'``, ``' 4.0 '``, ``'+3'``), else NULL."""
    digits = F.regexp_extract(text, _INTEGER_TEXT, 1)
    return F.when(text.rlike(_INTEGER_TEXT), digits.try_cast("long"))


def validate_contracts(contracts: DataFrame) -> DataFrame:
    """Every contract row with ``sla_value``, ``valid`` and all of its ``errors``."""
    sla_value = parse_integer_text(F.col("sla_hours"))
    errors = F.array_compact(F.array(
        F.when(F.col("name").isNull(), F.lit(NAME_MISSING)),
        F.when(F.col("owner").isNull(), F.lit(OWNER_MISSING)),
        F.when(F.col("columns").isNull(), F.lit(COLUMNS_MISSING)),
        F.when(F.col("sla_hours").isNull(), F.lit(SLA_MISSING)),
        F.when(F.col("sla_hours").isNotNull() & sla_value.isNull(), F.lit(SLA_NOT_INTEGER)),
        F.when(sla_value <= 0, F.lit(SLA_NOT_POSITIVE)),
    ))
    return (contracts
            .withColumn("sla_value", sla_value)
            .withColumn("errors", errors)
            .withColumn("valid", F.size("errors") == 0)
            .select("name", "owner", "sla_hours", "columns", "sla_value", "valid", "errors"))


def contract_status_by_owner(contracts: DataFrame) -> DataFrame:
    """Per owner: contracts, valid ones, and the most frequent error (ties: first A-Z)."""
    checked = validate_contracts(contracts)
    counts = (checked.groupBy("owner")
              .agg(F.count(F.lit(1)).alias("contracts"),
                   F.count_if("valid").alias("valid_contracts")))
    top = (checked.select("owner", F.explode("errors").alias("error"))
           .groupBy("owner", "error").agg(F.count(F.lit(1)).alias("n"))
           .groupBy(F.col("owner").alias("error_owner"))
           .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("error").alias("e")))
                .getField("e").alias("top_error")))
    return (counts.join(top, counts["owner"].eqNullSafe(top["error_owner"]), "left")
            .select("owner", "contracts", "valid_contracts", "top_error"))


def _rule_value(kind: str, column: str) -> Column:
    """Count of offending rows for one rule, as a column over the checked table."""
    c = F.col(column)
    if kind == "null_fraction":
        return F.count_if(c.isNull())
    if kind == "negative_fraction":
        return F.count_if(c < 0)
    if kind == "unknown_value_fraction":
        return F.count_if(c.isNull() | ~c.isin(*KNOWN_STATUSES))
    if kind == "duplicate_fraction":
        return F.count(F.lit(1)) - F.count_distinct(c)
    raise ValueError(f"unknown check kind {kind!r}")


def measure_rules(tables: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """``(table_name, rule_name, value, row_count)`` for every rule.

    The rules table is a short configuration list; it is read to build one
    aggregate per checked table, so each table is scanned once whatever the
    number of rules, and only the measured numbers leave the executors.  No rules
    give no rows.
    """
    spec = rules.select("rule_name", "table_name", "column_name", "check_kind").collect()
    by_table: dict[str, list] = {}
    for r in spec:
        by_table.setdefault(r["table_name"], []).append(r)
    parts = []
    for table_name, table_rules in by_table.items():
        if table_name not in tables:
            raise ValueError(f"rule table {table_name!r} is not among {sorted(tables)}")
        df = tables[table_name]
        aggs = [F.count(F.lit(1)).alias("__n")]
        aggs += [_rule_value(r["check_kind"], r["column_name"]).alias(f"__r{i}")
                 for i, r in enumerate(table_rules)]
        row = df.agg(*aggs)
        stacked = F.inline(F.array(*[
            F.struct(F.lit(r["rule_name"]).alias("rule_name"),
                     F.try_divide(F.col(f"__r{i}").cast("double"),
                                  F.col("__n").cast("double")).alias("value"))
            for i, r in enumerate(table_rules)]))
        parts.append(row.select(F.lit(table_name).alias("table_name"),
                                F.col("__n").alias("row_count"), stacked))
    if not parts:
        return rules.sparkSession.createDataFrame(
            [], "table_name string, row_count bigint, rule_name string, value double")
    return reduce(DataFrame.unionByName, parts)


def quality_checks(tables: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """One row per rule: measured value, threshold and whether value <= threshold."""
    measured = measure_rules(tables, rules)
    return (measured.join(rules.select("rule_name", "threshold"), "rule_name")
            .select("rule_name", (F.col("value") <= F.col("threshold")).alias("passed"),
                    "value", "threshold"))


def validation_summary(tables: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """One verdict per checked table: passed, failing rules (sorted) and row count."""
    measured = measure_rules(tables, rules).join(
        rules.select("rule_name", "threshold"), "rule_name")
    failing = ~F.coalesce(F.col("value") <= F.col("threshold"), F.lit(False))
    return (measured.groupBy("table_name")
            .agg(F.max("row_count").alias("row_count"),
                 F.array_sort(F.collect_list(F.when(failing, F.col("rule_name"))))
                 .alias("errors"))
            .select("table_name", (F.size("errors") == 0).alias("passed"), "errors",
                    "row_count"))


def owner_contract_coverage(products: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per product owner: products, and how many have a valid contract of the same name."""
    valid_names = (validate_contracts(contracts).filter("valid")
                   .select("name").distinct().withColumn("__covered", F.lit(True)))
    covered = F.coalesce(F.col("__covered"), F.lit(False))
    return (products.select("name", "owner").join(valid_names, "name", "left")
            .groupBy("owner")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.count_if(covered).alias("with_valid_contract"),
                 F.count_if(~covered).alias("without_valid_contract")))


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

_SLA_VALUE = ("CASE WHEN regexp_matches(sla_hours, '^\\s*([+-]?[0-9]+)(\\.0+)?\\s*$') THEN "
              "TRY_CAST(regexp_extract(sla_hours, '^\\s*([+-]?[0-9]+)(\\.0+)?\\s*$', 1) AS BIGINT) "
              "END")

VALIDATE_CONTRACTS_SQL = f"""
WITH parsed AS (SELECT *, {_SLA_VALUE} AS sla_value FROM data_contracts),
checked AS (
  SELECT name, owner, sla_hours, columns, sla_value,
    list_filter([
      CASE WHEN name IS NULL THEN 'name missing' END,
      CASE WHEN owner IS NULL THEN 'owner missing' END,
      CASE WHEN columns IS NULL THEN 'columns missing' END,
      CASE WHEN sla_hours IS NULL THEN 'sla_hours missing' END,
      CASE WHEN sla_hours IS NOT NULL AND sla_value IS NULL THEN 'sla_hours not an integer' END,
      CASE WHEN sla_value <= 0 THEN 'sla_hours must be positive' END], lambda x: x IS NOT NULL)
      AS errors
  FROM parsed)
SELECT name, owner, sla_hours, columns, sla_value, len(errors) = 0 AS valid, errors FROM checked
"""

CONTRACT_STATUS_BY_OWNER_SQL = f"""
WITH checked AS ({VALIDATE_CONTRACTS_SQL}),
counts AS (
  SELECT owner, COUNT(*) AS contracts, COUNT(*) FILTER (WHERE valid) AS valid_contracts
  FROM checked GROUP BY owner),
errs AS (
  SELECT owner, error, COUNT(*) AS n FROM (SELECT owner, unnest(errors) AS error FROM checked)
  GROUP BY owner, error),
top AS (
  SELECT owner, error AS top_error FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY owner ORDER BY n DESC, error) AS rn FROM errs)
  WHERE rn = 1)
SELECT c.owner, c.contracts, c.valid_contracts, t.top_error
FROM counts c LEFT JOIN top t ON c.owner IS NOT DISTINCT FROM t.owner
"""

_RULE_VALUES = """
WITH measured AS (
  SELECT r.rule_name, r.table_name, r.threshold,
    CASE r.table_name
      WHEN 'txns' THEN (SELECT COUNT(*) FROM txns)
      WHEN 'purchases' THEN (SELECT COUNT(*) FROM purchases)
      WHEN 'data_products' THEN (SELECT COUNT(*) FROM data_products) END AS n,
    CASE r.rule_name
      WHEN 'amount_not_null' THEN (SELECT COUNT(*) FILTER (WHERE amount IS NULL) FROM txns)
      WHEN 'amount_not_negative' THEN (SELECT COUNT(*) FILTER (WHERE amount < 0) FROM txns)
      WHEN 'status_known' THEN (SELECT COUNT(*) FILTER (
        WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'failed')) FROM txns)
      WHEN 'channel_not_null' THEN (SELECT COUNT(*) FILTER (WHERE channel IS NULL) FROM txns)
      WHEN 'txn_id_unique' THEN (SELECT COUNT(*) - COUNT(DISTINCT transaction_id) FROM txns)
      WHEN 'sale_amount_not_null' THEN (SELECT COUNT(*) FILTER (WHERE amount IS NULL) FROM purchases)
      WHEN 'sale_id_unique' THEN (SELECT COUNT(*) - COUNT(DISTINCT sale_id) FROM purchases)
      WHEN 'sale_date_not_null' THEN (SELECT COUNT(*) FILTER (WHERE sale_date IS NULL) FROM purchases)
      WHEN 'customer_not_null' THEN (SELECT COUNT(*) FILTER (WHERE customer_id IS NULL) FROM purchases)
      WHEN 'owner_not_null' THEN (SELECT COUNT(*) FILTER (WHERE owner IS NULL) FROM data_products)
    END AS bad
  FROM quality_rules r)"""

# The reference SQL spells out the rules of the shipped rules table by name.
QUALITY_CHECKS_SQL = _RULE_VALUES + """
SELECT rule_name, bad / n <= threshold AS passed, bad / n AS value, threshold FROM measured
"""

VALIDATION_SUMMARY_SQL = _RULE_VALUES + """
SELECT table_name, bool_and(bad / n <= threshold) AS passed,
  COALESCE(list_sort(list(rule_name) FILTER (WHERE NOT (bad / n <= threshold))), []::VARCHAR[])
    AS errors,
  MAX(n) AS row_count
FROM measured GROUP BY table_name
"""

OWNER_CONTRACT_COVERAGE_SQL = f"""
WITH checked AS ({VALIDATE_CONTRACTS_SQL}),
valid_names AS (SELECT DISTINCT name FROM checked WHERE valid)
SELECT p.owner, COUNT(*) AS products,
  COUNT(*) FILTER (WHERE v.name IS NOT NULL) AS with_valid_contract,
  COUNT(*) FILTER (WHERE v.name IS NULL) AS without_valid_contract
FROM data_products p LEFT JOIN valid_names v ON p.name = v.name
GROUP BY p.owner
"""
