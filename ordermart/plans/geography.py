"""Customer locations and identities as a case-insensitive database would see them.

The order system stores city, country and names as typed: case variants and stray spaces split one
place or one business into several values. These analyses key them with normalised text instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import div_half_up
from ordermart.functions.text import match_key, place_key
from ordermart.plans.facts import customer_product_revenue
from ordermart.plans.oracle import MODEL_CTE, half_up
from ordermart.sources.model import SalesModel


def customer_location_keys(m: SalesModel) -> DataFrame:
    """Every customer with country and city keys: trimmed, lower-cased, empty as NULL."""
    return m.customers.select("customer_id", place_key(F.col("country")).alias("country_key"),
                              place_key(F.col("city")).alias("city_key"))


CUSTOMER_LOCATION_KEYS_SQL = """
SELECT customer_id,
       CASE WHEN trim(country) = '' THEN NULL ELSE lower(trim(country)) END AS country_key,
       CASE WHEN trim(city) = '' THEN NULL ELSE lower(trim(city)) END AS city_key
FROM customers
"""


def average_spend_by_city_ci(m: SalesModel) -> DataFrame:
    """Mean lifetime spend per (country key, city key), customers who never bought counting 0.

    Case and outer-space variants of a place never split a group.
    """
    spend = customer_product_revenue(m).groupBy("customer_id").agg(F.sum("revenue").alias("_spend"))
    keyed = customer_location_keys(m).join(spend, "customer_id", "left")
    per = keyed.groupBy("country_key", "city_key").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.coalesce("_spend", F.lit(0))).alias("_total"))
    return per.select("country_key", "city_key", "customers",
                      div_half_up(F.col("_total"), F.col("customers")).alias("average_spending"))


AVERAGE_SPEND_BY_CITY_CI_SQL = MODEL_CTE + """
, spend AS (SELECT customer_id, sum(revenue) AS s FROM sales GROUP BY customer_id),
k AS (SELECT customer_id,
             CASE WHEN trim(country) = '' THEN NULL ELSE lower(trim(country)) END AS country_key,
             CASE WHEN trim(city) = '' THEN NULL ELSE lower(trim(city)) END AS city_key FROM customers),
per AS (SELECT country_key, city_key, count(*) AS customers, sum(coalesce(s, 0)) AS total
        FROM k LEFT JOIN spend ON k.customer_id = spend.customer_id GROUP BY ALL)
SELECT country_key, city_key, customers, """ + half_up("total * 100", "customers") + """ AS average_spending FROM per
"""


def duplicate_customer_groups(m: SalesModel) -> DataFrame:
    """Customer records that look like the same business, as groups rather than pairs.

    The match key is (name, city, postal code), each trimmed, inner spaces collapsed and lower-cased;
    records with any part NULL or empty have no key. Every customer whose key is shared by another
    record gets one row: its id, the lowest id of its group (the record to keep) and the group size.
    Output grows linearly with the customers even when one key is shared by very many records.
    """
    keyed = m.customers.select(
        "customer_id", match_key(F.col("customer_name")).alias("_n"), match_key(F.col("city")).alias("_c"),
        match_key(F.col("postal_code")).alias("_p"))
    keyed = keyed.where(F.col("_n").isNotNull() & F.col("_c").isNotNull() & F.col("_p").isNotNull())
    groups = keyed.groupBy("_n", "_c", "_p").agg(F.min("customer_id").alias("keep_customer_id"),
                                                 F.count(F.lit(1)).alias("group_size"))
    return (keyed.join(groups.where(F.col("group_size") >= 2), ["_n", "_c", "_p"])
            .select("customer_id", "keep_customer_id", "group_size"))
