"""Dimensional marts built from the staging views.

Dimensions are distinct members with hashed surrogate keys; facts are
row-for-row projections that recompute the same hashes instead of looking
them up, so building a fact needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import md5_key, surrogate_key


def dim_date(stg_kev: DataFrame, stg_urlhaus: DataFrame) -> DataFrame:
    """Observed snapshot dates of both feeds (not a calendar), with integer
    year, month and day. A NULL run_date forms one row."""
    dates = (stg_kev.select(F.col("run_date").alias("date_day"))
             .unionByName(stg_urlhaus.select(F.col("run_date").alias("date_day")))
             .distinct())
    return dates.select("date_day",
                        F.year("date_day").cast("int").alias("year"),
                        F.month("date_day").cast("int").alias("month"),
                        F.dayofmonth("date_day").cast("int").alias("day"))


def dim_vendor(stg_kev: DataFrame) -> DataFrame:
    """Distinct non-NULL vendors, compared byte for byte, keyed by MD5."""
    vendors = stg_kev.select("vendor_project").dropna().distinct()
    return vendors.select(md5_key("vendor_project").alias("vendor_key"),
                          "vendor_project")


def dim_product(stg_kev: DataFrame) -> DataFrame:
    """Distinct (vendor, product) pairs with both parts present. The product
    key hashes 'vendor|product' unescaped, so colliding pairs keep two rows."""
    pairs = (stg_kev.select("vendor_project", "product")
             .dropna(subset=["vendor_project", "product"]).distinct())
    return pairs.select(surrogate_key("vendor_project", "product").alias("product_key"),
                        md5_key("vendor_project").alias("vendor_key"),
                        "vendor_project", "product")


def dim_url(stg_urlhaus: DataFrame) -> DataFrame:
    """Distinct (url, host) pairs with a URL; the key hashes the URL alone."""
    pairs = stg_urlhaus.filter(F.col("url").isNotNull()).select("url", "host").distinct()
    return pairs.select(md5_key("url").alias("url_key"), "url", "host")


def fact_kev(stg_kev: DataFrame) -> DataFrame:
    """One row per staged catalog row with a CVE id, per snapshot load."""
    return stg_kev.filter(F.col("cve_id").isNotNull()).select(
        md5_key("cve_id").alias("cve_key"),
        surrogate_key("vendor_project", "product").alias("product_key"),
        F.col("run_date").alias("date_day"),
        "cve_id", "vulnerability_name", "date_added", "due_date",
        "required_action", "notes")


def fact_url_events(stg_urlhaus: DataFrame) -> DataFrame:
    """One row per staged URL row with a URL, per snapshot file listing it."""
    return stg_urlhaus.filter(F.col("url").isNotNull()).select(
        md5_key("url").alias("url_key"),
        F.col("run_date").alias("date_day"),
        "url_status", "threat", "tags", "date_added", "reporter", "larted")


def kev_with_vendor(fact: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Every fact row with its vendor and product names, by product key.

    Rows without a match keep NULL names; a key shared by two dimension rows
    (separator collision) yields one row per match."""
    dim = dim_prod.select("product_key", "vendor_project", "product")
    return fact.join(dim, "product_key", "left").select(
        "cve_key", "product_key", "date_day", "cve_id", "vulnerability_name",
        "date_added", "due_date", "required_action", "notes",
        "vendor_project", "product")
