"""Sales that the warehouse leaves out for want of a lookup row, and what the missing row most likely is.

Both reports count the fact lines that would be there if the category or zip code were known, by running the fact's own joins with
the missing rows filled in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions.measures import lines, revenue
from marketstar.functions.text import strip_accents
from marketstar.plans.warehouse import Star, order_side, sales_lines
from marketstar.sources.raw import RawInputs

MAX_DISTANCE = 2


def _normal(name: Column) -> Column:
    """Without accents, in lower case, with single blanks."""
    return F.regexp_replace(F.trim(F.lower(strip_accents(name))), " +", " ")


def _shortened(names: Column) -> Column:
    """All texts of an array, each with any one character left out."""
    return F.flatten(F.transform(names, lambda s: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))))


def _keyed(names: DataFrame) -> DataFrame:
    """Every name under each text that is left when up to MAX_DISTANCE characters go: near names share one of them."""
    normal = names.select(F.col("category_portuguese").alias("name"), _normal(F.col("category_portuguese")).alias("normal"))
    variants = [F.array("normal")]
    for _ in range(MAX_DISTANCE):
        variants.append(F.array_distinct(_shortened(variants[-1])))
    return normal.select("name", "normal", F.explode(F.array_distinct(F.concat(*variants))).alias("key"))


def _sums(sales: DataFrame, key: str, name: str) -> DataFrame:
    return sales.groupBy(F.col(key).alias(name)).agg(lines().alias("line_count"), revenue().alias("revenue"))


def misspelt_categories(raw: RawInputs, star: Star) -> DataFrame:
    """Category names without a translation: the nearest known name within two edits, and the sales lost by each."""
    known = raw.category_names.select("category_portuguese")
    products = raw.product_rows.where(F.col("category_portuguese").isNotNull()).join(known, "category_portuguese", "left_anti")
    missing = products.select("category_portuguese").distinct()
    near = (_keyed(missing).join(_keyed(known).toDF("known", "known_normal", "key"), "key")
            .select("name", "known", F.levenshtein("normal", "known_normal").alias("distance"))
            .where(F.col("distance") <= MAX_DISTANCE).groupBy("name").agg(F.min(F.struct("distance", "known")).alias("best")))
    orders = order_side(raw.purchases, star.dim_customers, star.dim_geography, *star.calendar)
    # The name stands in for the translation that it lacks.
    named = products.select(F.lit(0).alias("product_key"), "product_id", F.col("category_portuguese").alias("category_english"))
    sales = _sums(sales_lines(raw.purchase_lines, orders, named), "category_english", "category_portuguese")
    return (missing.join(near, F.col("category_portuguese") == F.col("name"), "left").join(sales, "category_portuguese", "left")
            .select("category_portuguese", F.col("best.known").alias("suggestion"), "best.distance",
                    F.coalesce("line_count", F.lit(0)).alias("line_count"), "revenue"))


def unlocated_zips(raw: RawInputs, star: Star) -> DataFrame:
    """Buyers' zip codes without a location: the nearest known area, its usual state, and the sales lost by each."""
    def parts(zips: DataFrame) -> DataFrame:
        longer = zips.where(F.length("zip_code") > 0)
        return longer.withColumn("area", F.explode(F.transform(
            F.sequence(F.lit(1), F.length("zip_code")), lambda n: F.substring("zip_code", F.lit(1), n))))

    known = star.dim_geography.select("zip_code", "state")
    missing = raw.buyer_rows.select("zip_code").where(F.col("zip_code").isNotNull()).distinct().join(known, "zip_code", "left_anti")
    states = parts(known).groupBy("area", "state").agg(F.count(F.lit(1)).alias("n"))
    # Most zip codes first, then the smallest name; NULL states don't count, but their areas are known.
    areas = states.groupBy("area").agg(F.min(F.when(F.col("state").isNotNull(), F.struct((-F.col("n")).alias("n"), "state"))).alias("usual"))
    nearest = (parts(missing).join(areas, "area").groupBy("zip_code")
               .agg(F.max(F.struct(F.length("area").alias("length"), "area", "usual.state")).alias("best")))
    products = star.dim_products
    # The zip code stands in for the location that it lacks, and for its state.
    located = missing.select(F.lit(0).alias("geography_key"), "zip_code", F.col("zip_code").alias("state"))
    orders = order_side(raw.purchases, star.dim_customers, located, *star.calendar)
    sales = _sums(sales_lines(raw.purchase_lines, orders, products), "geo_state", "zip_code")
    return (missing.join(nearest, "zip_code", "left").join(sales, "zip_code", "left")
            .select("zip_code", F.col("best.area").alias("known_area"), F.col("best.state").alias("likely_state"),
                    F.coalesce("line_count", F.lit(0)).alias("line_count"), "revenue"))
