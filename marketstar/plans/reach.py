"""Sales near each zip code, to choose places for pick-up points and depots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.measures import TOTAL, lines, revenue

EARTH_KM = 6371.0
AXES = ("x", "y", "z")


def zip_positions(geo_points: DataFrame) -> DataFrame:
    """The first usable position of each zip code, as x, y and z in kilometres from the earth's centre."""
    usable = geo_points.where("zip_code is not null and lat between -90 and 90 and lng between -180 and 180")
    first = usable.groupBy("zip_code").agg(F.min(F.struct("line_no", "lat", "lng")).alias("p"))
    lat, lng = (F.radians(F.col(f"p.{c}").cast("double")) for c in ("lat", "lng"))
    return first.select("zip_code", (EARTH_KM * F.cos(lat) * F.cos(lng)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lng)).alias("y"),
                        (EARTH_KM * F.sin(lat)).alias("z"))


def sales_in_reach(lines_df: DataFrame, geography: DataFrame, geo_points: DataFrame, reach_km: float = 50.0) -> DataFrame:
    """Zip codes, fact lines and revenue within ``reach_km`` of each zip code, by great-circle distance.

    Sales are summed by zip code first, so the distances cost the same however many sales there are.  Space is cut into
    cubes as wide as the reach: whatever is in reach lies in the same cube or one that touches it, also across the poles and
    the date line.
    """
    sales = (lines_df.groupBy("geography_key").agg(lines().alias("line_count"), revenue().alias("revenue"))
             .join(geography.select("geography_key", "zip_code"), "geography_key").drop("geography_key"))
    cube = [F.floor(F.col(a) / reach_km).alias(f"c{a}") for a in AXES]
    places = zip_positions(geo_points).join(sales, "zip_code", "left").select("*", *cube)
    # Each place is sent to the cubes around it.
    near = places.select("line_count", "revenue", *(F.col(a).alias(f"{a}2") for a in AXES), *(f"c{a}" for a in AXES))
    for a in AXES:
        near = near.withColumn(f"c{a}", F.explode(F.array(*(F.col(f"c{a}") + step for step in (-1, 0, 1)))))
    chord = F.sqrt(sum(((F.col(a) - F.col(f"{a}2")) ** 2 for a in AXES), F.lit(0.0)))
    distance = 2 * EARTH_KM * F.asin(F.least(chord / (2 * EARTH_KM), F.lit(1.0)))
    return (places.select("zip_code", *AXES, *(f"c{a}" for a in AXES)).join(near, [f"c{a}" for a in AXES])
            .where(distance <= reach_km).groupBy("zip_code")
            .agg(F.count(F.lit(1)).alias("zip_count"), F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
                 F.sum("revenue").cast(TOTAL).alias("revenue")))
