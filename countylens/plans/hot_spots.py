"""Where high or low health estimates cluster on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.operators.neighbours import nearest_rows
from countylens.operators.selection import latest_per_key
from countylens.plans.areas import place_points
from countylens.plans.estimates import CRUDE, CURATED_SQL, valid_rows
from countylens.sources.tables import read_table
from countylens.workspace import materialize

#: Other places that make up a place's surroundings.
NEAREST = 8
#: Standard scores beyond this arise by chance in one of twenty places.
THRESHOLD = 1.96


def surroundings(points: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """``location_id`` and ``near_id``: each place with itself and the places nearest to it.

    Straight lines through the globe order places as the ways along its surface do.
    """
    lon, lat = F.radians("lon"), F.radians("lat")
    on_globe = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    found = nearest_rows(points.select(F.col("location_id").alias("id"), on_globe.alias("vector")), nearest)
    itself = points.select("location_id", F.col("location_id").alias("near_id"))
    return itself.unionByName(found.select(F.col("id").alias("location_id"), F.col("other").alias("near_id")))


def values_by_place(place_measures: DataFrame) -> DataFrame:
    """The curated crude values of each place, as one row with an array of measures and one of their values."""
    rows = valid_rows(place_measures).where(F.col("data_value_type_id") == CRUDE)
    # Brought together by place first, rows are shuffled once and sorted in small parts.
    placed = rows.select("location_id", "measure_id", "release", "data_value").repartition("location_id")
    latest = latest_per_key(placed, ["location_id", "measure_id"], ["release"], ["data_value"]).where(F.col("data_value").isNotNull())
    held = latest.groupBy("location_id").agg(F.collect_list(F.struct("measure_id", "data_value")).alias("held"))
    return held.select("location_id", F.col("held.measure_id").alias("measure_id"), F.col("held.data_value").alias("data_value"))


def health_hot_spots(place_measures: DataFrame, nearest: int = NEAREST, threshold: float = THRESHOLD) -> DataFrame:
    """Each crude estimate with the standard score of its surroundings against all places.

    The score tells by how many standard errors the mean of the place and its
    neighbours differs from the measure's mean, for a draw of as many values
    without replacement.  ``kind`` is ``hot`` or ``cold`` beyond the threshold.
    The score is null where all values are equal or all lie in the surroundings.
    Places without a readable point and suppressed estimates take no part.
    """
    points = materialize(place_points(place_measures))
    values = values_by_place(place_measures).join(points.select("location_id"), "location_id")
    each = F.inline(F.arrays_zip("measure_id", "data_value"))
    v = F.col("data_value")
    nation = values.select(each).groupBy("measure_id").agg(
        F.count("*").alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("s"), (F.min(v) < F.max(v)).alias("varied"))
    own = F.col("location_id") == F.col("near_id")
    # A place's surroundings meet before their values become rows, so a neighbour moves as one row.
    met = surroundings(points, nearest).join(values.withColumnRenamed("location_id", "near_id"), "near_id").repartition("location_id")
    around = met.select("location_id", own.alias("own"), each).groupBy("location_id", "measure_id").agg(
        F.count("*").alias("n_near"), F.avg(v).alias("near_mean"), F.max("own").alias("has_own"))
    n, k = F.col("n"), F.col("n_near")
    error = F.col("s") * F.sqrt((n - k) / (k * (n - 1)))
    score = F.when((k < n) & F.col("varied"), F.try_divide(F.col("near_mean") - F.col("mean"), error))
    kind = F.when(F.col("score") >= threshold, "hot").when(F.col("score") <= -threshold, "cold")
    return (
        around.where("has_own").join(nation, "measure_id")
        .select("location_id", "measure_id", "n_near", "near_mean", score.alias("score"))
        .withColumn("kind", kind)
    )


def health_hot_spots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_hot_spots(read_table(spark, data_dir, "place_measures"))


#: Compares all pairs of places.
HEALTH_HOT_SPOTS_SQL = f"""WITH texts AS (
  SELECT location_id, regexp_extract(min(geolocation), '^POINT \\(\\s*([-+0-9.eE]+)\\s+([-+0-9.eE]+)\\s*\\)$', ['lon', 'lat']) AS p
  FROM place_measures GROUP BY location_id),
points AS (
  SELECT location_id, radians(TRY_CAST(p.lon AS DOUBLE)) AS lon, radians(TRY_CAST(p.lat AS DOUBLE)) AS lat FROM texts
  WHERE TRY_CAST(p.lon AS DOUBLE) IS NOT NULL AND TRY_CAST(p.lat AS DOUBLE) IS NOT NULL),
ranked AS (
  SELECT a.location_id, b.location_id AS near_id, row_number() OVER (PARTITION BY a.location_id ORDER BY
    pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2), b.location_id) AS r
  FROM points a JOIN points b ON a.location_id <> b.location_id),
near AS (SELECT location_id, near_id FROM ranked WHERE r <= {NEAREST} UNION ALL SELECT location_id, location_id FROM points),
vals AS (
  SELECT location_id, measure_id, data_value FROM ({CURATED_SQL}) WHERE data_value_type_id = '{CRUDE}'
    AND data_value IS NOT NULL AND location_id IN (SELECT location_id FROM points)),
nation AS (
  SELECT measure_id, count(*) AS n, avg(data_value) AS mean, stddev_pop(data_value) AS s, min(data_value) < max(data_value) AS varied
  FROM vals GROUP BY measure_id),
around AS (
  SELECT near.location_id, v.measure_id, count(*) AS k, avg(v.data_value) AS near_mean
  FROM near JOIN vals v ON v.location_id = near.near_id GROUP BY near.location_id, v.measure_id
  HAVING bool_or(near.location_id = near.near_id)),
scored AS (
  SELECT location_id, a.measure_id, k AS n_near, near_mean,
    CASE WHEN k < n AND varied THEN (near_mean - mean) / (s * sqrt((n - k)::DOUBLE / (k * (n - 1)))) END AS score
  FROM around a JOIN nation ON nation.measure_id = a.measure_id)
SELECT *, CASE WHEN score >= {THRESHOLD} THEN 'hot' WHEN score <= -{THRESHOLD} THEN 'cold' END AS kind FROM scored"""
