"""Search demand: how much each shelf is searched, shards that share that work, and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import terms
from shelfwise.plans.balance import DEFAULT_BINS, balance_bins
from shelfwise.plans.jobs import saved_book_vectors
from shelfwise.plans.search import corpus_keys
from shelfwise.session import fresh_dir
from shelfwise.sources.tables import read_table

LIBRARY = "*"
FORECAST_DAYS = 7


def write_shards(vectors: DataFrame, weights: DataFrame, out_dir: str, n: int = DEFAULT_BINS) -> DataFrame:
    """Write book vectors as ``n`` shards of whole shelves that carry even weight.

    ``weights`` holds (shelf, weight), with any weight a shelf should count for.  The
    folder ``vectors/shard=N`` can be read alone.  Returns (shelf, shard).
    """
    shards = balance_bins(weights, n, capacity=0).select("shelf", F.col("bin_id").alias("shard"))
    shards.write.mode("overwrite").parquet(f"{out_dir}/shards")
    shards = vectors.sparkSession.read.parquet(f"{out_dir}/shards")
    (vectors.join(shards, "shelf").repartition("shard", "shelf")
     .write.mode("overwrite").partitionBy("shard").parquet(f"{out_dir}/vectors"))
    return shards


def search_shard_job(spark: SparkSession, tables_dir: str, vectors_dir: str | None = None, out_dir: str | None = None,
                     n: int = DEFAULT_BINS) -> DataFrame:
    """Split the saved book vectors into shards that bear even search work.

    A shelf weighs its vector rows times the searches that reach it: those within the
    shelf and those of the whole library.  Returns shelf, n_vectors, n_searches, weight and shard.
    """
    vectors = spark.read.parquet(f"{vectors_dir}/book_vectors") if vectors_dir else saved_book_vectors(spark, tables_dir)
    searches = read_table(spark, tables_dir, "search_log").filter(F.size(terms("query")) > 0).select("search_id", "shelf_url").distinct()
    reached = searches.groupBy(F.col("shelf_url").alias("shelf")).agg(F.count(F.lit(1)).alias("_own"))
    everywhere = reached.filter(F.col("shelf").isNull()).select(F.sum("_own")).scalar()
    count = F.coalesce("_own", F.lit(0)) + F.coalesce(everywhere, F.lit(0))
    weights = (corpus_keys(spark, tables_dir).select("shelf").distinct()
               .join(vectors.groupBy("shelf").agg(F.count(F.lit(1)).alias("n_vectors")), "shelf", "left")
               .join(reached, "shelf", "left").fillna(0, ["n_vectors"])
               .select("shelf", "n_vectors", count.alias("n_searches"))
               .withColumn("weight", F.col("n_vectors") * F.col("n_searches")))
    shards = write_shards(vectors, weights, out_dir or fresh_dir(spark, "search-shards"), n)
    return weights.join(shards, "shelf").select("shelf", "n_vectors", "n_searches", "weight", "shard")


def _utc_day(time: str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")


def demand_models(log: DataFrame) -> DataFrame:
    """The straight line through each scope's daily searches: scope, first_day, n_days, mean, slope.

    A scope is a shelf, or ``*`` for the whole library.  The line passes through
    ``mean`` in the middle of the period.  It follows from two sums over the scope's
    searches, their number and their days, which are added up before the shuffle; so
    a scope with a third of all searches is no burden, and days without any need no rows.
    """
    first = log.select(F.min(_utc_day("searched_at"))).scalar()
    days = log.select(F.max(_utc_day("searched_at")) - F.min(_utc_day("searched_at")) + 1).scalar()
    searches = log.select("search_id", F.coalesce("shelf_url", F.lit(LIBRARY)).alias("scope"), _utc_day("searched_at").alias("day")).distinct()
    sums = searches.withColumn("day", F.col("day") - first).groupBy("scope").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("day").alias("_days")).withColumn("n_days", days.cast("bigint"))
    spread = F.col("n_days") * (F.col("n_days") * F.col("n_days") - 1)
    slope = F.try_divide(6.0 * (2 * F.col("_days") - (F.col("n_days") - 1) * F.col("_n")), spread)
    return sums.select("scope", F.date_from_unix_date(first).alias("first_day"), "n_days",
                       (F.col("_n") / F.col("n_days")).alias("mean"), F.coalesce(slope, F.lit(0.0)).alias("slope"))


def shelf_demand_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save one demand model per scope and forecast its searches on the next seven days: scope, day, forecast."""
    path = f"{out_dir or fresh_dir(spark, 'demand')}/models"
    demand_models(read_table(spark, tables_dir, "search_log")).write.mode("overwrite").parquet(path)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1))).alias("_ahead")
    days = spark.read.parquet(path).select("*", ahead).withColumn("_day", (F.col("n_days") + F.col("_ahead")).cast("int"))
    return days.select("scope", F.date_add("first_day", F.col("_day")).alias("day"),
                       (F.col("mean") + F.col("slope") * (F.col("_day") - (F.col("n_days") - 1) / 2)).alias("forecast"))


def search_volume_late_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the searches logged more than an hour after they were made, and the longest delay in seconds."""
    searches = read_table(spark, tables_dir, "search_log").select("search_id", "searched_at", "logged_at").dropDuplicates(["search_id"])
    delay = F.unix_micros("logged_at") - F.unix_micros("searched_at")
    return searches.groupBy(F.date_from_unix_date(_utc_day("searched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(delay > 3_600_000_000).alias("late"), (F.max(delay) / 1e6).alias("max_delay_seconds"),
    ).select("day", "searches", "late", (F.col("late") / F.col("searches")).alias("late_share"), "max_delay_seconds")


# Reference SQL (DuckDB) over a view named search_log.
SEARCH_VOLUME_LATE_SHARE_SQL = """
SELECT CAST(timezone('UTC', searched_at) AS DATE) AS day, count(*) AS searches,
       count(*) FILTER (WHERE logged_at - searched_at > INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE logged_at - searched_at > INTERVAL 1 HOUR) / count(*) AS late_share,
       max(epoch_us(logged_at) - epoch_us(searched_at)) / 1e6 AS max_delay_seconds
FROM (SELECT DISTINCT ON (search_id) * FROM search_log) GROUP BY ALL
"""
SHELF_DEMAND_FORECAST_SQL = """
WITH searches AS (SELECT DISTINCT search_id, coalesce(shelf_url, '*') AS scope, CAST(timezone('UTC', searched_at) AS DATE) AS day FROM search_log),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM searches),
counts AS (SELECT scope, day - (SELECT min(day) FROM days) AS x, count(search_id) AS y
           FROM (SELECT DISTINCT scope FROM searches) CROSS JOIN days LEFT JOIN searches USING (scope, day) GROUP BY ALL),
lines AS (SELECT scope, max(x) AS last, coalesce(regr_slope(y, x), 0) AS slope, avg(y) AS y0, avg(x) AS x0 FROM counts GROUP BY scope)
SELECT scope, CAST((SELECT max(day) FROM days) + a AS DATE) AS day, y0 + slope * (last + a - x0) AS forecast
FROM lines CROSS JOIN (SELECT CAST(unnest(range(1, 8)) AS INTEGER) AS a)
"""
