"""Jobs over crawled travel offers (table ``offer_lines``).

Each row is one raw line ``url,sp,ep,st,price,traffic,hotel`` of a crawl
file: origin (sp), destination (ep) and start time (st). Lines are split at
every comma, so a price with a thousands comma shifts the later fields. The
offer load keys records by ``sp + ep + st`` with no separator, keeps one
record per key, and bulk-loads seven cells per record into a wide-column
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.parsing import split_all
from tablekit.functions.sketches import approx_distinct
from tablekit.functions.text import composite_key
from tablekit.operators.cells import (
    bulk_load,
    export_sorted,
    latest_cells,
    newest_records,
    read_loaded,
    rows_to_cells,
)
from tablekit.session import new_run_dir, read_table

OFFER_FIELDS = ["url", "sp", "ep", "st", "price", "traffic", "hotel"]
KEY_FIELDS = ["sp", "ep", "st"]

# A price is digits with an optional point and fraction digits.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?$"

# Version stamp of the cells of a table's first offer load.
OFFER_TS = 1


def offer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_lines")


def split_offers(lines: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """Non-empty lines split at every comma into the seven offer fields.

    Missing fields are null, extra fields ignored; ``n_fields`` is the number
    of fields the line has. The split comes out of a one-element explode, so
    that later filters on the fields don't repeat it.
    """
    parts = F.explode(F.array(split_all(F.col("line"))))
    staged = lines.where(F.length("line") > 0).select(*keep, parts.alias("_p"))
    return staged.select(
        *keep,
        *[F.get(F.col("_p"), i).alias(name) for i, name in enumerate(OFFER_FIELDS)],
        F.size("_p").alias("n_fields"),
    )


def is_priced(price):
    return F.trim(price).rlike(PRICE_PATTERN)


def offer_key():
    return composite_key([F.col(c) for c in KEY_FIELDS])


def offer_lines_ragged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer lines as text fields, a missing trailing hotel padded with null."""
    return split_offers(offer_lines(spark, data_dir)).drop("n_fields")


_PARTS = "string_split(line, ',')"
RAGGED_SCAN_SQL = f"""
SELECT file_name, line_no, p[1] AS url, p[2] AS sp, p[3] AS ep, p[4] AS st, p[5] AS price,
       p[6] AS traffic, p[7] AS hotel
FROM (SELECT file_name, line_no, {_PARTS} AS p FROM offer_lines WHERE length(line) > 0)
"""


def offer_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offer line's composite row key; a line without a start time fails."""
    return split_offers(offer_lines(spark, data_dir)).select(
        "file_name", "line_no", offer_key().alias("rowkey")
    )


ROW_KEYS_SQL = f"""
SELECT file_name, line_no, p[2] || p[3] || p[4] AS rowkey
FROM (SELECT file_name, line_no, {_PARTS} AS p FROM offer_lines WHERE length(line) > 0)
"""


def offer_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys that more than one distinct (sp, ep, st) triple would share."""
    return key_collisions(offer_lines(spark, data_dir))


def key_collisions(lines: DataFrame) -> DataFrame:
    """Row keys shared by distinct (sp, ep, st) triples of the offer lines.

    Triples are made distinct first (shuffled on the whole triple, so the
    one departure that fills many lines is spread out and reduced map-side),
    then counted per key.
    """
    triples = (
        split_offers(lines, keep=())
        .where(F.col("n_fields") >= 4)
        .select(*KEY_FIELDS)
        .distinct()
    )
    return (
        triples.groupBy(offer_key().alias("rowkey"))
        .agg(F.count(F.lit(1)).alias("n_triples"))
        .where(F.col("n_triples") > 1)
    )


KEY_COLLISIONS_SQL = f"""
SELECT rowkey, count(*) AS n_triples FROM (
  SELECT DISTINCT p[2] || p[3] || p[4] AS rowkey, p[2], p[3], p[4]
  FROM (SELECT {_PARTS} AS p FROM offer_lines WHERE length(line) > 0) WHERE len(p) >= 4)
GROUP BY rowkey HAVING count(*) > 1
"""


def offer_route_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer count and price range per origin-destination route."""
    offers = split_offers(offer_lines(spark, data_dir), keep=()).where(
        F.col("n_fields").between(6, 7)
    )
    price = F.when(is_priced(F.col("price")), F.trim(F.col("price")).cast("double"))
    return offers.groupBy("sp", "ep").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count(price).alias("n_priced"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(price).alias("avg_price"),
    )


def _duck_price(col):
    return f"(CASE WHEN regexp_matches(trim({col}), '{PRICE_PATTERN}') THEN CAST(trim({col}) AS DOUBLE) END)"


ROUTE_PRICE_SQL = f"""
SELECT p[2] AS sp, p[3] AS ep, count(*) AS n_offers, count({_duck_price('p[5]')}) AS n_priced,
       min({_duck_price('p[5]')}) AS min_price, max({_duck_price('p[5]')}) AS max_price,
       avg({_duck_price('p[5]')}) AS avg_price
FROM (SELECT {_PARTS} AS p FROM offer_lines WHERE length(line) > 0)
WHERE len(p) BETWEEN 6 AND 7 GROUP BY p[2], p[3]
"""


def offer_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer lines that cannot become a clean record, with the first reason."""
    parts = F.explode(F.array(split_all(F.col("line"))))
    lines = offer_lines(spark, data_dir).select("file_name", "line_no", "line", parts.alias("_p"))
    n, price = F.size("_p"), F.get("_p", 4)
    reason = (
        F.when(F.length("line") == 0, F.lit("empty"))
        .when((n < 6) | (n > 7), F.lit("field_count"))
        .when(~is_priced(price), F.lit("bad_price"))
    )
    return (
        lines.select("file_name", "line_no", "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


OFFER_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line, reason FROM (
  SELECT file_name, line_no, line,
         CASE WHEN length(line) = 0 THEN 'empty'
              WHEN len({_PARTS}) < 6 OR len({_PARTS}) > 7 THEN 'field_count'
              WHEN NOT regexp_matches(trim({_PARTS}[5]), '{PRICE_PATTERN}') THEN 'bad_price' END AS reason
  FROM offer_lines)
WHERE reason IS NOT NULL
"""


def approx_distinct_routes_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct destinations and departures per origin.

    HyperLogLog++ sketches (about 1.2% relative standard deviation) are merged
    map-side, so a hot origin never gathers its rows in one task.
    """
    offers = split_offers(offer_lines(spark, data_dir), keep=()).where(F.col("n_fields") >= 4)
    return offers.groupBy("sp").agg(
        approx_distinct("ep").alias("est_destinations"),
        approx_distinct(F.struct("ep", "st")).alias("est_departures"),
    )


def reduce_offers(offers: DataFrame, *by: str) -> DataFrame:
    """One record per row key, and value of the columns ``by``: the greatest (url, sp, ep, st, price, traffic,
    hotel) tuple, strings by code point and null lowest. The max combines
    map-side, so the one departure that fills a large share of the lines
    reaches the shuffle as one row per input partition."""
    best = F.max(F.struct(*[F.col(c) for c in OFFER_FIELDS])).alias("_best")
    return offers.groupBy(offer_key().alias("rowkey"), *by).agg(best).select(
        "rowkey", *by, *[F.col(f"_best.{c}").alias(c) for c in OFFER_FIELDS]
    )


def offer_records(lines: DataFrame, keep=()) -> DataFrame:
    """Loadable offers: non-empty lines with at least six fields."""
    return split_offers(lines, keep).where(F.col("n_fields") >= 6).drop("n_fields")


def offer_cells(records: DataFrame, ts: int | Column = OFFER_TS) -> DataFrame:
    """Seven text cells (one per non-null field) per keyed record."""
    return rows_to_cells(records, "rowkey", OFFER_FIELDS, ts=ts)


def ingest_offers(
    spark: SparkSession, lines: DataFrame, table_path: str, staging_root: str, ts: int
) -> str:
    """The offer load: parse, key, reduce, stage sorted cells, then load.

    Give each load of a table a greater ``ts``. Its records then replace
    those of earlier loads as a whole (see :func:`read_offers`).

    The cells are loaded into ``table_path`` only after the staging export
    finished; its other rows stay intact.
    Returns the staged export's path.
    """
    cells = offer_cells(reduce_offers(offer_records(lines)), ts)
    staged = export_sorted(cells, staging_root)
    bulk_load(spark, staged, table_path)
    return staged


def read_offers(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest record of each offer key, with its version stamp ``ts``."""
    return newest_records(read_loaded(spark, table_path), OFFER_FIELDS)


def _load_offer_table(spark: SparkSession, data_dir: str) -> str:
    run = new_run_dir(spark, "offer-load")
    table = f"{run}/table"
    ingest_offers(spark, offer_lines(spark, data_dir), table, f"{run}/staging", OFFER_TS)
    return table


def offer_bulk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible cells of the offer table after the bulk load."""
    return latest_cells(read_loaded(spark, _load_offer_table(spark, data_dir)))


_KEPT_OFFERS = f"""(SELECT rowkey, url, sp, ep, st, price, traffic, hotel FROM (
  SELECT *, sp || ep || st AS rowkey,
         row_number() OVER (PARTITION BY sp || ep || st ORDER BY url DESC NULLS LAST, sp DESC NULLS LAST,
            ep DESC NULLS LAST, st DESC NULLS LAST, price DESC NULLS LAST, traffic DESC NULLS LAST,
            hotel DESC NULLS LAST) AS rn
  FROM (SELECT p[1] AS url, p[2] AS sp, p[3] AS ep, p[4] AS st, p[5] AS price, p[6] AS traffic,
               p[7] AS hotel
        FROM (SELECT {_PARTS} AS p FROM offer_lines WHERE length(line) > 0) WHERE len(p) >= 6))
WHERE rn = 1)"""

OFFER_CELLS_SQL = f"""
SELECT rowkey, 'info' AS family, qualifier, CAST({OFFER_TS} AS BIGINT) AS ts, value
FROM {_KEPT_OFFERS} UNPIVOT (value FOR qualifier IN (url, sp, ep, st, price, traffic, hotel))
"""


def offer_table_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded offer table read back into one typed row per offer key."""
    return read_offers(spark, _load_offer_table(spark, data_dir)).drop("ts")


OFFER_READBACK_SQL = f"SELECT * FROM {_KEPT_OFFERS}"


def crawl_day_of(file_name):
    """The yyyyMMdd crawl day written after ``offers_`` in a crawl file name."""
    return F.to_date(F.regexp_extract(file_name, r"offers_([0-9]{8})", 1), "yyyyMMdd")


# Loads of one crawl day that its records' stamps can tell apart.
LOADS_PER_DAY = 1000


def load_crawl_days(spark: SparkSession, lines: DataFrame, table_path: str, staging_root: str, load_no: int = 0) -> None:
    """Load the lines of one or more crawl days, keeping one record per key and day.

    Records are stamped with their crawl day, so a later day's record
    replaces an earlier one as a whole, in whatever order days are loaded. To
    load a day again after its lines changed, give a greater ``load_no``, up to 999.
    """
    if not 0 <= load_no < LOADS_PER_DAY:
        raise ValueError(f"load_no must be from 0 to {LOADS_PER_DAY - 1}: {load_no}")
    dated = lines.withColumn("crawl_day", crawl_day_of(F.col("file_name")))
    stamp = F.date_format("crawl_day", "yyyyMMdd").cast("bigint") * LOADS_PER_DAY + load_no
    cells = offer_cells(reduce_offers(offer_records(dated, keep=["crawl_day"]), "crawl_day"), stamp)
    bulk_load(spark, export_sorted(cells, staging_root), table_path)


def offer_crawl_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all crawl days; each offer key then shows its latest crawled record, and the day it came from."""
    return latest_crawled_offers(spark, offer_lines(spark, data_dir))


def latest_crawled_offers(spark: SparkSession, lines: DataFrame) -> DataFrame:
    run = new_run_dir(spark, "offer-refresh")
    load_crawl_days(spark, lines, f"{run}/table", f"{run}/staging")
    day = F.to_date(F.floor(F.col("ts") / LOADS_PER_DAY).cast("string"), "yyyyMMdd")
    return read_offers(spark, f"{run}/table").select("rowkey", *OFFER_FIELDS, day.alias("crawl_day"))


CRAWL_REFRESH_SQL = f"""
SELECT rowkey, url, sp, ep, st, price, traffic, hotel, crawl_day FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY crawl_day DESC, url DESC, sp DESC, ep DESC, st DESC,
                               price DESC, traffic DESC, hotel DESC NULLS LAST) AS place
  FROM (SELECT p[2] || p[3] || p[4] AS rowkey, p[1] AS url, p[2] AS sp, p[3] AS ep, p[4] AS st, p[5] AS price,
               p[6] AS traffic, p[7] AS hotel,
               CAST(strptime(regexp_extract(file_name, 'offers_([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS crawl_day
        FROM (SELECT file_name, {_PARTS} AS p FROM offer_lines WHERE length(line) > 0) WHERE len(p) >= 6))
WHERE place = 1
"""


def overnight_trips(offers: DataFrame) -> DataFrame:
    """Per city pair and departure day, the cheapest trip of two days with a night at a stop, beside the direct offer.

    The first offer of a trip has a hotel, and the second goes on the next day.
    Only the cheapest offer of each city pair and day can be part of a cheapest
    trip, so offers are reduced to these before they are joined at the stop.
    """
    day = F.regexp_extract("st", r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    counting = is_priced(F.col("price")) & ~F.coalesce(is_priced(F.col("traffic")), F.lit(False))
    priced = offers.where(counting).select("sp", "ep", day.alias("day"), F.trim("price").cast("double").alias("price"), (F.length("hotel") > 0).alias("stay"))
    cheapest = priced.where("day IS NOT NULL").groupBy("sp", "ep", "day").agg(
        F.min("price").alias("direct_price"), F.min(F.when(F.col("stay"), F.col("price"))).alias("stay_price")
    )
    first = cheapest.where("stay_price IS NOT NULL AND sp != ep").selectExpr("sp", "ep stop", "day depart_day", "date_add(day, 1) next_day", "stay_price")
    second = cheapest.where("sp != ep").selectExpr("sp stop", "ep", "day next_day", "direct_price second_price")
    trips = first.join(second, ["stop", "next_day"]).where("sp != ep")
    best = F.min(F.struct((F.col("stay_price") + F.col("second_price")).alias("total_price"), "stop")).alias("best")
    found = trips.groupBy("sp", "ep", "depart_day").agg(best)
    direct = cheapest.selectExpr("sp", "ep", "day depart_day", "direct_price")
    return found.join(direct, ["sp", "ep", "depart_day"], "left").select("sp", "ep", "depart_day", "best.total_price", "best.stop", "direct_price")


def overnight_trip_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest two-day trips among the latest crawled offers."""
    return overnight_trips(latest_crawled_offers(spark, offer_lines(spark, data_dir)))


OVERNIGHT_TRIPS_SQL = f"""
WITH counting AS (
  SELECT sp, ep, hotel, {_duck_price('price')} AS price, TRY_CAST(regexp_extract(st, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS day
  FROM ({CRAWL_REFRESH_SQL}) WHERE {_duck_price('price')} IS NOT NULL AND {_duck_price('traffic')} IS NULL),
trips AS (SELECT a.sp, b.ep, a.day AS depart_day, a.price + b.price AS total_price, a.ep AS stop
          FROM counting a JOIN counting b ON b.sp = a.ep AND b.day = a.day + 1
          WHERE a.hotel <> '' AND a.sp <> a.ep AND b.sp <> b.ep AND a.sp <> b.ep)
SELECT t.sp, t.ep, t.depart_day, min(total_price) AS total_price, arg_min(stop, (total_price, stop)) AS stop,
       (SELECT min(price) FROM counting c WHERE c.sp = t.sp AND c.ep = t.ep AND c.day = t.depart_day) AS direct_price
FROM trips t GROUP BY t.sp, t.ep, t.depart_day
"""


# Rank accuracy of the median: within 1/10000 of a group's size.
MEDIAN_ACCURACY = 10000


def offer_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and crawl day: priced offer lines seen, lowest price and
    median price, to follow how prices move over the crawl days.

    Lines are split as in the offer load (six or seven fields); a line
    counts when its price is a clean number. The median is the
    ``percentile_approx`` summary, merged map-side, so the one route that
    holds a large share of the lines is never gathered in one task.
    """
    offers = split_offers(offer_lines(spark, data_dir), keep=("file_name",)).where(
        F.col("n_fields").between(6, 7)
    )
    priced = offers.select(
        "sp",
        "ep",
        crawl_day_of(F.col("file_name")).alias("crawl_day"),
        F.when(is_priced(F.col("price")), F.trim(F.col("price")).cast("double")).alias("price"),
    ).where(F.col("price").isNotNull())
    return priced.groupBy("sp", "ep", "crawl_day").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.min("price").alias("min_price"),
        F.percentile_approx("price", 0.5, MEDIAN_ACCURACY).alias("median_price"),
    )


# Exact for groups far below the summary's size, as at test scale.
PRICE_TREND_SQL = f"""
SELECT sp, ep, crawl_day, count(*) AS n_offers, min(price) AS min_price,
       quantile_disc(price, 0.5) AS median_price
FROM (SELECT p[2] AS sp, p[3] AS ep,
             CAST(strptime(regexp_extract(file_name, 'offers_([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS crawl_day,
             {_duck_price('p[5]')} AS price
      FROM (SELECT file_name, {_PARTS} AS p FROM offer_lines WHERE length(line) > 0)
      WHERE len(p) BETWEEN 6 AND 7)
WHERE price IS NOT NULL
GROUP BY ALL
"""
