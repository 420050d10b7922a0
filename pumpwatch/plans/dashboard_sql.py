"""Reference SQL (DuckDB dialect) for the dashboard jobs at the default as_of."""

from pumpwatch.plans.historical import FUEL_CODES

WINDOW_CTE = """
WITH win AS (
  SELECT p.price_id, p.fueltype, p.price, p.lastupdated, s.code, s.stationid, s.brandid,
         s.brand, s.name, s.address, s.latitude, s.longitude
  FROM live_prices p JOIN live_stations s ON s.code = p.stationcode
  WHERE p.lastupdated > TIMESTAMP '2024-04-15 00:00:00'),
base AS (
  SELECT row_number() OVER (ORDER BY code ASC NULLS FIRST, fueltype ASC NULLS FIRST,
                            lastupdated DESC NULLS LAST, price_id ASC NULLS FIRST) AS row_no,
         fueltype, price, lastupdated, code, stationid, brandid, brand, name, address,
         latitude, longitude
  FROM win)
"""

DASHBOARD_BASE_SQL = WINDOW_CTE + "SELECT * FROM base"

_HEADLINE = """
SELECT avg(price) AS avg_price, count(DISTINCT code) AS stations, min(price) AS cheapest_price,
       (SELECT fueltype FROM base b WHERE b.price IS NOT NULL {day}
        ORDER BY price, row_no LIMIT 1) AS cheapest_fuel
FROM base WHERE TRUE {day}
"""

_TODAY = ("AND lastupdated >= TIMESTAMP '2024-05-15 00:00:00' "
          "AND lastupdated < TIMESTAMP '2024-05-16 00:00:00'")

KPI_MONTH_SQL = WINDOW_CTE + _HEADLINE.format(day="")

KPI_TODAY_SQL = WINDOW_CTE + "SELECT DATE '2024-05-15' AS day, * FROM (" + \
    _HEADLINE.format(day=_TODAY) + ")"

TODAY_AVG_BY_FUEL_SQL = WINDOW_CTE + f"""
SELECT DATE '2024-05-15' AS day, fueltype, avg(price) AS avg_price FROM base
WHERE fueltype IS NOT NULL {_TODAY} GROUP BY fueltype
"""

MONTH_AVG_BY_FUEL_SQL = WINDOW_CTE + """
SELECT fueltype, avg(price) AS avg_price FROM base WHERE fueltype IS NOT NULL GROUP BY fueltype
"""

FUEL_TYPE_SHARE_SQL = WINDOW_CTE + """
SELECT fueltype, count(*) AS reports, count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM base WHERE fueltype IS NOT NULL GROUP BY fueltype
"""

_CODES = ", ".join(f"'{c}'" for c in FUEL_CODES)

DASHBOARD_DAILY_PIVOT_SQL = WINDOW_CTE + "SELECT CAST(lastupdated AS DATE) AS day, " + ", ".join(
    f"avg(price) FILTER (WHERE fueltype = '{c}') AS {c}" for c in FUEL_CODES) + \
    f" FROM base WHERE fueltype IN ({_CODES}) AND price IS NOT NULL GROUP BY 1"

FUEL_TREND_SQL = WINDOW_CTE + """
, sel AS (SELECT CAST(lastupdated AS DATE) AS day, fueltype, price FROM base
          WHERE fueltype IS NOT NULL),
  grid AS (SELECT d.day, f.fueltype FROM (SELECT DISTINCT day FROM sel) d,
           (SELECT DISTINCT fueltype FROM sel) f)
SELECT g.day, g.fueltype, avg(s.price) AS price
FROM grid g LEFT JOIN sel s ON s.day = g.day AND s.fueltype = g.fueltype
GROUP BY g.day, g.fueltype
"""

LATEST_PRICES_SQL = WINDOW_CTE + """
SELECT code, fueltype, price, lastupdated, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY code, fueltype
                               ORDER BY lastupdated DESC NULLS LAST, row_no) AS k FROM base)
WHERE k = 1
"""

CHEAPEST_FUEL_SQL = WINDOW_CTE + """
SELECT * FROM base WHERE price IS NOT NULL ORDER BY price, row_no LIMIT 1
"""

DEDUP_PRICE_REPORTS_SQL = WINDOW_CTE + """
SELECT row_no, fueltype, price, lastupdated, code, stationid, brandid, brand, name, address,
       latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY code, fueltype, lastupdated ORDER BY row_no) AS k
  FROM base) WHERE k = 1
"""

PRICE_MARKERS_SQL = WINDOW_CTE + """
SELECT row_no, latitude, longitude,
  'Fuel type: ' || coalesce(fueltype, '') || '<br>Price: ' ||
    CASE WHEN price IS NULL THEN 'nan'
         ELSE printf('%.2f', round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 12)), 2)) END ||
    '<br>Lastupdated At:' || strftime(lastupdated, '%Y-%m-%d %H:%M:%S') AS popup,
  CASE fueltype WHEN 'DL' THEN 'blue' WHEN 'E10' THEN 'green' WHEN 'LPG' THEN 'orange'
       WHEN 'P95' THEN 'beige' WHEN 'P98' THEN 'purple' WHEN 'PDL' THEN 'gray'
       WHEN 'U91' THEN 'lightgreen' ELSE 'white' END AS color
FROM (SELECT *, row_number() OVER (PARTITION BY code, fueltype, lastupdated ORDER BY row_no) AS k
      FROM base) WHERE k = 1
"""

MARKER_CLUSTERS_SQL = WINDOW_CTE + """
, pts AS (SELECT latitude, longitude FROM (
            SELECT *, row_number() OVER (PARTITION BY code, fueltype, lastupdated
                                         ORDER BY row_no) AS k FROM base) WHERE k = 1
          AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT CAST(floor(latitude / 0.05) AS BIGINT) AS cell_lat,
       CAST(floor(longitude / 0.05) AS BIGINT) AS cell_lon,
       count(*) AS points, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM pts GROUP BY 1, 2
"""

ZOOM_CLUSTERS_SQL = WINDOW_CTE + """
, pts AS (SELECT DISTINCT code, fueltype, lastupdated, latitude, longitude FROM base
          WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
tiles AS (
  SELECT CAST(z AS INTEGER) AS zoom, latitude, longitude, (1 << z) AS side,
         floor((1 << z) * ((longitude + 180) / 360)) AS fx,
         floor((1 << z) * ((1 - asinh(tan(radians(latitude))) / pi()) / 2)) AS fy
  FROM pts, range(19) AS levels(z))
SELECT zoom, CAST(greatest(least(fx, side - 1), 0) AS BIGINT) AS x, CAST(greatest(least(fy, side - 1), 0) AS BIGINT) AS y,
       count(*) AS points, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM tiles GROUP BY 1, 2, 3
"""

DASHBOARD_FUEL_TYPES_SQL = WINDOW_CTE + """
SELECT DISTINCT fueltype FROM base WHERE fueltype IS NOT NULL
"""


CHEAPEST_NEARBY_SQL = WINDOW_CTE + """
, newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code, fueltype
                 ORDER BY lastupdated DESC, price_id) AS k FROM win) WHERE k = 1),
offers AS (
  SELECT code, fueltype, price, latitude, longitude FROM newest
  WHERE fueltype IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.code, a.fueltype, a.price, b.price AS other_price, b.code AS other_code,
         12742 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
  FROM offers a JOIN offers b ON a.fueltype = b.fueltype),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY code, fueltype) AS nearby,
         row_number() OVER (PARTITION BY code, fueltype
                            ORDER BY other_price, other_code <> code, other_code) AS k
  FROM pairs WHERE km <= 5)
SELECT code, fueltype, price, nearby, other_price AS best_price, other_code AS best_code,
       km AS distance_km FROM ranked WHERE k = 1
"""

PRICE_CHANGES_SQL = """
WITH reports AS (
  SELECT stationcode, fueltype, lastupdated, arg_max(price, price_id) AS price
  FROM live_prices
  WHERE stationcode IS NOT NULL AND fueltype IS NOT NULL AND lastupdated IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price)
  GROUP BY ALL),
marked AS (
  SELECT *, lag(price) OVER w AS previous FROM reports
  WINDOW w AS (PARTITION BY stationcode, fueltype ORDER BY lastupdated)),
numbered AS (
  SELECT *, count(*) FILTER (previous IS NULL OR previous <> price) OVER (
    PARTITION BY stationcode, fueltype ORDER BY lastupdated) AS run FROM marked),
runs AS (
  SELECT stationcode, fueltype, run, min(lastupdated) AS since, any_value(price) AS price,
         count(*) AS reports FROM numbered GROUP BY ALL)
SELECT stationcode, fueltype, since, lead(since) OVER w AS until, price, reports,
       price - lag(price) OVER w AS change
FROM runs WINDOW w AS (PARTITION BY stationcode, fueltype ORDER BY run)
"""

STATION_PRICE_STALENESS_SQL = """
SELECT s.code, any_value(s.name) AS name, max(p.lastupdated) AS newest,
       date_diff('microsecond', max(p.lastupdated), TIMESTAMP '2024-05-15 18:00:00') / 3.6e9 AS age_hours,
       CASE WHEN max(p.lastupdated) >= TIMESTAMP '2024-05-15 00:00:00' THEN 'today'
            WHEN max(p.lastupdated) > TIMESTAMP '2024-04-15 00:00:00' THEN 'quiet' ELSE 'gone' END AS status
FROM live_stations s LEFT JOIN live_prices p
  ON p.stationcode = s.code AND p.lastupdated <= TIMESTAMP '2024-05-15 18:00:00'
GROUP BY s.code
"""
