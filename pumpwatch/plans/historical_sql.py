"""Reference SQL (DuckDB dialect) for the historical jobs, used by the tests.

Each constant states in plain SQL what the job of the same name returns, over
views named after the archive tables.
"""

from pumpwatch.plans.historical import FUEL_CODES

PRICE_FACT_CTE = r"""
WITH fact AS (
  SELECT o.ObservationNo, o.ServiceStationNo,
    CASE WHEN regexp_matches(o.PriceDate, '^\d{4}-\d{2}-\d{2}$')
         THEN CAST(try_strptime(o.PriceDate, '%Y-%m-%d') AS DATE) END AS PriceDate,
    CASE WHEN regexp_matches(o.PriceTime, '^\d{1,2}:\d{1,2}$')
          AND TRY_CAST(split_part(o.PriceTime, ':', 1) AS INTEGER) BETWEEN 0 AND 23
          AND TRY_CAST(split_part(o.PriceTime, ':', 2) AS INTEGER) BETWEEN 0 AND 59
         THEN TRY_CAST(split_part(o.PriceTime, ':', 1) AS INTEGER) END AS hour,
    p.FuelCode,
    CASE WHEN isnan(p.Price) THEN NULL ELSE p.Price END AS Price,
    f.Name, f.MainComponent, s.Brand AS Company, s.Suburb, s.Postcode, s.latitude, s.longitude,
    c.HQCountry
  FROM observations o
  LEFT JOIN prices p ON p.Observation = o.ObservationNo
  LEFT JOIN fuels f ON f.Fuel = p.FuelCode
  LEFT JOIN stations s ON s.ServiceStationNo = o.ServiceStationNo
  LEFT JOIN (SELECT Company, coalesce(HQCountry, 'Independent') AS HQCountry FROM companies) c
    ON c.Company = s.Brand
)
"""

PRICE_FACT_SQL = PRICE_FACT_CTE + "SELECT * FROM fact"


def _mean_by(*keys: str) -> str:
    cols = ", ".join(keys)
    cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (PRICE_FACT_CTE + f"SELECT {cols}, avg(Price) AS avg_price FROM fact "
            f"WHERE {cond} GROUP BY {cols}")


AVG_PRICE_BY_FUEL_SQL = """
SELECT FuelCode, avg(CASE WHEN isnan(Price) THEN NULL ELSE Price END) AS avg_price
FROM prices WHERE FuelCode IS NOT NULL GROUP BY FuelCode
"""
AVG_PRICE_BY_COMPANY_SQL = _mean_by("Company")
AVG_PRICE_BY_COUNTRY_SQL = _mean_by("HQCountry")
AVG_PRICE_BY_COMPONENT_SQL = _mean_by("MainComponent")
AVG_PRICE_BY_HOUR_SQL = _mean_by("hour")
AVG_PRICE_BY_SUBURB_SQL = _mean_by("Suburb")
AVG_PRICE_BY_SUBURB_COMPONENT_SQL = _mean_by("Suburb", "MainComponent")

PRICE_EXTREMES_BY_COMPANY_SQL = PRICE_FACT_CTE + """
SELECT Company, max(Price) AS max_price, min(Price) AS min_price
FROM fact WHERE Company IS NOT NULL GROUP BY Company
"""

CHEAPEST_SUBURBS_SQL = PRICE_FACT_CTE + """
, means AS (SELECT Suburb, avg(Price) AS avg_price FROM fact WHERE Suburb IS NOT NULL
            GROUP BY Suburb)
SELECT CAST(row_number() OVER (ORDER BY avg_price ASC NULLS LAST, Suburb) AS INTEGER) AS rank,
       Suburb, avg_price
FROM means ORDER BY avg_price ASC NULLS LAST, Suburb LIMIT 15
"""

SUBURB_CENTROIDS_SQL = PRICE_FACT_CTE + """
SELECT Suburb, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM fact WHERE Suburb IS NOT NULL GROUP BY Suburb
"""

SUBURB_PRICE_LOCATIONS_SQL = PRICE_FACT_CTE + """
, means AS (SELECT Suburb, MainComponent, avg(Price) AS avg_price FROM fact
            WHERE Suburb IS NOT NULL AND MainComponent IS NOT NULL GROUP BY Suburb, MainComponent),
  centres AS (SELECT Suburb, avg(latitude) AS latitude, avg(longitude) AS longitude
              FROM fact WHERE Suburb IS NOT NULL GROUP BY Suburb)
SELECT m.Suburb, m.MainComponent, m.avg_price, c.latitude, c.longitude
FROM means m JOIN centres c ON c.Suburb = m.Suburb
"""


def money2_sql(total: str, count: str) -> str:
    """Two-decimal text of total / count, rounded half up exactly in integers.

    ``total`` is an exact DECIMAL(38, 9) sum; the quotient is rounded in
    HUGEINT arithmetic so no double rounding enters.
    """
    num = f"(CAST({total} * 1000000000 AS HUGEINT) * 100)"
    den = f"(CAST({count} AS HUGEINT) * 1000000000)"
    mag = f"((2 * abs({num}) + {den}) // (2 * {den}))"
    sign = f"CASE WHEN {num} < 0 AND {mag} > 0 THEN '-' ELSE '' END"
    return (f"CASE WHEN {count} = 0 THEN 'nan' ELSE {sign} || CAST({mag} // 100 AS VARCHAR) "
            f"|| '.' || lpad(CAST({mag} % 100 AS VARCHAR), 2, '0') END")


SUBURB_MARKERS_SQL = PRICE_FACT_CTE + """
, means AS (SELECT Suburb, MainComponent, avg(Price) AS avg_price,
                   sum(CAST(Price AS DECIMAL(38, 9))) AS total, count(Price) AS cnt
            FROM fact WHERE Suburb IS NOT NULL AND MainComponent IS NOT NULL
            GROUP BY Suburb, MainComponent),
  centres AS (SELECT Suburb, avg(latitude) AS latitude, avg(longitude) AS longitude
              FROM fact WHERE Suburb IS NOT NULL GROUP BY Suburb)
SELECT m.Suburb, m.MainComponent, c.latitude, c.longitude,
  'Suburb: ' || m.Suburb || '<br>Main Component: ' || m.MainComponent || '<br>Avg Price: ' ||
    """ + money2_sql("m.total", "m.cnt") + """ AS popup,
  CASE m.MainComponent WHEN 'Unleaded' THEN 'blue' WHEN 'Diesel' THEN 'green'
       WHEN 'Gas' THEN 'orange' ELSE 'red' END AS color
FROM means m JOIN centres c ON c.Suburb = m.Suburb
"""

STATIONS_BY_BRAND_SQL = """
SELECT Brand, count(*) AS stations,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Brand) AS INTEGER) AS rank
FROM stations WHERE Brand IS NOT NULL GROUP BY Brand
"""

COMPANIES_BY_COUNTRY_SQL = """
SELECT HQCountry, count(*) AS companies,
       CAST(row_number() OVER (ORDER BY count(*) DESC, HQCountry) AS INTEGER) AS rank
FROM companies WHERE HQCountry IS NOT NULL GROUP BY HQCountry
"""

COMPONENT_SHARE_SQL = """
WITH c AS (SELECT MainComponent, count(*) AS fuels FROM fuels
           WHERE MainComponent IS NOT NULL GROUP BY MainComponent)
SELECT MainComponent, fuels,
       floor(fuels * 100.0 / sum(fuels) OVER () * 10 + 0.5) / 10.0 AS pct,
       count(*) OVER () AS components
FROM c
"""

LOOKUP_DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'HQCountry' AS what, coalesce(HQCountry, 'Independent') AS value FROM companies
UNION ALL
SELECT DISTINCT 'MainComponent' AS what, MainComponent AS value FROM fuels
"""

OBSERVATION_DATE_RANGE_SQL = r"""
WITH d AS (SELECT CASE WHEN regexp_matches(PriceDate, '^\d{4}-\d{2}-\d{2}$')
                       THEN CAST(try_strptime(PriceDate, '%Y-%m-%d') AS DATE) END AS d
           FROM observations)
SELECT min(d) AS first_date, max(d) AS last_date FROM d
"""

_FACT_COLUMNS = ["ObservationNo", "ServiceStationNo", "PriceDate", "hour", "FuelCode", "Price",
                 "Name", "MainComponent", "Company", "Suburb", "Postcode", "latitude",
                 "longitude", "HQCountry"]
_NUMERIC = ["ObservationNo", "ServiceStationNo", "Price", "latitude", "longitude"]

NULL_COUNTS_SQL = PRICE_FACT_CTE + " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM fact"
    for c in _FACT_COLUMNS)


def _describe(source: str, col: str, label: str | None) -> str:
    x = f"CAST({col} AS DOUBLE)"
    head = f"'{label}' AS column, " if label else ""
    return (f"SELECT {head}count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
            f"quantile_cont({x}, 0.75) AS q75, max({x}) AS max FROM {source}")


DESCRIBE_FACT_SQL = PRICE_FACT_CTE + " UNION ALL ".join(_describe("fact", c, c) for c in _NUMERIC)

RECORDED_PRICES_CTE = """
WITH vals AS (SELECT Price AS v FROM prices WHERE Price IS NOT NULL AND NOT isnan(Price))
"""

DESCRIBE_PRICES_SQL = RECORDED_PRICES_CTE + _describe("vals", "v", None)

PRICE_HISTOGRAM_SQL = RECORDED_PRICES_CTE + """
, b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals),
  w AS (SELECT lo, (hi - lo) / 30 AS w FROM b WHERE lo IS NOT NULL),
  g AS (SELECT vals.v, w.lo, w.w, CAST(floor((vals.v - w.lo) / w.w) AS INTEGER) AS g
        FROM vals, w),
  f AS (SELECT CASE WHEN v < lo + g * w THEN g - 1 WHEN v >= lo + (g + 1) * w THEN g + 1
                    ELSE g END AS b FROM g),
  c AS (SELECT least(greatest(b, 0), 29) AS bin, count(*) AS cnt FROM f GROUP BY 1)
SELECT CAST(r.range AS INTEGER) AS bin, w.lo + r.range * w.w AS bin_start,
       w.lo + (r.range + 1) * w.w AS bin_end, coalesce(c.cnt, 0) AS count
FROM w CROSS JOIN range(30) r LEFT JOIN c ON c.bin = r.range
"""

PRICE_DENSITY_SQL = RECORDED_PRICES_CTE + """
, st AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM vals),
  prm AS (SELECT n, s, lo, hi, s * pow(n, -0.2) AS h, (hi - lo) / 199 AS step FROM st
          WHERE n >= 2 AND s > 0),
  wts AS (SELECT v, count(*) AS w FROM vals GROUP BY v),
  grid AS (SELECT CAST(r.range AS INTEGER) AS i,
                  CASE WHEN r.range = 199 THEN prm.hi ELSE prm.lo + r.range * prm.step END AS x
           FROM prm CROSS JOIN range(200) r)
SELECT grid.i, grid.x,
       sum(wts.w * exp(-pow(grid.x - wts.v, 2) / (2 * prm.h * prm.h)))
         / sqrt(2 * pi()) / (prm.n * prm.h) AS density,
       sum(wts.w * exp(-pow(grid.x - wts.v, 2) / (2 * prm.h * prm.h)))
         / sqrt(2 * pi()) / (prm.n * prm.h) * prm.n * (prm.hi - prm.lo) / 30 AS scaled
FROM grid CROSS JOIN wts CROSS JOIN prm
GROUP BY grid.i, grid.x, prm.n, prm.h, prm.hi, prm.lo
"""

PRICE_BOX_STATS_SQL = PRICE_FACT_CTE + """
, q AS (SELECT Name, count(*) AS n, quantile_cont(Price, 0.25) AS q1,
               quantile_cont(Price, 0.5) AS median, quantile_cont(Price, 0.75) AS q3
        FROM fact WHERE Name IS NOT NULL AND Price IS NOT NULL GROUP BY Name),
  wk AS (SELECT f.Name,
                min(f.Price) FILTER (WHERE f.Price >= q.q1 - 1.5 * (q.q3 - q.q1)
                                       AND f.Price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS low,
                max(f.Price) FILTER (WHERE f.Price >= q.q1 - 1.5 * (q.q3 - q.q1)
                                       AND f.Price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high
         FROM fact f JOIN q ON q.Name = f.Name WHERE f.Price IS NOT NULL GROUP BY f.Name)
SELECT q.Name, q.n, q.q1, q.median, q.q3, wk.low, wk.high,
       (SELECT count(*) FROM fact f WHERE f.Name = q.Name AND f.Price IS NOT NULL
          AND (f.Price < wk.low OR f.Price > wk.high)) AS outliers
FROM q JOIN wk ON wk.Name = q.Name
"""


def _corr_cell(a: str, b: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    r = (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 "
         f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")
    if a == b:
        r = f"CASE WHEN ({r}) IS NOT NULL THEN 1.0 END"
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM fact"


CORRELATION_MATRIX_SQL = PRICE_FACT_CTE + " UNION ALL ".join(
    _corr_cell(a, b) for a in _NUMERIC for b in _NUMERIC)

WEEKLY_AVG_PRICE_CTE = r"""
WITH rows AS (
  SELECT p.FuelCode, CASE WHEN isnan(p.Price) THEN NULL ELSE p.Price END AS Price,
         CASE WHEN regexp_matches(o.PriceDate, '^\d{4}-\d{2}-\d{2}$')
              THEN CAST(try_strptime(o.PriceDate, '%Y-%m-%d') AS DATE) END AS d
  FROM observations o LEFT JOIN prices p ON p.Observation = o.ObservationNo),
weekly AS (
  SELECT FuelCode, CAST(d + CAST((8 - isodow(d)) % 7 AS INTEGER) AS DATE) AS PriceDate,
         avg(Price) AS AvgPrice
  FROM rows WHERE FuelCode IS NOT NULL AND d IS NOT NULL AND Price IS NOT NULL
  GROUP BY 1, 2)
"""

WEEKLY_AVG_PRICE_SQL = WEEKLY_AVG_PRICE_CTE + "SELECT * FROM weekly"


def _pivot_columns(key: str, value: str, agg: str) -> str:
    return ", ".join(f"{agg}({value}) FILTER (WHERE {key} = '{c}') AS {c}" for c in FUEL_CODES)


_CODES = ", ".join(f"'{c}'" for c in FUEL_CODES)

WEEKLY_PRICE_PIVOT_SQL = WEEKLY_AVG_PRICE_CTE + (
    f"SELECT PriceDate, {_pivot_columns('FuelCode', 'AvgPrice', 'first')} FROM weekly "
    f"WHERE FuelCode IN ({_CODES}) GROUP BY PriceDate")

DAILY_PRICE_PIVOT_SQL = PRICE_FACT_CTE + (
    f"SELECT PriceDate, {_pivot_columns('FuelCode', 'Price', 'avg')} FROM fact "
    f"WHERE PriceDate IS NOT NULL AND Price IS NOT NULL AND FuelCode IN ({_CODES}) "
    f"GROUP BY PriceDate")

HOURLY_PRICE_PIVOT_SQL = PRICE_FACT_CTE + (
    f"SELECT hour, {_pivot_columns('FuelCode', 'Price', 'avg')} FROM fact "
    f"WHERE PriceDate = DATE '2023-02-23' AND hour IS NOT NULL AND Price IS NOT NULL "
    f"AND FuelCode IN ({_CODES}) GROUP BY hour")

PIVOT_GAP_COUNTS_SQL = "WITH pv AS (" + DAILY_PRICE_PIVOT_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS FuelCode, count(*) FILTER (WHERE {c} IS NULL) AS missing FROM pv"
    for c in FUEL_CODES)

FACT_PREVIEW_SQL = PRICE_FACT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ObservationNo ASC NULLS LAST, FuelCode ASC NULLS LAST,
         Price ASC NULLS LAST, Company ASC NULLS LAST, Suburb ASC NULLS LAST) AS INTEGER) AS rank,
       ObservationNo, FuelCode, Price, Company, Suburb
FROM fact
ORDER BY ObservationNo ASC NULLS LAST, FuelCode ASC NULLS LAST, Price ASC NULLS LAST,
         Company ASC NULLS LAST, Suburb ASC NULLS LAST
LIMIT 5
"""


def _long_numeric(col: str) -> str:
    return f"SELECT rid, '{col}' AS col, CAST({col} AS DOUBLE) AS v FROM numbered"


COMPONENT_INDICATOR_CORRELATION_SQL = PRICE_FACT_CTE + """
, comps AS (SELECT DISTINCT MainComponent AS c FROM fuels WHERE MainComponent IS NOT NULL),
  long AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS v, MainComponent FROM fact" for c in _NUMERIC) + """),
  pairs AS (SELECT col, comps.c, v, CASE WHEN MainComponent = comps.c THEN 1.0 ELSE 0.0 END AS i
            FROM long CROSS JOIN comps WHERE v IS NOT NULL)
SELECT col AS "column", c AS component,
       CASE WHEN regr_sxx(v, i) * regr_syy(v, i) > 0
            THEN regr_sxy(v, i) / sqrt(regr_sxx(v, i) * regr_syy(v, i)) END AS r
FROM pairs GROUP BY col, c
"""


def _join_account(step: int, before: str, after: str, joined: str, key: str, partner: str) -> str:
    """Totals of the join of ``before`` with table ``joined`` on key = partner, which gives ``after``."""
    return f"""
SELECT {step} AS step, '{joined}' AS joined, (SELECT count(*) FROM {before}) AS rows_before,
       (SELECT count(*) FROM {after}) AS rows_after,
       (SELECT count(*) FROM {before} b WHERE NOT EXISTS (SELECT 1 FROM {joined} j WHERE j.{partner} = b.{key})) AS unmatched,
       (SELECT count(*) FROM {joined} j WHERE NOT EXISTS (SELECT 1 FROM {before} b WHERE j.{partner} = b.{key})) AS unused,
       (SELECT count(*) FROM (SELECT {partner} FROM {joined} WHERE {partner} IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys"""


AUDIT_ARCHIVE_JOINS_SQL = """
WITH j0 AS (SELECT ObservationNo, ServiceStationNo FROM observations),
j1 AS (SELECT j0.*, FuelCode FROM j0 LEFT JOIN prices ON Observation = ObservationNo),
j2 AS (SELECT j1.* FROM j1 LEFT JOIN fuels ON Fuel = FuelCode),
j3 AS (SELECT j2.*, Brand FROM j2 LEFT JOIN stations s ON s.ServiceStationNo = j2.ServiceStationNo),
j4 AS (SELECT j3.* FROM j3 LEFT JOIN companies ON Company = Brand)
""" + " UNION ALL ".join([
    _join_account(1, "j0", "j1", "prices", "ObservationNo", "Observation"),
    _join_account(2, "j1", "j2", "fuels", "FuelCode", "Fuel"),
    _join_account(3, "j2", "j3", "stations", "ServiceStationNo", "ServiceStationNo"),
    _join_account(4, "j3", "j4", "companies", "Brand", "Company")])
