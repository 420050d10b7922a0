"""Reference SQL (DuckDB dialect) for the feed jobs, over the raw and keyed tables."""

_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_FEED_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
_NUMERIC_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER')"


def _number(doc: str, path: str) -> str:
    """A JSON number or decimal text at ``path`` as DOUBLE, else NULL."""
    t = f"json_type({doc}, '{path}')"
    s = f"json_extract_string({doc}, '{path}')"
    return (f"CASE WHEN {t} IN {_NUMERIC_TYPES} THEN TRY_CAST({s} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_matches({s}, '{_DECIMAL}') "
            f"THEN TRY_CAST(trim({s}) AS DOUBLE) END")


def _feed_time(doc: str, path: str) -> str:
    t = f"json_type({doc}, '{path}')"
    s = f"json_extract_string({doc}, '{path}')"
    return (f"CASE WHEN {t} = 'VARCHAR' AND regexp_matches({s}, '{_FEED_TIME}') "
            f"THEN try_strptime({s}, '%d/%m/%Y %H:%M:%S') END")


def _all_filled(doc: str, exempt: tuple[str, ...] = ()) -> str:
    value = f"""coalesce(json_extract_string({doc}, '$."' || k || '"'), '') <> ''"""
    if exempt:
        keys = ", ".join(f"'{e}'" for e in exempt)
        value = f"(k IN ({keys}) OR {value})"
    return f"coalesce(list_bool_and(list_transform(json_keys({doc}), lambda k: {value})), TRUE)"


MESSAGES_CTE = """
WITH msg AS (
  SELECT seq, topic, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN CAST(payload AS JSON) END AS j
  FROM feed_messages),
pc AS (
  SELECT seq, topic, payload, j,
         json_extract_string(j, '$.stationcode') AS stationcode,
         json_extract_string(j, '$.fueltype') AS fueltype,
         """ + _number("j", "$.price") + """ AS price,
         """ + _feed_time("j", "$.lastupdated") + """ AS lastupdated,
         json_exists(j, '$.stationcode') AND json_exists(j, '$.fueltype')
           AND """ + _all_filled("j") + """ AS complete
  FROM msg WHERE topic = 'feeds/raw/price'),
prices_checked AS (
  SELECT *, CASE WHEN j IS NULL THEN 'bad_json'
                 WHEN price IS NULL OR isnan(price) OR price < 0 OR price > 1000 THEN 'bad_price'
                 WHEN lastupdated IS NULL THEN 'bad_time'
                 WHEN NOT complete THEN 'incomplete' END AS reason
  FROM pc),
sc AS (
  SELECT seq, topic, payload, j,
         CASE WHEN json_type(j, '$.location') = 'OBJECT' THEN json_extract(j, '$.location') END
           AS loc,
         json_extract_string(j, '$.code') AS code,
         json_extract_string(j, '$.stationid') AS stationid,
         json_extract_string(j, '$.brandid') AS brandid,
         json_extract_string(j, '$.brand') AS brand,
         json_extract_string(j, '$.name') AS name,
         json_extract_string(j, '$.address') AS address,
         json_exists(j, '$.code') AND json_exists(j, '$.brand') AND json_exists(j, '$.name')
           AND json_exists(j, '$.address')
           AND """ + _all_filled("j", ("brandid", "stationid")) + """ AS complete
  FROM msg WHERE topic = 'feeds/raw/station'),
stations_checked AS (
  SELECT *, CASE WHEN j IS NULL THEN 'bad_json'
                 WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_location'
                 WHEN NOT complete THEN 'incomplete' END AS reason
  FROM (SELECT *, """ + _number("loc", "$.latitude") + """ AS latitude,
               """ + _number("loc", "$.longitude") + """ AS longitude FROM sc)),
clean_prices AS (
  SELECT seq, stationcode, fueltype, price, lastupdated FROM prices_checked WHERE reason IS NULL),
clean_stations AS (
  SELECT seq, code, stationid, brandid, brand, name, address, latitude, longitude
  FROM stations_checked WHERE reason IS NULL),
seed AS (
  SELECT coalesce(max(lastupdated), TIMESTAMP '2023-01-01 12:00:00') AS mark FROM live_prices),
kept AS (
  SELECT seq, stationcode, fueltype, price, lastupdated FROM (
    SELECT c.*, max(lastupdated) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                       AND 1 PRECEDING) AS prior
    FROM clean_prices c), seed
  WHERE lastupdated >= seed.mark AND (prior IS NULL OR lastupdated >= prior)),
orphans AS (
  SELECT k.* FROM kept k
  WHERE NOT EXISTS (SELECT 1 FROM live_stations s WHERE s.code = k.stationcode)
    AND NOT EXISTS (SELECT 1 FROM clean_stations c WHERE c.code = k.stationcode AND c.seq < k.seq)),
enriched AS (
  SELECT k.seq, k.fueltype, k.price, k.lastupdated,
         CASE WHEN c.seq IS NOT NULL THEN c.code ELSE s.code END AS code,
         CASE WHEN c.seq IS NOT NULL THEN c.stationid ELSE s.stationid END AS stationid,
         CASE WHEN c.seq IS NOT NULL THEN c.brandid ELSE s.brandid END AS brandid,
         CASE WHEN c.seq IS NOT NULL THEN c.brand ELSE s.brand END AS brand,
         CASE WHEN c.seq IS NOT NULL THEN c.name ELSE s.name END AS name,
         CASE WHEN c.seq IS NOT NULL THEN c.address ELSE s.address END AS address,
         CASE WHEN c.seq IS NOT NULL THEN c.latitude ELSE s.latitude END AS latitude,
         CASE WHEN c.seq IS NOT NULL THEN c.longitude ELSE s.longitude END AS longitude
  FROM kept k
  ASOF LEFT JOIN clean_stations c ON c.code = k.stationcode AND k.seq > c.seq
  LEFT JOIN live_stations s ON s.code = k.stationcode
  WHERE c.seq IS NOT NULL OR s.code IS NOT NULL)
"""

CLEAN_PRICE_MESSAGES_SQL = MESSAGES_CTE + "SELECT * FROM clean_prices"

CLEAN_STATION_MESSAGES_SQL = MESSAGES_CTE + "SELECT * FROM clean_stations"

REJECTED_MESSAGES_SQL = MESSAGES_CTE + """
SELECT seq, topic, reason, payload FROM prices_checked WHERE reason IS NOT NULL
UNION ALL
SELECT seq, topic, reason, payload FROM stations_checked WHERE reason IS NOT NULL
"""

LATEST_UPDATE_MARK_SQL = """
SELECT coalesce(max(lastupdated), TIMESTAMP '2023-01-01 12:00:00') AS mark FROM live_prices
"""

GATE_STALE_PRICES_SQL = MESSAGES_CTE + "SELECT * FROM kept"

ORPHAN_PRICE_MESSAGES_SQL = MESSAGES_CTE + "SELECT * FROM orphans"

ENRICH_PRICE_MESSAGES_SQL = MESSAGES_CTE + "SELECT * FROM enriched"

UPSERT_STATION_STORE_SQL = MESSAGES_CTE + """
, u AS (SELECT -4611686018427387904 AS seq, code, stationid, brandid, brand, name, address,
               latitude, longitude FROM live_stations
        UNION ALL SELECT * FROM clean_stations)
SELECT code, stationid, brandid, brand, name, address, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY seq DESC) AS k FROM u) WHERE k = 1
"""

UPSERT_PRICE_STORE_SQL = MESSAGES_CTE + """
, known AS (SELECT * FROM kept EXCEPT ALL SELECT * FROM orphans),
  latest AS (SELECT stationcode, fueltype, lastupdated, arg_max(price, seq) AS price,
                    min(seq) AS first FROM known GROUP BY 1, 2, 3),
  base AS (SELECT coalesce(max(price_id), 0) AS b FROM live_prices)
SELECT s.price_id, s.stationcode, s.fueltype, coalesce(l.price, s.price) AS price, s.lastupdated
FROM live_prices s LEFT JOIN latest l ON l.stationcode = s.stationcode
  AND l.fueltype = s.fueltype AND l.lastupdated = s.lastupdated
UNION ALL
SELECT base.b + 1 + l.first, l.stationcode, l.fueltype, l.price, l.lastupdated
FROM latest l, base
WHERE NOT EXISTS (SELECT 1 FROM live_prices s WHERE l.stationcode = s.stationcode
                  AND l.fueltype = s.fueltype AND l.lastupdated = s.lastupdated)
"""

DASHBOARD_HISTORY_SQL = ("WITH store AS (" + UPSERT_PRICE_STORE_SQL + "), codes AS (" + UPSERT_STATION_STORE_SQL + """),
reports AS (
  SELECT stationcode AS code, fueltype, lastupdated, CASE WHEN NOT isnan(price) THEN price END AS price
  FROM store WHERE lastupdated IS NOT NULL AND stationcode IN (SELECT code FROM codes)),
days AS (SELECT DISTINCT CAST(lastupdated AS DATE) AS day FROM reports),
spans AS (
  SELECT day, 'today' AS span, r.* FROM days JOIN reports r ON CAST(lastupdated AS DATE) = day
  UNION ALL
  SELECT day, 'month', r.* FROM days JOIN reports r
    ON lastupdated > CAST(day AS TIMESTAMP) - INTERVAL 30 DAY AND lastupdated < day + INTERVAL 1 DAY),
scoped AS (
  SELECT *, fueltype AS scope FROM spans WHERE fueltype IS NOT NULL
  UNION ALL SELECT *, NULL FROM spans)
SELECT day, span, scope AS fueltype, count(*) AS reports, count(DISTINCT code) AS stations,
       avg(price) AS avg_price, min(price) AS cheapest_price,
       (first(struct_pack(f := fueltype) ORDER BY price, code, fueltype NULLS LAST)
        FILTER (price IS NOT NULL)).f AS cheapest_fuel
FROM scoped GROUP BY day, span, scope
""")

PRICE_SERIES_SQL = MESSAGES_CTE + """
SELECT stationcode, fueltype,
       list({'seq': seq, 'lastupdated': lastupdated, 'price': price} ORDER BY seq) AS points,
       count(*) AS n
FROM clean_prices GROUP BY stationcode, fueltype
"""

PRICE_SERIES_POINTS_SQL = MESSAGES_CTE + """
SELECT stationcode, fueltype,
       row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY seq) - 1 AS pos,
       seq, lastupdated, price
FROM clean_prices
"""

PRICE_VALUE_SEQUENCE_SQL = MESSAGES_CTE + """
SELECT row_number() OVER (ORDER BY seq) - 1 AS idx, seq,
  CASE WHEN j IS NULL THEN 0.0
       WHEN json_type(j, '$.price') = 'VARCHAR' AND json_extract_string(j, '$.price') = 'NaN'
         THEN CAST('NaN' AS DOUBLE)
       ELSE coalesce(""" + _number("j", "$.price") + """, 0.0) END AS value
FROM msg WHERE topic = 'feeds/raw/price'
"""

TODAY_PRICE_MESSAGES_SQL = MESSAGES_CTE + """
SELECT seq, payload FROM msg
WHERE topic = 'feeds/raw/price' AND j IS NOT NULL
  AND json_type(j, '$.lastupdated') = 'VARCHAR'
  AND contains(json_extract_string(j, '$.lastupdated'), '01/06/2024')
"""

HISTORY_PLUS_LIVE_SQL = MESSAGES_CTE + """
, hist AS (
  SELECT -4611686018427387904 AS seq, p.fueltype, p.price, p.lastupdated, s.code, s.stationid,
         s.brandid, s.brand, s.name, s.address, s.latitude, s.longitude
  FROM live_prices p JOIN live_stations s ON s.code = p.stationcode
  WHERE p.lastupdated > TIMESTAMP '2024-04-15 00:00:00'),
  live AS (SELECT * FROM enriched WHERE lastupdated > TIMESTAMP '2024-04-15 00:00:00'),
  u AS (SELECT * FROM hist UNION ALL SELECT * FROM live)
SELECT fueltype, price, lastupdated, code, stationid, brandid, brand, name, address, latitude,
       longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY code, fueltype, lastupdated ORDER BY seq DESC) AS k
  FROM u) WHERE k = 1
"""

STREAM_DAILY_FUEL_AVG_SQL = MESSAGES_CTE + """
SELECT CAST(lastupdated AS DATE) AS day, fueltype, count(*) AS reports, avg(price) AS avg_price
FROM kept GROUP BY 1, 2
"""

SNAPSHOT_ELEMENTS_CTE = """
WITH st AS (SELECT snapshot_id, fetched_at, unnest(stations) AS s,
                   generate_subscripts(stations, 1) - 1 AS pos FROM snapshots),
     pr AS (SELECT snapshot_id, fetched_at, unnest(prices) AS p,
                   generate_subscripts(prices, 1) - 1 AS pos FROM snapshots)
"""

RAW_SNAPSHOT_STATIONS_SQL = SNAPSHOT_ELEMENTS_CTE + """
SELECT snapshot_id, CAST(pos AS INTEGER) AS pos, s.code, s.brand, s.name, s.address,
       s.location.latitude AS latitude, s.location.longitude AS longitude FROM st
"""

RAW_SNAPSHOT_PRICES_SQL = SNAPSHOT_ELEMENTS_CTE + """
SELECT snapshot_id, CAST(pos AS INTEGER) AS pos, p.stationcode, p.fueltype, p.price,
       p.lastupdated FROM pr
"""

PUBLISH_SNAPSHOT_MESSAGES_SQL = SNAPSHOT_ELEMENTS_CTE + r"""
, msgs AS (
  SELECT snapshot_id, 0 AS kind, CAST(NULL AS TIMESTAMP) AS t, pos, 'station' AS topic,
         s.code AS code, CAST(NULL AS VARCHAR) AS fueltype, CAST(NULL AS VARCHAR) AS price,
         CAST(NULL AS VARCHAR) AS lastupdated, CAST(to_json(s) AS VARCHAR) AS payload FROM st
  UNION ALL
  SELECT snapshot_id, 1, t, pos, 'price', p.stationcode, p.fueltype, p.price, p.lastupdated,
         CAST(to_json(p) AS VARCHAR) FROM (
    SELECT *, CASE WHEN regexp_matches(p.lastupdated,
                     '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$')
                   THEN try_strptime(p.lastupdated, '%d/%m/%Y %H:%M:%S') END AS t FROM pr)
  WHERE t >= fetched_at - INTERVAL 30 DAY)
SELECT snapshot_id,
       row_number() OVER (ORDER BY snapshot_id, kind, t NULLS FIRST, pos) AS ord,
       topic, code, fueltype, price, lastupdated, payload
FROM msgs
"""
