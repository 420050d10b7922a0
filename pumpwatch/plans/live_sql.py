"""Reference SQL (DuckDB dialect) for the jobs that run the live feed."""

from pumpwatch.plans.feed_sql import MESSAGES_CTE, PUBLISH_SNAPSHOT_MESSAGES_SQL, UPSERT_PRICE_STORE_SQL, \
    UPSERT_STATION_STORE_SQL

RUN_LIVE_FEED_SQL = MESSAGES_CTE + """
, bad AS (SELECT seq, reason FROM prices_checked WHERE reason IS NOT NULL
          UNION ALL SELECT seq, reason FROM stations_checked WHERE reason IS NOT NULL)
SELECT seq, topic,
       CASE WHEN topic NOT IN ('feeds/raw/price', 'feeds/raw/station') THEN 'ignored'
            WHEN seq IN (SELECT seq FROM bad) THEN 'rejected'
            WHEN seq IN (SELECT seq FROM orphans) THEN 'orphan'
            WHEN topic = 'feeds/raw/price' AND seq NOT IN (SELECT seq FROM kept) THEN 'stale'
            ELSE 'stored' END AS outcome,
       (SELECT reason FROM bad b WHERE b.seq = m.seq) AS reason
FROM feed_messages m
"""

RECOVER_LOST_PRICES_SQL = MESSAGES_CTE + f"""
, store AS ({UPSERT_PRICE_STORE_SQL}), codes AS ({UPSERT_STATION_STORE_SQL}),
lost AS (
  SELECT *, 'orphan' AS cause FROM orphans
  UNION ALL SELECT *, 'stale' FROM clean_prices WHERE seq NOT IN (SELECT seq FROM kept))
SELECT max(seq) AS seq, stationcode, fueltype, arg_max(price, seq) AS price, lastupdated,
       arg_max(cause, seq) AS cause
FROM lost l
WHERE stationcode IN (SELECT code FROM codes)
  AND NOT EXISTS (SELECT 1 FROM store s WHERE s.stationcode = l.stationcode
                  AND s.fueltype = l.fueltype AND s.lastupdated = l.lastupdated)
GROUP BY stationcode, fueltype, lastupdated
"""

LOAD_SNAPSHOTS_SQL = f"""
WITH sent AS ({PUBLISH_SNAPSHOT_MESSAGES_SQL}),
feed_messages AS (SELECT ord AS seq, 'feeds/raw/' || topic AS topic, payload FROM sent),
""" + MESSAGES_CTE.strip().removeprefix("WITH") + """
, written AS (
  SELECT stationcode, fueltype, lastupdated, arg_max(price, seq) AS price, max(seq) AS seq
  FROM kept WHERE seq NOT IN (SELECT seq FROM orphans) GROUP BY ALL)
SELECT stationcode, fueltype, lastupdated, w.price, snapshot_id
FROM (SELECT * FROM written) w JOIN (SELECT ord, snapshot_id FROM sent) s ON s.ord = w.seq
"""

LIVE_PRICE_SERIES_SQL = MESSAGES_CTE + """
, p AS (SELECT c.*, m.received_at, lag(m.received_at) OVER w AS before
        FROM clean_prices c JOIN feed_messages m USING (seq)
        WINDOW w AS (PARTITION BY stationcode, fueltype ORDER BY m.received_at, seq)),
r AS (SELECT *, count(*) FILTER (before IS NULL OR received_at > before + INTERVAL 7 DAY)
                OVER (PARTITION BY stationcode, fueltype ORDER BY received_at, seq) AS run FROM p)
SELECT stationcode, fueltype, min(received_at) AS opened, max(received_at) AS last_arrival, count(*) AS points,
       arg_min(price, (received_at, seq)) AS first_price, arg_max(price, (received_at, seq)) AS last_price,
       (SELECT max(received_at) FROM feed_messages) > max(received_at) + INTERVAL 7 DAY AS closed
FROM r GROUP BY stationcode, fueltype, run
"""

JOIN_WAITING_PRICES_SQL = MESSAGES_CTE + """
, s AS (SELECT c.code, m.received_at, seq, {'seq': seq, 'brand': c.brand, 'name': c.name, 'address': c.address} AS s
        FROM clean_stations c JOIN feed_messages m USING (seq)),
p AS (SELECT c.*, m.received_at FROM clean_prices c JOIN feed_messages m USING (seq)),
e AS (SELECT stationcode AS code, received_at, seq, NULL AS s FROM p UNION ALL SELECT * FROM s),
near AS (SELECT seq, last_value(s IGNORE NULLS) OVER (PARTITION BY code ORDER BY received_at, seq) AS b FROM e),
firsts AS (SELECT code, min(received_at) AS since, arg_min(s, (received_at, seq)) AS f FROM s GROUP BY code),
found AS (
  SELECT p.*, CASE WHEN b IS NOT NULL THEN 'known' WHEN since <= received_at + INTERVAL 24 HOUR THEN 'waited'
                   ELSE 'orphan' END AS outcome, b, f
  FROM p JOIN near USING (seq) LEFT JOIN firsts ON firsts.code = p.stationcode),
taken AS (SELECT *, CASE outcome WHEN 'known' THEN b WHEN 'waited' THEN f END AS t FROM found)
SELECT seq, stationcode, fueltype, price, lastupdated, outcome, t.seq AS station_seq, t.brand AS brand, t.name AS name,
       t.address AS address
FROM taken
"""

REFRESH_CHANGED_DAYS_SQL = MESSAGES_CTE + f"""
, store AS ({UPSERT_PRICE_STORE_SQL}),
touched AS (SELECT DISTINCT CAST(lastupdated AS DATE) AS day FROM kept WHERE seq NOT IN (SELECT seq FROM orphans))
SELECT CAST(lastupdated AS DATE) AS day, fueltype, count(*) AS reports, avg(CASE WHEN NOT isnan(price) THEN price END)
         AS avg_price, min(CASE WHEN NOT isnan(price) THEN price END) AS cheapest_price,
       CAST(lastupdated AS DATE) IN (SELECT day FROM touched) AS renewed
FROM store WHERE lastupdated IS NOT NULL AND fueltype IS NOT NULL GROUP BY ALL
"""
