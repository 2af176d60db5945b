"""Reference SQL (DuckDB) for the reports over the clean and dead-letter topics.

Tables are views under their own names (``clean_events``, ``dead_letters``).
Each constant states what one report returns, independently of the Spark
plan, and the tests compare the two.  The shared first part reads each clean
message leniently: a key of the wrong JSON type is null, an integer read as
text gives its digits.
"""


def _is_int(path: str) -> str:
    """DuckDB test for a JSON integer that fits a BIGINT at ``path``."""
    return (
        f"(json_type(j, '{path}') = 'BIGINT' OR (json_type(j, '{path}') = 'UBIGINT' "
        f"AND CAST(json_extract(j, '{path}') AS UBIGINT) <= 9223372036854775807))"
    )


def _text(path: str, name: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' OR {_is_int(path)} THEN json_extract_string(j, '{path}') END AS {name}"


# Lenient flat columns of the clean topic.
PARSED_CLEAN = f"""
WITH j AS (
  SELECT kafka_partition, kafka_offset, broker_ts,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM clean_events
), parsed AS (
  SELECT kafka_partition, kafka_offset,
    {_text('$."event-type"', 'event_type')},
    CASE WHEN {_is_int('$.time')} THEN CAST(json_extract(j, '$.time') AS BIGINT) END AS time,
    {_text('$."user-id"', 'user_id')},
    {_text('$.country_name', 'country_name')},
    {_text('$.platform', 'platform')},
    CASE WHEN json_type(j, '$.purchase_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.purchase_value') AS DOUBLE) END AS purchase_value,
    {_text('$."product-id"', 'product_id')},
    {_text('$."user-a"', 'user_a')},
    {_text('$."user-b"', 'user_b')}
  FROM j
), events AS (
  SELECT *, make_timestamp(time * 1000) AS ts FROM parsed
), dim AS (
  -- Earliest init per user; ties by country name, then platform, nulls first.
  SELECT uid, first.c AS country_name, first.p AS platform FROM (
    SELECT user_id AS uid,
           arg_min({{'c': country_name, 'p': platform}},
                   (time, country_name IS NOT NULL, country_name, platform IS NOT NULL, platform)) AS first
    FROM events
    WHERE event_type = 'init' AND user_id IS NOT NULL AND time IS NOT NULL
    GROUP BY user_id
  )
)
"""

USER_DIM = PARSED_CLEAN + "SELECT uid, country_name, platform FROM dim"

MINUTE_PURCHASE_METRICS = PARSED_CLEAN + """
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
       COUNT(*) AS purchase_count, SUM(purchase_value) AS revenue, COUNT(DISTINCT user_id) AS distinct_users
FROM events WHERE event_type = 'in-app-purchase' AND ts IS NOT NULL
GROUP BY 1, 2
"""

HOURLY_PURCHASE_METRICS = PARSED_CLEAN + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS purchase_count, SUM(purchase_value) AS revenue, COUNT(DISTINCT user_id) AS distinct_users
FROM events WHERE event_type = 'in-app-purchase' AND ts IS NOT NULL
GROUP BY 1, 2
"""

MINUTE_REVENUE_BY_COUNTRY = PARSED_CLEAN + """
SELECT time_bucket(INTERVAL 1 MINUTE, e.ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, e.ts) + INTERVAL 1 MINUTE AS window_end,
       COALESCE(d.country_name, 'UNKNOWN') AS country_name, SUM(e.purchase_value) AS revenue
FROM events e LEFT JOIN dim d ON e.user_id = d.uid
WHERE e.event_type = 'in-app-purchase' AND e.ts IS NOT NULL
GROUP BY 1, 2, 3
"""

MINUTE_MATCHES_BY_COUNTRY = PARSED_CLEAN + """
, slots AS (
  SELECT ts, user_a AS uid FROM events WHERE event_type = 'match'
  UNION ALL
  SELECT ts, user_b AS uid FROM events WHERE event_type = 'match'
)
SELECT time_bucket(INTERVAL 1 MINUTE, s.ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, s.ts) + INTERVAL 1 MINUTE AS window_end,
       COALESCE(d.country_name, 'UNKNOWN') AS country_name, COUNT(*) AS matches
FROM slots s LEFT JOIN dim d ON s.uid = d.uid
WHERE s.ts IS NOT NULL
GROUP BY 1, 2, 3
"""

MINUTE_MATCH_VOLUME = PARSED_CLEAN + """
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
       COUNT(*) AS matches
FROM events WHERE event_type = 'match' AND ts IS NOT NULL
GROUP BY 1, 2
"""

DAILY_REPORT = PARSED_CLEAN + """
SELECT CAST(ts AS DATE) AS event_date, country_name, platform, COUNT(DISTINCT user_id) AS distinct_users
FROM events WHERE event_type = 'init' AND time IS NOT NULL
GROUP BY 1, 2, 3
"""

PURCHASERS_WITHOUT_INIT = PARSED_CLEAN + """
SELECT e.user_id, COUNT(*) AS purchases, SUM(e.purchase_value) AS revenue
FROM events e
WHERE e.event_type = 'in-app-purchase' AND e.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.uid = e.user_id)
GROUP BY e.user_id
"""

CONFLICTING_INITS = PARSED_CLEAN + """
, per_user AS (
  SELECT user_id AS uid, COUNT(*) AS inits,
         COUNT(DISTINCT (COALESCE(country_name, chr(0)) || chr(1) || COALESCE(platform, chr(0)),
                         country_name IS NULL, platform IS NULL)) AS pairs
  FROM events WHERE event_type = 'init' AND user_id IS NOT NULL AND time IS NOT NULL
  GROUP BY user_id
)
SELECT p.uid, p.inits, p.pairs, d.country_name, d.platform
FROM per_user p JOIN dim d ON p.uid = d.uid
WHERE p.pairs > 1
"""

MATCH_PLAYER_SLOTS = PARSED_CLEAN + """
SELECT kafka_partition, kafka_offset, 'a' AS slot, ts, user_a AS uid FROM events WHERE event_type = 'match'
UNION ALL
SELECT kafka_partition, kafka_offset, 'b' AS slot, ts, user_b AS uid FROM events WHERE event_type = 'match'
"""

ENRICH_PURCHASES = PARSED_CLEAN + """
SELECT e.kafka_partition, e.kafka_offset, e.ts, e.purchase_value, e.user_id,
       COALESCE(d.country_name, 'UNKNOWN') AS country_name
FROM events e LEFT JOIN dim d ON e.user_id = d.uid
WHERE e.event_type = 'in-app-purchase'
"""

# Dead-letter envelopes: reason text, stage prefix and the replay decision.
ENVELOPES = """
WITH j AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM dead_letters
), env AS (
  SELECT kafka_partition, kafka_offset,
    CASE WHEN json_type(j, '$.reason') = 'VARCHAR' THEN json_extract_string(j, '$.reason') END AS reason,
    json_type(j, '$.original') AS original_type
  FROM j
), staged AS (
  SELECT *, CASE WHEN position(': ' IN reason) > 0
                  AND split_part(reason, ': ', 1) IN ('decode', 'schema', 'transform')
                 THEN split_part(reason, ': ', 1) END AS stage
  FROM env
)
"""

DEAD_LETTERS_BY_REASON = ENVELOPES + "SELECT stage, reason, COUNT(*) AS dead_letters FROM staged GROUP BY 1, 2"

DLQ_REPLAY_COUNTERS = ENVELOPES + """
SELECT COUNT(*) FILTER (WHERE original_type = 'OBJECT') AS replayed,
       COUNT(*) FILTER (WHERE original_type IS DISTINCT FROM 'OBJECT') AS skipped
FROM staged
"""
