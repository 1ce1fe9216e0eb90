"""Reference SQL for the jobs, written for DuckDB over the landed tables
(views named ``tick_records``, ``feed_messages``, ``catalog_snapshots`` and
``candle_archive``). Each statement states what a job returns, independently
of the Spark code, and the test suite compares the two. Times come out as UTC
timestamps without zone.
"""

from __future__ import annotations

_NUMBERS = ["price", "volume_24h", "low_24h", "high_24h", "price_per_chg_24h", "best_ask", "best_bid"]
_KEYS = ["timestamp", "type", "product_id"] + _NUMBERS


def _number_ok(name: str) -> str:
    return (f"json_type(value, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"AND isfinite(json_extract(value, '$.{name}')::DOUBLE)")


# Typed ticks of the tick topic, with the reason a record fails (null if it decodes).
DECODED_RECORDS_CTE = f"""
records AS (
  SELECT DISTINCT ON (record_id) record_id, topic_partition, partition_offset,
         broker_time AT TIME ZONE 'UTC' AS broker_time, value
  FROM tick_records ORDER BY record_id
),
checked AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR value = '' THEN 'empty'
      WHEN NOT coalesce(json_valid(value), false) OR left(ltrim(value), 1) <> '{{' THEN 'malformed_json'
      WHEN len(json_keys(value)) <> 10
        OR list_sort(json_keys(value)) <> {sorted(_KEYS)!r}::VARCHAR[] THEN 'key_set'
      WHEN NOT (json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                AND json_type(value, '$.type') = 'VARCHAR'
                AND json_type(value, '$.product_id') = 'VARCHAR'
                AND {' AND '.join(_number_ok(n) for n in _NUMBERS)}) THEN 'bad_value'
    END AS reason
  FROM records
),
ticks AS (
  SELECT record_id, topic_partition, partition_offset, broker_time,
         json_extract(value, '$.timestamp')::BIGINT AS timestamp,
         json_extract_string(value, '$.type') AS type,
         json_extract_string(value, '$.product_id') AS product_id,
         {', '.join(f"json_extract(value, '$.{n}')::DOUBLE AS {n}" for n in _NUMBERS)},
         make_timestamp(json_extract(value, '$.timestamp')::BIGINT * 1000) AS event_time,
         json_extract(value, '$.best_ask')::DOUBLE - json_extract(value, '$.best_bid')::DOUBLE AS spread
  FROM checked WHERE reason IS NULL
)"""

DECODED_TICKS_SQL = f"WITH {DECODED_RECORDS_CTE} SELECT * FROM ticks"

QUARANTINED_RECORDS_SQL = f"""WITH {DECODED_RECORDS_CTE}
SELECT record_id, topic_partition, partition_offset, broker_time, value, reason
FROM checked WHERE reason IS NOT NULL"""


def candles_sql(window_ms: int, with_hour: bool = False) -> str:
    """Candles of every product over epoch-aligned windows of ``window_ms``."""
    hour = ", strftime(window_start, '%Y-%m-%d-%H') AS window_hour" if with_hour else ""
    return f"""WITH {DECODED_RECORDS_CTE},
agg AS (
  SELECT product_id, timestamp - timestamp % {window_ms} AS ws,
    first(price ORDER BY timestamp, broker_time, topic_partition, partition_offset) AS price_open,
    first(price ORDER BY timestamp DESC, broker_time DESC, topic_partition DESC, partition_offset DESC) AS price_close,
    max(price) AS price_high, min(price) AS price_low, avg(price) AS avg_price,
    avg(volume_24h) AS avg_volume, avg(spread) AS avg_spread,
    max(high_24h) AS high_24h, min(low_24h) AS low_24h
  FROM ticks GROUP BY product_id, ws
),
c AS (
  SELECT product_id, make_timestamp(ws * 1000) AS window_start,
    make_timestamp((ws + {window_ms}) * 1000) AS window_end,
    price_open, price_close, price_high, price_low, avg_price, avg_volume, avg_spread,
    CASE WHEN high_24h <> low_24h THEN (avg_price - low_24h) / (high_24h - low_24h) END AS ind_vlty,
    high_24h, low_24h
  FROM agg
)
SELECT *{hour} FROM c"""


MINUTE_CANDLES_SQL = candles_sql(60_000, with_hour=True)
FIVE_MINUTE_CANDLES_SQL = candles_sql(300_000)
HOURLY_CANDLES_SQL = candles_sql(3_600_000)

PER_TICK_METRICS_SQL = f"""WITH {DECODED_RECORDS_CTE}
SELECT record_id, product_id, date_trunc('second', event_time) AS timestamp, price, low_24h,
  high_24h, price_per_chg_24h, volume_24h, best_ask, best_bid,
  round(best_ask - best_bid, 8) AS spread,
  CASE WHEN low_24h <> 0 THEN (high_24h - low_24h) / low_24h END AS day_vlty,
  CASE WHEN high_24h <> low_24h THEN (price - low_24h) / (high_24h - low_24h) END AS ind_vlty
FROM ticks"""

QUOTE_ANOMALIES_SQL = f"""WITH {DECODED_RECORDS_CTE}
SELECT product_id, count(*) AS ticks,
  count(*) FILTER (WHERE best_bid > best_ask) AS crossed,
  count(*) FILTER (WHERE price < low_24h OR price > high_24h) AS out_of_range,
  count(*) FILTER (WHERE high_24h = low_24h) AS flat
FROM ticks GROUP BY product_id"""

INGEST_LATENCY_SQL = f"""WITH {DECODED_RECORDS_CTE},
d AS (SELECT strftime(broker_time, '%Y-%m-%d-%H') AS hour,
             epoch_ms(broker_time) - timestamp AS delay_ms FROM ticks)
SELECT hour, count(*) AS ticks, avg(delay_ms) AS avg_delay_ms, max(delay_ms) AS max_delay_ms,
  count(*) FILTER (WHERE delay_ms > 5000) AS over_5s,
  count(*) FILTER (WHERE delay_ms > 60000) AS over_60s
FROM d GROUP BY hour"""

PRODUCT_SUMMARY_SQL = f"""WITH {DECODED_RECORDS_CTE}
SELECT product_id, count(*) AS ticks, min(event_time) AS first_time, max(event_time) AS last_time,
  first(price ORDER BY timestamp, broker_time, topic_partition, partition_offset) AS price_first,
  first(price ORDER BY timestamp DESC, broker_time DESC, topic_partition DESC, partition_offset DESC) AS price_last,
  max(price) AS price_high, min(price) AS price_low, avg(spread) AS avg_spread,
  count(DISTINCT timestamp - timestamp % 60000) AS minutes
FROM ticks GROUP BY product_id"""

HOURLY_COVERAGE_SQL = f"""WITH {DECODED_RECORDS_CTE},
m AS (SELECT product_id, timestamp - timestamp % 60000 AS ws, count(*) AS n FROM ticks GROUP BY ALL)
SELECT product_id, strftime(make_timestamp(ws * 1000), '%Y-%m-%d-%H') AS window_hour,
  count(*) AS minutes, sum(n)::BIGINT AS ticks, count(*) FILTER (WHERE n = 1) AS single
FROM m GROUP BY ALL"""

LATE_TICKS_SQL = f"""WITH {DECODED_RECORDS_CTE},
o AS (
  SELECT product_id, timestamp,
    max(timestamp) OVER (ORDER BY broker_time, topic_partition, partition_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM ticks
),
f AS (SELECT *, coalesce(prior_max >= timestamp - timestamp % 60000 + 60000 + 5000, false) AS late FROM o)
SELECT product_id, count(*) AS ticks, count(*) FILTER (WHERE late) AS late,
  max(CASE WHEN late THEN prior_max - timestamp END) AS max_behind_ms
FROM f GROUP BY product_id"""

REPEATED_VALUES_SQL = """WITH r AS (
  SELECT DISTINCT ON (record_id) record_id, broker_time AT TIME ZONE 'UTC' AS broker_time, value
  FROM tick_records ORDER BY record_id
)
SELECT value, count(*) AS records, min(broker_time) AS first_time, max(broker_time) AS last_time
FROM r WHERE value IS NOT NULL AND value <> '' GROUP BY value HAVING count(*) >= 2"""

HOURLY_LEADERBOARDS_SQL = f"""WITH c AS ({MINUTE_CANDLES_SQL}),
m AS (
  SELECT window_hour, 'spread' AS metric, product_id, round(avg(avg_spread), 6) AS value FROM c GROUP BY ALL
  UNION ALL
  SELECT window_hour, 'price', product_id, round(avg(avg_price), 6) FROM c GROUP BY ALL
  UNION ALL
  SELECT window_hour, 'volatility', product_id, round(avg(ind_vlty), 6) FROM c GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY window_hour, metric
                                   ORDER BY value DESC NULLS LAST, product_id) AS rank FROM m)
SELECT window_hour, metric, rank::INTEGER AS rank, product_id, value FROM r WHERE rank <= 5"""

# Archive candles, one copy per (product_id, window_start): the copy with the
# lowest open, as the Spark job picks it.
DISTINCT_ARCHIVE_CTE = """
archive AS (
  SELECT product_id, window_start AT TIME ZONE 'UTC' AS window_start,
    window_end AT TIME ZONE 'UTC' AS window_end, price_open, price_close, price_high, price_low,
    avg_price, avg_volume, avg_spread, ind_vlty, high_24h, low_24h
  FROM candle_archive
),
dedup AS (
  SELECT DISTINCT ON (product_id, window_start) * FROM archive
  ORDER BY product_id, window_start, price_open, price_close
)"""

DISTINCT_ARCHIVE_SQL = f"WITH {DISTINCT_ARCHIVE_CTE} SELECT * FROM dedup"


def _top5(column: str) -> str:
    return f"""WITH {DISTINCT_ARCHIVE_CTE},
m AS (SELECT product_id, round(avg({column}), 6) AS {column} FROM dedup GROUP BY product_id)
SELECT (row_number() OVER (ORDER BY {column} DESC NULLS LAST, product_id))::INTEGER AS rank,
  product_id, {column}
FROM m ORDER BY {column} DESC NULLS LAST, product_id LIMIT 5"""


TOP_SPREAD_SQL = _top5("avg_spread")
TOP_PRICE_SQL = _top5("avg_price")
TOP_VOLATILITY_SQL = _top5("ind_vlty")

METRIC_SERIES_SQL = f"""WITH {DISTINCT_ARCHIVE_CTE}
SELECT product_id, window_start, avg_price, avg_spread, ind_vlty FROM dedup"""

OHLC_SERIES_SQL = f"""WITH {DISTINCT_ARCHIVE_CTE}
SELECT product_id, window_start, price_open, price_high, price_low, price_close FROM dedup"""

CANDLE_LOOKUP_SQL = f"""WITH {DISTINCT_ARCHIVE_CTE}
SELECT * FROM dedup WHERE product_id = 'GATHM-USD'
  AND window_start >= TIMESTAMP '2026-03-01 00:00:00' AND window_start < TIMESTAMP '2026-03-01 06:00:00'"""

ARCHIVE_HOURLY_SQL = f"""WITH {DISTINCT_ARCHIVE_CTE},
h AS (
  SELECT product_id, date_trunc('hour', window_start) AS window_start,
    first(price_open ORDER BY window_start) AS price_open,
    first(price_close ORDER BY window_start DESC) AS price_close,
    max(price_high) AS price_high, min(price_low) AS price_low, avg(avg_price) AS avg_price,
    avg(avg_volume) AS avg_volume, avg(avg_spread) AS avg_spread,
    max(high_24h) AS high_24h, min(low_24h) AS low_24h, count(*) AS minutes
  FROM dedup GROUP BY 1, 2
)
SELECT product_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, price_open,
  price_close, price_high, price_low, avg_price, avg_volume, avg_spread,
  CASE WHEN high_24h <> low_24h THEN (avg_price - low_24h) / (high_24h - low_24h) END AS ind_vlty,
  high_24h, low_24h, minutes
FROM h"""

ARCHIVE_DUPLICATES_SQL = """WITH a AS (
  SELECT product_id, window_start AT TIME ZONE 'UTC' AS window_start, window_end, price_open,
    price_close, price_low, price_high, avg_price, avg_volume, avg_spread, ind_vlty, high_24h, low_24h
  FROM candle_archive
),
k AS (
  SELECT product_id, window_start, count(*) AS n,
    count(DISTINCT (window_end, price_open, price_close, price_low, price_high, avg_price,
                    avg_volume, avg_spread, ind_vlty, high_24h, low_24h)) AS variants
  FROM a GROUP BY ALL
)
SELECT strftime(window_start, '%Y-%m-%d-%H') AS window_hour, sum(n)::BIGINT AS rows,
  count(*) AS candles, count(*) FILTER (WHERE n > 1) AS repeated,
  count(*) FILTER (WHERE variants > 1) AS conflicting
FROM k GROUP BY 1"""

# Catalogue entries, one row per listed product of each body.
CATALOG_ENTRIES_CTE = """
entries AS (
  SELECT snapshot_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    (u.i - 1)::INTEGER AS entry_pos,
    json_extract_string(u.p, '$.product_id') AS product_id,
    json_extract_string(u.p, '$.quote_currency_id') AS quote_currency_id,
    json_extract_string(u.p, '$.base_currency_id') AS base_currency_id,
    json_extract_string(u.p, '$.status') AS status,
    CASE json_type(u.p, '$.is_disabled') WHEN 'BOOLEAN' THEN json_extract(u.p, '$.is_disabled')::BOOLEAN END AS is_disabled
  FROM catalog_snapshots,
       LATERAL (SELECT unnest(json_extract(body, '$.products[*]')) AS p,
                       generate_subscripts(json_extract(body, '$.products[*]'), 1) AS i) u
  WHERE json_type(body, '$.products') = 'ARRAY'
),
active AS (
  SELECT DISTINCT snapshot_id, product_id FROM entries
  WHERE quote_currency_id = 'USD' AND status = 'online' AND NOT coalesce(is_disabled, false)
)"""

CATALOG_PRODUCTS_SQL = f"WITH {CATALOG_ENTRIES_CTE} SELECT * FROM entries"

CURRENT_ACTIVE_CTE = """
latest AS (SELECT snapshot_id FROM catalog_snapshots ORDER BY fetched_at DESC LIMIT 1),
current_active AS (
  SELECT DISTINCT product_id FROM active WHERE snapshot_id IN (SELECT snapshot_id FROM latest)
)"""

ACTIVE_PRODUCTS_SQL = f"WITH {CATALOG_ENTRIES_CTE}, {CURRENT_ACTIVE_CTE} SELECT * FROM current_active"

ACTIVE_COUNTS_SQL = f"""WITH {CATALOG_ENTRIES_CTE}
SELECT s.snapshot_id, s.fetched_at AT TIME ZONE 'UTC' AS fetched_at,
  (SELECT count(*) FROM active a WHERE a.snapshot_id = s.snapshot_id) AS active,
  (SELECT count(DISTINCT product_id) FROM entries e WHERE e.snapshot_id = s.snapshot_id) AS listed
FROM catalog_snapshots s"""

ACTIVE_CHANGES_SQL = f"""WITH {CATALOG_ENTRIES_CTE},
listed AS (
  SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY fetched_at, snapshot_id) AS previous_id
  FROM catalog_snapshots WHERE json_type(body, '$.products') = 'ARRAY'
),
steps AS (SELECT * FROM listed WHERE previous_id IS NOT NULL)
SELECT s.snapshot_id, a.product_id, 'activated' AS change
FROM steps s JOIN active a ON a.snapshot_id = s.snapshot_id
WHERE NOT EXISTS (SELECT 1 FROM active b WHERE b.snapshot_id = s.previous_id AND b.product_id = a.product_id)
UNION ALL
SELECT s.snapshot_id, b.product_id, 'deactivated'
FROM steps s JOIN active b ON b.snapshot_id = s.previous_id
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.snapshot_id = s.snapshot_id AND a.product_id = b.product_id)"""

SILENT_PRODUCTS_SQL = f"""WITH {CATALOG_ENTRIES_CTE}, {CURRENT_ACTIVE_CTE}, {DECODED_RECORDS_CTE},
t AS (SELECT product_id, count(*) AS n FROM ticks GROUP BY product_id)
SELECT coalesce(c.product_id, t.product_id) AS product_id,
  CASE WHEN t.product_id IS NULL THEN 'silent' ELSE 'unlisted' END AS state,
  coalesce(t.n, 0) AS ticks
FROM current_active c FULL OUTER JOIN t ON c.product_id = t.product_id
WHERE c.product_id IS NULL OR t.product_id IS NULL"""

# Feed messages (re-landed copies once), each ticker of the parsed ticker
# messages in document order with its parsed values and check result, and
# each message's verdict.
_FEED_NUMBERS = {"price": "price", "volume_24_h": "volume_24h", "low_24_h": "low_24h",
                 "high_24_h": "high_24h", "price_percent_chg_24_h": "price_per_chg_24h",
                 "best_ask": "best_ask", "best_bid": "best_bid"}
_POSITIVE = ["price", "volume_24h", "low_24h", "high_24h", "best_ask", "best_bid"]
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:(\d{2})(\.(\d+))?)?(Z|([+-])(\d{2}):(\d{2}))?$"


def _feed_number(key: str) -> str:
    text = f"json_extract_string(tk, '$.{key}')"
    kind = f"json_type(tk, '$.{key}')"
    value = f"try_cast(trim({text}, ' \t\n\r') AS DOUBLE)"
    accepted = (f"({kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR "
                f"({kind} = 'VARCHAR' AND regexp_full_match({text}, '{_DECIMAL}')))")
    return f"CASE WHEN {accepted} AND isfinite({value}) THEN {value} END"


FEED_TICKERS_CTE = f"""
msgs AS (
  SELECT DISTINCT msg_id, conn_id, received_at AT TIME ZONE 'UTC' AS received_at, raw
  FROM feed_messages
),
parsed AS (
  SELECT *,
    coalesce(json_valid(raw), false) AND left(ltrim(raw), 1) = '{{' AS is_object
  FROM msgs
),
objects AS (SELECT *, CASE WHEN is_object THEN raw END AS doc FROM parsed),
typed AS (
  SELECT *,
    coalesce(json_extract_string(doc, '$.channel') = 'ticker', false) AS ticker_msg,
    json_extract_string(doc, '$.timestamp') AS ts_text
  FROM objects
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '{_ISO}') THEN
      epoch_ms(try_strptime(regexp_extract(ts_text, '{_ISO}', 1) || ':' ||
                            coalesce(nullif(regexp_extract(ts_text, '{_ISO}', 3), ''), '00'),
                            '%Y-%m-%dT%H:%M:%S'))
      + coalesce(try_cast(rpad(left(regexp_extract(ts_text, '{_ISO}', 5), 3), 3, '0') AS BIGINT), 0)
      - CASE regexp_extract(ts_text, '{_ISO}', 7) WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
        * (coalesce(try_cast(regexp_extract(ts_text, '{_ISO}', 8) AS BIGINT), 0) * 3600000
           + coalesce(try_cast(regexp_extract(ts_text, '{_ISO}', 9) AS BIGINT), 0) * 60000)
    END AS timestamp
  FROM typed
),
events AS (
  SELECT m.msg_id, m.ts_text, m.timestamp, e.ei, e.ev
  FROM (SELECT * FROM timed WHERE ticker_msg) m,
       LATERAL (SELECT unnest(json_extract(m.doc, '$.events[*]')) AS ev,
                       generate_subscripts(json_extract(m.doc, '$.events[*]'), 1) AS ei) e
  WHERE json_type(m.doc, '$.events') = 'ARRAY'
),
tickers AS (
  SELECT e.msg_id, e.ts_text, e.timestamp, e.ei, t.ti, json_extract_string(e.ev, '$.type') AS type, t.tk
  FROM events e, LATERAL (SELECT unnest(json_extract(e.ev, '$.tickers[*]')) AS tk,
                                 generate_subscripts(json_extract(e.ev, '$.tickers[*]'), 1) AS ti) t
  WHERE json_type(e.ev, '$.tickers') = 'ARRAY'
),
values_ AS (
  SELECT msg_id, ts_text, timestamp,
    (row_number() OVER (PARTITION BY msg_id ORDER BY ei, ti) - 1)::INTEGER AS position,
    type, json_extract_string(tk, '$.product_id') AS product_id,
    {', '.join(f"json_extract_string(tk, '$.{k}') AS raw_{v}" for k, v in _FEED_NUMBERS.items())},
    {', '.join(f"{_feed_number(k)} AS {v}" for k, v in _FEED_NUMBERS.items())}
  FROM tickers
),
checked AS (
  SELECT *,
    CASE
      WHEN ts_text IS NULL OR type IS NULL OR product_id IS NULL
        OR {' OR '.join(f'raw_{v} IS NULL' for v in _FEED_NUMBERS.values())} THEN 'missing_field'
      WHEN timestamp IS NULL THEN 'bad_timestamp'
      WHEN type NOT IN ('snapshot', 'update') THEN 'bad_type'
      WHEN {' OR '.join(f'{v} IS NULL' for v in _FEED_NUMBERS.values())} THEN 'bad_number'
      WHEN {' OR '.join(f'{v} <= 0' for v in _POSITIVE)} THEN 'non_positive'
    END AS code
  FROM values_
),
first_failure AS (
  SELECT DISTINCT ON (msg_id) msg_id, code, product_id AS failed_product
  FROM checked WHERE code IS NOT NULL ORDER BY msg_id, position
),
counts AS (SELECT msg_id, count(*) AS n FROM checked GROUP BY msg_id),
classes AS (
  SELECT m.msg_id, m.received_at,
    CASE WHEN NOT m.is_object THEN 'rejected' WHEN NOT m.ticker_msg THEN 'ignored'
         WHEN f.code IS NOT NULL THEN 'rejected' ELSE 'accepted' END AS outcome,
    CASE WHEN NOT m.is_object THEN 'malformed_json' WHEN m.ticker_msg THEN f.code END AS error_code,
    f.failed_product,
    CASE WHEN m.ticker_msg THEN coalesce(c.n, 0) ELSE 0 END::INTEGER AS tickers
  FROM timed m LEFT JOIN first_failure f USING (msg_id) LEFT JOIN counts c USING (msg_id)
),
intervals AS (
  SELECT snapshot_id, fetched_at AT TIME ZONE 'UTC' AS valid_from,
    lead(fetched_at AT TIME ZONE 'UTC') OVER (ORDER BY fetched_at, snapshot_id) AS valid_to
  FROM catalog_snapshots WHERE json_type(body, '$.products') = 'ARRAY'
),
accepted_ticks AS (
  SELECT k.*, m.received_at, i.snapshot_id AS catalog_id
  FROM checked k JOIN classes m USING (msg_id)
  LEFT JOIN intervals i ON m.received_at >= i.valid_from
                       AND (i.valid_to IS NULL OR m.received_at < i.valid_to)
  WHERE m.outcome = 'accepted'
),
delivered AS (
  SELECT t.* FROM accepted_ticks t
  WHERE EXISTS (SELECT 1 FROM active a WHERE a.snapshot_id = t.catalog_id AND a.product_id = t.product_id)
),
dropped AS (
  SELECT t.* FROM accepted_ticks t
  WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.snapshot_id = t.catalog_id AND a.product_id = t.product_id)
)"""

_TICK_COLUMNS = ("msg_id, position, timestamp, type, product_id, price, volume_24h, low_24h, "
                 "high_24h, price_per_chg_24h, best_ask, best_bid")

FEED_CLASSES_SQL = f"""WITH {CATALOG_ENTRIES_CTE}, {FEED_TICKERS_CTE}
SELECT msg_id, outcome, error_code, tickers FROM classes"""

FEED_TICKS_SQL = f"""WITH {CATALOG_ENTRIES_CTE}, {FEED_TICKERS_CTE}
SELECT {_TICK_COLUMNS} FROM delivered"""

FEED_FLATTEN_SQL = f"""WITH {CATALOG_ENTRIES_CTE}, {FEED_TICKERS_CTE}
SELECT msg_id, position, ts_text, type, product_id, price, volume_24h, low_24h, high_24h,
  price_per_chg_24h, best_ask, best_bid FROM checked"""

DEAD_LETTER_SUMMARY_SQL = f"""WITH {CATALOG_ENTRIES_CTE}, {FEED_TICKERS_CTE},
h AS (SELECT strftime(received_at, '%Y-%m-%d-%H') AS hour, outcome, error_code FROM classes),
landed AS (SELECT hour, count(*) AS n FROM h GROUP BY hour)
SELECT h.hour, h.error_code, count(*) AS messages, count(*) / any_value(landed.n) AS share
FROM h JOIN landed USING (hour) WHERE h.outcome = 'rejected' GROUP BY h.hour, h.error_code"""

BAD_TICKERS_SQL = f"""WITH {CATALOG_ENTRIES_CTE}, {FEED_TICKERS_CTE}
SELECT failed_product AS product_id, error_code, count(DISTINCT msg_id) AS messages
FROM classes WHERE outcome = 'rejected' AND error_code <> 'malformed_json'
GROUP BY ALL"""

UNSUBSCRIBED_SQL = f"""WITH {CATALOG_ENTRIES_CTE}, {FEED_TICKERS_CTE}
SELECT product_id, count(*) AS ticks, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM dropped GROUP BY product_id"""

FEED_HOURLY_SQL = f"""WITH {CATALOG_ENTRIES_CTE}, {FEED_TICKERS_CTE},
h AS (
  SELECT strftime(received_at, '%Y-%m-%d-%H') AS hour, count(*) AS messages,
    count(*) FILTER (WHERE outcome = 'accepted') AS accepted,
    count(*) FILTER (WHERE outcome = 'ignored') AS ignored,
    count(*) FILTER (WHERE outcome = 'rejected') AS rejected,
    coalesce(sum(tickers) FILTER (WHERE outcome = 'accepted'), 0)::BIGINT AS tickers
  FROM classes GROUP BY 1
),
d AS (SELECT strftime(received_at, '%Y-%m-%d-%H') AS hour, count(*) AS ticks FROM delivered GROUP BY 1)
SELECT h.hour, messages, accepted, ignored, rejected, tickers, coalesce(d.ticks, 0) AS ticks
FROM h LEFT JOIN d USING (hour)"""

FEED_CANDLES_SQL = f"""WITH {CATALOG_ENTRIES_CTE}, {FEED_TICKERS_CTE},
agg AS (
  SELECT product_id, timestamp - timestamp % 60000 AS ws,
    first(price ORDER BY timestamp, msg_id, position) AS price_open,
    first(price ORDER BY timestamp DESC, msg_id DESC, position DESC) AS price_close,
    max(price) AS price_high, min(price) AS price_low, avg(price) AS avg_price,
    avg(volume_24h) AS avg_volume, avg(best_ask - best_bid) AS avg_spread,
    max(high_24h) AS high_24h, min(low_24h) AS low_24h
  FROM delivered GROUP BY product_id, ws
)
SELECT product_id, make_timestamp(ws * 1000) AS window_start,
  make_timestamp((ws + 60000) * 1000) AS window_end, price_open, price_close, price_high,
  price_low, avg_price, avg_volume, avg_spread,
  CASE WHEN high_24h <> low_24h THEN (avg_price - low_24h) / (high_24h - low_24h) END AS ind_vlty,
  high_24h, low_24h
FROM agg"""

# Recomputed candles merged into the de-duplicated archive.
MERGED_CANDLES_SQL = f"""WITH n AS ({MINUTE_CANDLES_SQL}), {DISTINCT_ARCHIVE_CTE}
SELECT *, 'ticks' AS source FROM n
UNION ALL
SELECT d.*, strftime(d.window_start, '%Y-%m-%d-%H') AS window_hour, 'archive' AS source
FROM dedup d
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.product_id = d.product_id AND n.window_start = d.window_start)"""


def _near(a: str, b: str) -> str:
    return (f"(({a} IS NULL AND {b} IS NULL) OR "
            f"coalesce(abs({a} - {b}) <= 1e-9 * greatest(abs({a}), abs({b})), false))")


_CANDLE_VALUES = ["price_open", "price_close", "price_high", "price_low", "avg_price",
                  "avg_volume", "avg_spread", "ind_vlty", "high_24h", "low_24h"]

# Archive candles (every distinct copy) against recomputed ones, over the hours
# both cover.
RECONCILED_CANDLES_SQL = f"""WITH n AS ({MINUTE_CANDLES_SQL}),
a AS (
  SELECT DISTINCT product_id, window_start AT TIME ZONE 'UTC' AS window_start,
    window_end AT TIME ZONE 'UTC' AS window_end, {', '.join(_CANDLE_VALUES)}
  FROM candle_archive
),
shared AS (
  SELECT strftime(window_start, '%Y-%m-%d-%H') AS h FROM a
  INTERSECT SELECT window_hour FROM n
),
aa AS (SELECT * FROM a WHERE strftime(window_start, '%Y-%m-%d-%H') IN (SELECT h FROM shared)),
nn AS (SELECT * FROM n WHERE window_hour IN (SELECT h FROM shared)),
j AS (
  SELECT coalesce(aa.product_id, nn.product_id) AS product_id,
    coalesce(aa.window_start, nn.window_start) AS window_start,
    aa.product_id IS NOT NULL AS in_archive, nn.product_id IS NOT NULL AS in_ticks,
    coalesce(aa.window_end = nn.window_end
             AND {' AND '.join(_near(f'aa.{c}', f'nn.{c}') for c in _CANDLE_VALUES)}, false) AS agree,
    aa.price_open AS a_open, aa.price_close AS a_close, nn.price_close AS n_close
  FROM aa FULL OUTER JOIN nn ON aa.product_id = nn.product_id AND aa.window_start = nn.window_start
)
SELECT product_id, window_start,
  CASE WHEN NOT bool_or(in_ticks) THEN 'archive_only' WHEN NOT bool_or(in_archive) THEN 'ticks_only'
       WHEN bool_or(agree) THEN 'equal' ELSE 'differ' END AS status,
  first(a_close ORDER BY agree DESC, a_open ASC) FILTER (WHERE in_archive) AS close_archive,
  max(n_close) AS close_ticks
FROM j GROUP BY product_id, window_start"""

SEQUENCE_GAPS_SQL = f"""WITH {CATALOG_ENTRIES_CTE}, {FEED_TICKERS_CTE},
numbers AS (
  SELECT conn_id, json_extract(doc, '$.sequence_num')::BIGINT AS number, min(received_at) AS received_at
  FROM typed WHERE json_type(doc, '$.sequence_num') IN ('BIGINT', 'UBIGINT') GROUP BY ALL
),
steps AS (
  SELECT *, lead(number) OVER w AS next_number, lead(received_at) OVER w AS next_received
  FROM numbers WINDOW w AS (PARTITION BY conn_id ORDER BY number)
)
SELECT conn_id, number + 1 AS first_missing, next_number - 1 AS last_missing,
  next_number - number - 1 AS missing, received_at AS last_before, next_received AS first_after
FROM steps WHERE next_number > number + 1"""

RECOVERED_TICKS_SQL = f"""WITH {CATALOG_ENTRIES_CTE}, {FEED_TICKERS_CTE}
SELECT {', '.join('k.' + c.strip() for c in _TICK_COLUMNS.split(','))}, m.error_code
FROM checked k JOIN classes m USING (msg_id)
JOIN intervals i ON m.received_at >= i.valid_from AND (i.valid_to IS NULL OR m.received_at < i.valid_to)
JOIN (SELECT DISTINCT snapshot_id, product_id FROM active) a
  ON a.snapshot_id = i.snapshot_id AND a.product_id = k.product_id
WHERE m.outcome = 'rejected' AND m.error_code <> 'malformed_json' AND k.code IS NULL"""

TRAILING_DAY_SQL = """WITH c AS (
  SELECT product_id, window_start AT TIME ZONE 'UTC' AS window_start, max(price_high) AS price_high,
    min(price_low) AS price_low, max(avg_price) AS avg_price, max(high_24h) AS high_24h, min(low_24h) AS low_24h
  FROM candle_archive GROUP BY ALL
),
r AS (
  SELECT *, count(*) OVER w AS minutes, max(price_high) OVER w AS day_high, min(price_low) OVER w AS day_low
  FROM c WINDOW w AS (PARTITION BY product_id ORDER BY window_start
                      RANGE BETWEEN INTERVAL '86399.999999 seconds' PRECEDING AND CURRENT ROW)
)
SELECT product_id, window_start, minutes, day_high, day_low,
  CASE WHEN day_high <> day_low THEN (avg_price - day_low) / (day_high - day_low) END AS day_vlty,
  high_24h AS feed_high, low_24h AS feed_low
FROM r"""

RETURN_CORRELATIONS_SQL = f"""WITH c AS ({MINUTE_CANDLES_SQL}),
r AS (
  SELECT c.product_id, c.window_start, c.price_close / e.price_close - 1 AS change
  FROM c JOIN c e ON e.product_id = c.product_id AND e.window_start = c.window_start - INTERVAL 1 MINUTE
  WHERE e.price_close <> 0
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS minutes,
  CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
       THEN round(corr(a.change, b.change), 6) END AS corr
FROM r a JOIN r b ON a.window_start = b.window_start AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 2"""

QUOTED_SPREAD_SQL = f"""WITH {DECODED_RECORDS_CTE},
q AS (
  SELECT DISTINCT ON (product_id, timestamp) product_id, timestamp, best_ask - best_bid AS spread,
    10000 * (best_ask - best_bid) / ((best_ask + best_bid) / 2) AS bps
  FROM ticks WHERE best_bid > 0 AND best_ask > 0
  ORDER BY product_id, timestamp, broker_time DESC, topic_partition DESC, partition_offset DESC
),
s AS (SELECT *, lead(timestamp) OVER (PARTITION BY product_id ORDER BY timestamp) AS until_ms FROM q),
parts AS (
  SELECT product_id, h.hour, spread, bps,
    least(until_ms, (h.hour + 1) * 3600000) - greatest(timestamp, h.hour * 3600000) AS ms
  FROM s, LATERAL (SELECT unnest(range(timestamp // 3600000, until_ms // 3600000 + 1)) AS hour) h
  WHERE until_ms IS NOT NULL
)
SELECT product_id, strftime(make_timestamp(hour * 3600000000), '%Y-%m-%d-%H') AS window_hour,
  sum(ms)::BIGINT AS quoted_ms, sum(ms * spread) / sum(ms) AS avg_spread, sum(ms * bps) / sum(ms) AS avg_spread_bps
FROM parts WHERE (product_id, hour) IN (SELECT product_id, timestamp // 3600000 FROM q)
GROUP BY product_id, hour HAVING sum(ms) > 0"""

MARKET_INDEX_SQL = f"""WITH c AS (SELECT * FROM ({MINUTE_CANDLES_SQL}) WHERE price_close > 0),
minutes AS (SELECT *, row_number() OVER (ORDER BY window_start) AS n FROM (SELECT DISTINCT window_start FROM c)),
filled AS (
  SELECT m.n, m.window_start, p.product_id, c.price_close
  FROM minutes m CROSS JOIN (SELECT DISTINCT product_id FROM c) p
  ASOF LEFT JOIN c ON c.product_id = p.product_id AND c.window_start <= m.window_start
),
steps AS (SELECT *, lag(price_close) OVER (PARTITION BY product_id ORDER BY n) AS before FROM filled),
rows_ AS (
  SELECT window_start, count(price_close) AS products, count(*) FILTER (price_close > before) AS up,
    count(*) FILTER (price_close < before) AS down, coalesce(avg(price_close / before), 1) AS mean
  FROM steps GROUP BY window_start
)
SELECT window_start, products, up, down,
  100 * exp(sum(ln(mean)) OVER (ORDER BY window_start)) AS index_value
FROM rows_"""
