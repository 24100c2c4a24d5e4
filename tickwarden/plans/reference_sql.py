"""Reference SQL (DuckDB dialect) stating what some jobs return, over the landing
tables registered as views under their own names. The tests run each one in
DuckDB and compare it with the Spark job's result.

The shared fragments below spell out, in SQL, the same rules the Spark
expressions implement: white-space stripping, decimal number text, ISO-8601
parsing and the line dedup of the landing scans.
"""

from __future__ import annotations

# Unicode white space plus U+001C..U+001F, stripped at both ends of text fields.
_WS = r"[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?"
    r"(Z|[+-]([0-9]{2}):([0-9]{2}))?)?"
)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _double(x: str) -> str:
    s = _strip(x)
    d = f"TRY_CAST({s} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({s}, '{_NUM}') AND isfinite({d}) THEN {d} END)"


def _iso_ok(x: str) -> str:
    def grp(i: int) -> str:
        return f"coalesce(TRY_CAST(nullif(regexp_extract({x}, '^{_ISO}$', {i}), '') AS INTEGER), 0)"

    return (
        f"coalesce(regexp_full_match({x}, '{_ISO}') "
        f"AND try_strptime(substr({x}, 1, 10), '%Y-%m-%d') IS NOT NULL "
        f"AND {grp(3)} < 24 AND {grp(4)} < 60 AND {grp(5)} < 60 AND {grp(8)} < 24 AND {grp(9)} < 60, false)"
    )


_PRICE_LINES = """
lines AS (
  SELECT run_id, seq, max(payload) AS payload, min(landed_at) AS landed_at
  FROM price_events GROUP BY run_id, seq
),
objs AS (
  SELECT run_id, seq, landed_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
  FROM lines
),
scanned AS (
  SELECT run_id, seq, landed_at,
         obj ->> '$.symbol' AS symbol, obj ->> '$.price' AS price, obj ->> '$.currency' AS currency,
         obj ->> '$.ts_market' AS ts_market, obj ->> '$.ts_ingest' AS ts_ingest, obj ->> '$.source' AS source
  FROM objs
),
norm AS (
  SELECT run_id, seq, landed_at,
         upper(%(sym)s) AS symbol,
         %(price)s AS price,
         coalesce(upper(%(cur)s), 'USD') AS currency,
         coalesce(nullif(ts_market, ''), '2026-01-01T00:00:00.000000Z') AS ts_market,
         coalesce(nullif(ts_ingest, ''), '2026-01-01T00:00:00.000000Z') AS ts_ingest,
         coalesce(source, 'unknown') AS source
  FROM scanned
)
""" % {"sym": _strip("symbol"), "price": _double("price"), "cur": _strip("currency")}

_PRICE_GATE_CTE = """
counts AS (
  SELECT run_id, count(*) AS n_rows,
         count(*) FILTER (WHERE NOT %(tsm)s) AS bad_tsm,
         count(*) FILTER (WHERE NOT %(tsi)s) AS bad_tsi,
         (bool_or(symbol IS NULL))::INT
         + (coalesce(bool_or(symbol IS NOT NULL AND NOT regexp_full_match(symbol, '[A-Z.\\-]{1,10}')), false))::INT
         + (bool_or(price IS NULL))::INT
         + (coalesce(bool_or(price IS NOT NULL AND price <= 0), false))::INT
         + (bool_or(currency IS NULL))::INT
         + (coalesce(bool_or(currency IS NOT NULL AND currency <> 'USD'), false))::INT
         + (bool_or(ts_market IS NULL))::INT
         + (bool_or(ts_ingest IS NULL))::INT AS k
  FROM norm GROUP BY run_id
),
gate AS (
  SELECT run_id, n_rows,
         CASE WHEN n_rows = 0 THEN 'No records to validate'
              WHEN bad_tsm > 0 THEN 'ts_market contains unparseable timestamps'
              WHEN bad_tsi > 0 THEN 'ts_ingest contains unparseable timestamps'
              WHEN k > 0 THEN 'FAIL: ' || k || ' expectations failed'
              ELSE 'PASS' END AS message
  FROM counts
)
""" % {"tsm": _iso_ok("ts_market"), "tsi": _iso_ok("ts_ingest")}

PRICE_QUALITY_GATE_SQL = f"""
WITH {_PRICE_LINES}, {_PRICE_GATE_CTE}
SELECT run_id, n_rows::BIGINT AS n_rows, message = 'PASS' AS ok, message FROM gate
"""

LATEST_TRUSTED_PRICES_SQL = f"""
WITH {_PRICE_LINES}, {_PRICE_GATE_CTE},
passing AS (SELECT n.* FROM norm n JOIN gate g USING (run_id) WHERE g.message = 'PASS')
SELECT symbol, max(v).price AS price, max(v).currency AS currency, max(v).ts_market AS ts_market,
       max(v).ts_ingest AS ts_ingest, max(v).source AS source, max(v).run_id AS run_id, max(v).seq::BIGINT AS seq
FROM (SELECT symbol, struct_pack(run_id := run_id, seq := seq, price := price, currency := currency,
                                 ts_market := ts_market, ts_ingest := ts_ingest, source := source) AS v
      FROM passing)
GROUP BY symbol
"""

CHECK_CURRENCY_SET_SQL = f"""
WITH {_PRICE_LINES}
SELECT run_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE currency IS NOT NULL AND currency <> 'USD')::BIGINT AS n_violations,
       count(*) FILTER (WHERE currency IS NOT NULL AND currency <> 'USD') = 0 AS success
FROM norm GROUP BY run_id
"""

LATE_ARRIVALS_SQL = """
WITH runs AS (
  SELECT run_id, timezone('UTC', min(landed_at)) AS first_landed,
         strptime(substr(run_id, 1, 16), '%Y%m%dT%H%M%SZ') AS run_time
  FROM price_events GROUP BY run_id
)
SELECT run_id, run_time, first_landed,
       floor(epoch_us(first_landed - run_time) / 1e6)::BIGINT AS delay_seconds
FROM runs
WHERE floor(epoch_us(first_landed - run_time) / 1e6) > 600
"""

DUPLICATE_LANDINGS_SQL = """
WITH all_lines AS (
  SELECT 'events' AS dataset, run_id, seq, landed_at FROM price_events
  UNION ALL
  SELECT 'bars', run_id, seq, landed_at FROM daily_bars_raw
),
per_run AS (
  SELECT dataset, run_id, count(DISTINCT landed_at) AS n_landings,
         count(*) - count(DISTINCT seq) AS n_copies,
         timezone('UTC', min(landed_at)) AS first_landed, timezone('UTC', max(landed_at)) AS last_landed
  FROM all_lines GROUP BY dataset, run_id
)
SELECT dataset, run_id, n_landings::BIGINT AS n_landings, n_copies::BIGINT AS n_copies, first_landed, last_landed
FROM per_run WHERE n_landings > 1 OR n_copies > 0
"""

VALIDATE_LOAD_REQUESTS_SQL = """
WITH m AS (
  SELECT run_id, as_of, backfill_days, lookback_days,
         coalesce(lower(%(mode)s), 'backfill') AS mode
  FROM bar_loads
),
d AS (
  SELECT *, CASE mode WHEN 'backfill' THEN backfill_days WHEN 'incremental' THEN lookback_days END AS days
  FROM m
),
e AS (
  SELECT *, CASE WHEN mode NOT IN ('backfill', 'incremental')
                   THEN 'BATCH_MODE must be one of [''backfill'', ''incremental'']. Got: ''' || mode || ''''
                 WHEN days < 2 THEN 'days must be >= 2' END AS error,
         CASE isodow(as_of) WHEN 6 THEN as_of - 1 WHEN 7 THEN as_of - 2 ELSE as_of END AS last_day
  FROM d
),
cal AS (
  SELECT e.run_id, CAST(t AS DATE) AS day
  FROM e, generate_series(CAST(e.last_day AS TIMESTAMP) - to_days(CAST(e.days * 2 + 7 AS INTEGER)),
                          CAST(e.last_day AS TIMESTAMP), INTERVAL 1 DAY) s(t)
  WHERE e.error IS NULL AND isodow(CAST(t AS DATE)) <= 5
),
ranked AS (SELECT run_id, day, row_number() OVER (PARTITION BY run_id ORDER BY day DESC) AS rn FROM cal),
firsts AS (
  SELECT r.run_id, min(r.day) AS first_day FROM ranked r JOIN e USING (run_id) WHERE r.rn <= e.days GROUP BY r.run_id
),
w AS (SELECT e.*, f.first_day FROM e LEFT JOIN firsts f USING (run_id))
SELECT run_id, mode, days::INTEGER AS days, error IS NULL AS valid, error,
       CASE WHEN error IS NULL THEN first_day END AS window_start,
       CASE WHEN error IS NULL THEN last_day END AS window_end
FROM w
""" % {"mode": _strip("mode")}

_ALARM_GRID = """
grid AS (
  SELECT timezone('UTC', t) AS window_start
  FROM generate_series(TIMESTAMPTZ '2025-11-03 00:00:00+00', TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 300 SECOND,
                       INTERVAL 300 SECOND) s(t)
)
"""


def _invocation_alarm(statuses: str) -> str:
    return f"""
WITH {_ALARM_GRID},
hits AS (
  SELECT to_timestamp(floor(epoch(requested_at) / 300) * 300) AS t
  FROM invocations WHERE job = 'quote_ingest' AND status IN ({statuses})
),
sums AS (SELECT timezone('UTC', t) AS window_start, count(*) AS value FROM hits GROUP BY 1)
SELECT g.window_start, coalesce(s.value, 0)::BIGINT AS value,
       CASE WHEN coalesce(s.value, 0) > 0 THEN 'ALARM' ELSE 'OK' END AS state
FROM grid g LEFT JOIN sums s USING (window_start)
"""


RUN_ERROR_ALARM_SQL = _invocation_alarm("'error', 'timeout'")
RUN_THROTTLE_ALARM_SQL = _invocation_alarm("'throttled'")


def _iso_ts(x: str) -> str:
    """DuckDB: the UTC instant of an ISO value that passes the check, else NULL."""
    frac = f"regexp_extract({x}, '^.{{19}}\\.([0-9]{{1,9}})', 1)"
    frac_us = f"(CASE WHEN {frac} = '' THEN 0 ELSE CAST(rpad(substr({frac}, 1, 6), 6, '0') AS BIGINT) END)"
    clock = (
        f"(CASE WHEN length({x}) > 10 THEN (CAST(substr({x}, 12, 2) AS BIGINT) * 3600 + CAST(substr({x}, 15, 2) AS BIGINT) * 60"
        f" + CAST(substr({x}, 18, 2) AS BIGINT)) * 1000000 + {frac_us} ELSE 0 END)"
    )
    sign = f"regexp_extract({x}, '([+-])([0-9]{{2}}):([0-9]{{2}})$', 1)"
    off = (
        f"(CASE WHEN length({x}) >= 25 AND {sign} <> '' THEN (CASE WHEN {sign} = '-' THEN -1 ELSE 1 END)"
        f" * (CAST(regexp_extract({x}, '([0-9]{{2}}):([0-9]{{2}})$', 1) AS BIGINT) * 3600"
        f" + CAST(regexp_extract({x}, '([0-9]{{2}}):([0-9]{{2}})$', 2) AS BIGINT) * 60) * 1000000 ELSE 0 END)"
    )
    day = f"epoch_us(CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS TIMESTAMP))"
    return f"(CASE WHEN {_iso_ok(x)} THEN make_timestamp({day} + {clock} - {off}) END)"


def _real_day(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


_BAR_LINES = """
bar_lines AS (
  SELECT run_id, seq, max(payload) AS payload, min(landed_at) AS landed_at
  FROM daily_bars_raw GROUP BY run_id, seq
),
bar_objs AS (
  SELECT run_id, seq, landed_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
  FROM bar_lines
),
bar_scan AS (
  SELECT run_id, seq, obj IS NULL AS corrupt,
         obj ->> '$.symbol' AS symbol, obj ->> '$.date' AS date, obj ->> '$.open' AS open, obj ->> '$.high' AS high,
         obj ->> '$.low' AS low, obj ->> '$.close' AS close, obj ->> '$.volume' AS volume,
         obj ->> '$.currency' AS currency, obj ->> '$.ts_market' AS ts_market, obj ->> '$.ts_ingest' AS ts_ingest,
         obj ->> '$.source' AS source,
         CASE WHEN obj IS NOT NULL THEN list_sort(list_distinct(json_keys(obj))) END AS keys
  FROM bar_objs
),
curated AS (
  SELECT run_id, seq, corrupt, keys,
         upper(%(sym)s) AS symbol, date,
         %(open)s AS open, %(high)s AS high, %(low)s AS low, %(close)s AS close,
         CASE WHEN regexp_full_match(%(vol)s, '%(num)s')
              THEN TRY_CAST(trunc(TRY_CAST(%(vol)s AS DECIMAL(38, 18))) AS BIGINT) END AS volume,
         coalesce(upper(%(cur)s), 'USD') AS currency, ts_market, ts_ingest, coalesce(source, 'unknown') AS source
  FROM bar_scan
)
""" % {
    "sym": _strip("symbol"),
    "open": _double("open"),
    "high": _double("high"),
    "low": _double("low"),
    "close": _double("close"),
    "vol": _strip("volume"),
    "num": _NUM,
    "cur": _strip("currency"),
}

_REQUIRED = ("symbol", "date", "open", "high", "low", "close")


def _bar_gate(source: str, name: str) -> str:
    """CTEs ending in ``name``: one bar-gate verdict per run of the CTE ``source``."""
    has = ",\n         ".join(
        f"coalesce(bool_or(NOT corrupt AND list_contains(keys, '{k}')), false) AS has_{k}" for k in _REQUIRED
    )
    quoted = ", ".join("CASE WHEN NOT has_%s THEN '''%s''' END" % (k, k) for k in _REQUIRED)
    missing = f"concat_ws(', ', {quoted})"
    exps = " + ".join(
        [
            "(bool_or(symbol IS NULL))::INT",
            "(coalesce(bool_or(symbol IS NOT NULL AND NOT regexp_full_match(symbol, '[A-Z.\\-]{1,10}')), false))::INT",
            "(bool_or(date IS NULL))::INT",
        ]
        + [f"(bool_or({c} IS NULL))::INT" for c in ("open", "high", "low", "close")]
        + [f"(coalesce(bool_or({c} IS NOT NULL AND {c} <= 0), false))::INT" for c in ("open", "high", "low", "close")]
    )
    return f"""
{name}_counts AS (
  SELECT run_id, count(*) AS n_rows, {has},
         count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS non_numeric,
         count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                          AND (low > high OR open < low OR open > high OR close < low OR close > high)) AS invariant,
         count(*) FILTER (WHERE NOT {_iso_ok('date')}) AS bad_date,
         count(*) FILTER (WHERE volume IS NULL OR NOT {_iso_ok('ts_market')} OR NOT {_iso_ok('ts_ingest')}) AS bad_vts,
         {exps} AS k
  FROM {source} GROUP BY run_id
),
{name} AS (
  SELECT run_id, n_rows,
         CASE WHEN n_rows = 0 THEN 'No records to validate'
              WHEN {missing} <> '' THEN 'Missing columns: [' || {missing} || ']'
              WHEN non_numeric > 0 THEN 'OHLC contains non-numeric values'
              WHEN invariant > 0 THEN 'OHLC invariant failed for ' || invariant || ' rows'
              WHEN bad_date > 0 THEN 'date contains unparseable timestamps'
              WHEN k > 0 THEN 'FAIL: ' || k || ' expectations failed'
              WHEN bad_vts > 0 THEN 'volume or timestamps missing or invalid'
              ELSE 'PASS' END AS message
  FROM {name}_counts
)
"""


OHLC_QUALITY_GATE_SQL = f"""
WITH {_BAR_LINES}, {_bar_gate('curated', 'gate')}
SELECT run_id, n_rows::BIGINT AS n_rows, message = 'PASS' AS ok, message FROM gate
"""

CURATE_DAILY_PRICES_SQL = f"""
WITH {_BAR_LINES}
SELECT run_id, seq, symbol, date, open, high, low, close, volume, currency, ts_market, ts_ingest, source FROM curated
"""

NORMALIZE_PRICES_SQL = f"""
WITH {_PRICE_LINES}
SELECT run_id, seq, symbol, price, currency, ts_market, ts_ingest, source FROM norm
"""

_VALID_LOADS = """
loads_v AS (%s),
req AS (
  SELECT DISTINCT l.run_id, l.mode, l.window_start, l.window_end, upper(%s) AS symbol
  FROM loads_v l JOIN bar_loads b USING (run_id), unnest(b.symbols) u(x)
  WHERE l.valid AND upper(%s) <> ''
),
grid AS (
  SELECT r.run_id, r.symbol, CAST(t AS DATE) AS date
  FROM req r, generate_series(CAST(r.window_start AS TIMESTAMP), CAST(r.window_end AS TIMESTAMP), INTERVAL 1 DAY) g(t)
  WHERE isodow(CAST(t AS DATE)) <= 5
)
""" % (VALIDATE_LOAD_REQUESTS_SQL.strip(), _strip("x"), _strip("x"))

SYMBOL_DAY_GRID_SQL = f"""
WITH {_VALID_LOADS}
SELECT run_id, symbol, date FROM grid
"""

_CANDIDATES = f"""
cands AS (
  SELECT c.*, r.mode
  FROM curated c JOIN req r ON c.run_id = r.run_id AND c.symbol = r.symbol
  WHERE {_real_day('c.date')} IS NULL
     OR ({_real_day('c.date')} BETWEEN r.window_start AND r.window_end AND isodow({_real_day('c.date')}) <= 5)
)
"""


def _window_sql(mode: str) -> str:
    return f"""
WITH {_BAR_LINES}, {_VALID_LOADS}, {_CANDIDATES}
SELECT run_id, seq, symbol, date, open, high, low, close, volume, currency, ts_market, ts_ingest, source
FROM cands WHERE mode = '{mode}'
"""


BACKFILL_WINDOW_SQL = _window_sql("backfill")
INCREMENTAL_WINDOW_SQL = _window_sql("incremental")

LOAD_COVERAGE_SQL = f"""
WITH {_BAR_LINES}, {_VALID_LOADS}, {_CANDIDATES},
delivered AS (SELECT DISTINCT run_id, symbol, date AS date_text FROM cands),
hits AS (
  SELECT g.run_id, count(*) AS n_expected, count(d.run_id) AS n_delivered
  FROM grid g LEFT JOIN delivered d
    ON d.run_id = g.run_id AND d.symbol = g.symbol AND d.date_text = strftime(g.date, '%Y-%m-%d')
  GROUP BY g.run_id
)
SELECT l.run_id, coalesce(h.n_expected, 0)::BIGINT AS n_expected, coalesce(h.n_delivered, 0)::BIGINT AS n_delivered,
       (coalesce(h.n_expected, 0) - coalesce(h.n_delivered, 0))::BIGINT AS n_missing
FROM loads_v l LEFT JOIN hits h USING (run_id)
WHERE l.valid
"""

ZONE_ROW_COUNTS_SQL = f"""
WITH {_BAR_LINES}, {_VALID_LOADS}, {_CANDIDATES}, {_bar_gate('cands', 'cgate')},
raw_counts AS (SELECT run_id, count(*) AS raw FROM bar_lines GROUP BY run_id),
per_load AS (
  SELECT l.run_id, coalesce(r.raw, 0) AS raw, coalesce(g.n_rows, 0) AS curated,
         coalesce(g.message, 'No records to validate') = 'PASS' AS ok
  FROM loads_v l LEFT JOIN cgate g USING (run_id) LEFT JOIN raw_counts r USING (run_id)
  WHERE l.valid
)
SELECT run_id, zone, n_rows::BIGINT AS n_rows FROM (
  SELECT run_id, 'raw' AS zone, raw AS n_rows FROM per_load
  UNION ALL SELECT run_id, 'curated', curated FROM per_load
  UNION ALL SELECT run_id, 'analytics', CASE WHEN ok THEN curated ELSE 0 END FROM per_load
  UNION ALL SELECT run_id, 'quarantine', CASE WHEN ok THEN 0 ELSE curated END FROM per_load
)
"""

_PUBLISHED_VERSIONS = f"""
{_bar_gate('curated', 'rgate')},
versions AS (
  SELECT symbol, date, open, high, low, close, volume, currency, timezone('UTC', ts_market) AS ts_market,
         timezone('UTC', ts_ingest) AS ts_ingest, source, run_id, -1 AS seq
  FROM ohlc_published
  UNION ALL
  SELECT c.symbol, {_real_day('c.date')}, c.open, c.high, c.low, c.close, c.volume, c.currency,
         {_iso_ts('c.ts_market')}, {_iso_ts('c.ts_ingest')}, c.source, c.run_id, c.seq
  FROM curated c JOIN rgate g USING (run_id)
  WHERE g.message = 'PASS' AND {_real_day('c.date')} IS NOT NULL
),
merged AS (
  SELECT symbol, date, max(v).open AS open, max(v).high AS high, max(v).low AS low, max(v).close AS close,
         max(v).volume AS volume, max(v).currency AS currency, max(v).ts_market AS ts_market,
         max(v).ts_ingest AS ts_ingest, max(v).source AS source, max(v).run_id AS run_id
  FROM (SELECT symbol, date, struct_pack(run_id := run_id, seq := seq, open := open, high := high, low := low,
               close := close, volume := volume, currency := currency, ts_market := ts_market,
               ts_ingest := ts_ingest, source := source) AS v FROM versions)
  GROUP BY symbol, date
)
"""

MERGE_DAILY_BARS_SQL = f"""
WITH {_BAR_LINES}, {_PUBLISHED_VERSIONS}
SELECT * FROM merged
"""

BAR_GAPS_SQL = f"""
WITH {_BAR_LINES}, {_PUBLISHED_VERSIONS},
span AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM merged GROUP BY symbol),
days AS (
  SELECT s.symbol, CAST(t AS DATE) AS date
  FROM span s, generate_series(CAST(s.lo AS TIMESTAMP) + INTERVAL 1 DAY, CAST(s.hi AS TIMESTAMP) - INTERVAL 1 DAY,
                               INTERVAL 1 DAY) g(t)
  WHERE isodow(CAST(t AS DATE)) <= 5
)
SELECT d.symbol, d.date FROM days d ANTI JOIN merged m ON m.symbol = d.symbol AND m.date = d.date
"""

BAR_REVISIONS_SQL = f"""
WITH {_BAR_LINES}, {_PUBLISHED_VERSIONS},
agg AS (
  SELECT symbol, date, count(DISTINCT (open, high, low, close, volume)) AS n_versions,
         min(run_id) AS first_run_id, max(run_id) AS last_run_id,
         min(struct_pack(r := run_id, s := -seq, c := close)).c AS first_close,
         max(struct_pack(r := run_id, s := seq, c := close)).c AS last_close
  FROM versions GROUP BY symbol, date
)
SELECT symbol, date, n_versions::BIGINT AS n_versions, first_run_id, last_run_id, first_close, last_close
FROM agg WHERE n_versions > 1
"""

_TRUSTED = f"""
{_PRICE_LINES}, {_PRICE_GATE_CTE},
passing AS (SELECT n.* FROM norm n JOIN gate g USING (run_id) WHERE g.message = 'PASS')
"""

TICKS_TO_DAILY_BARS_SQL = f"""
WITH {_TRUSTED},
ev AS (SELECT symbol, price, run_id, seq, {_iso_ts('ts_market')} AS t FROM passing)
SELECT symbol, CAST(t AS DATE) AS day,
       min(struct_pack(t := t, r := run_id, s := seq, p := price)).p AS open, max(price) AS high, min(price) AS low,
       max(struct_pack(t := t, r := run_id, s := seq, p := price)).p AS close, 0::BIGINT AS volume,
       count(*)::BIGINT AS n_ticks
FROM ev WHERE t IS NOT NULL GROUP BY symbol, CAST(t AS DATE)
"""

LATEST_PRICES_SQL = f"""
WITH {_TRUSTED},
cands AS (
  SELECT symbol, price, currency, timezone('UTC', ts_market) AS ts_market, timezone('UTC', ts_ingest) AS ts_ingest,
         source, run_id, seq FROM latest_snapshot
  UNION ALL
  SELECT symbol, TRY_CAST(price AS DECIMAL(38, 18)), currency, {_iso_ts('ts_market')}, {_iso_ts('ts_ingest')},
         source, run_id, seq FROM passing
)
SELECT symbol, max(v).price AS price, max(v).currency AS currency, max(v).ts_market AS ts_market,
       max(v).ts_ingest AS ts_ingest, max(v).source AS source, max(v).run_id AS run_id, max(v).seq::BIGINT AS seq
FROM (SELECT symbol, struct_pack(run_id := run_id, seq := seq, price := price, currency := currency,
             ts_market := ts_market, ts_ingest := ts_ingest, source := source) AS v FROM cands)
GROUP BY symbol
"""

_QUOTES = """
q AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj FROM quote_responses
),
qs AS (
  SELECT *,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
         WHEN obj IS NULL THEN 'malformed'
         WHEN list_contains(json_keys(obj), 'Note') THEN 'throttled'
         WHEN list_contains(json_keys(obj), 'Error Message') THEN 'provider_error'
         WHEN coalesce(json_type(obj, '$."Global Quote"'), '') <> 'OBJECT'
              OR len(json_keys(obj, '$."Global Quote"')) = 0 THEN 'empty'
         WHEN coalesce(json_extract_string(obj, '$."Global Quote"."05. price"'), '') = '' THEN 'no_price'
         ELSE 'ok' END AS status
  FROM q
)
"""

CLASSIFY_QUOTE_RESPONSES_SQL = f"""
WITH {_QUOTES}
SELECT request_id, run_id, seq, status FROM qs
"""

_QUOTE_PRICE = "json_extract_string(obj, '$.\"Global Quote\".\"05. price\"')"
_QUOTE_DAY = "json_extract_string(obj, '$.\"Global Quote\".\"07. latest trading day\"')"

EXTRACT_QUOTES_SQL = f"""
WITH {_QUOTES}
SELECT run_id, seq, upper({_strip('symbol')}) AS symbol, {_double(_QUOTE_PRICE)} AS price, 'USD' AS currency,
       coalesce(nullif({_QUOTE_DAY}, '') || 'T00:00:00Z', ts_ingest) AS ts_market, ts_ingest, source
FROM qs WHERE status = 'ok'
"""

RESPONSE_STATUS_COUNTS_SQL = f"""
WITH {_QUOTES}
SELECT date_trunc('hour', timezone('UTC', landed_at)) AS hour, status, count(*)::BIGINT AS n FROM qs GROUP BY 1, 2
"""


def _price_gate(source: str, name: str) -> str:
    """CTEs ending in ``name``: one price-gate verdict per run of the CTE ``source``."""
    return _PRICE_GATE_CTE.replace("counts AS (", f"{name}_counts AS (").replace(
        "FROM norm GROUP BY run_id", f"FROM {source} GROUP BY run_id"
    ).replace("gate AS (", f"{name} AS (").replace("FROM counts", f"FROM {name}_counts")


_NOW = "'2026-01-01T00:00:00.000000Z'"

_QUOTE_SUMMARY = f"""
{_QUOTES},
qnorm AS (
  SELECT run_id, seq, upper({_strip('symbol')}) AS symbol, {_double(_QUOTE_PRICE)} AS price, 'USD' AS currency,
         coalesce(nullif(coalesce(nullif({_QUOTE_DAY}, '') || 'T00:00:00Z', ts_ingest), ''), {_NOW}) AS ts_market,
         coalesce(nullif(ts_ingest, ''), {_NOW}) AS ts_ingest, coalesce(source, 'unknown') AS source
  FROM qs WHERE status = 'ok'
),
{_price_gate('qnorm', 'qgate')},
qruns AS (
  SELECT run_id,
         min(struct_pack(s := seq, st := status))
           FILTER (WHERE status IN ('http_error', 'malformed', 'throttled', 'provider_error')) AS err
  FROM qs GROUP BY run_id
),
summary AS (
  SELECT r.run_id,
         CASE WHEN r.err IS NOT NULL THEN 'ERROR'
              WHEN coalesce(g.message, '') = 'PASS' THEN 'PASS' ELSE 'FAIL' END AS quality,
         CASE WHEN r.err IS NOT NULL THEN 'error: ' || r.err.st
              ELSE coalesce(g.message, 'No records to validate') END AS message,
         CASE WHEN r.err IS NULL THEN 'raw/prices/prices_' || r.run_id || '.jsonl' END AS raw_key,
         CASE WHEN r.err IS NULL THEN
              (CASE WHEN g.message = 'PASS' THEN 'curated/prices/prices_' ELSE 'quarantine/streaming/prices_' END)
              || r.run_id || '.jsonl' END AS output_key,
         (CASE WHEN r.err IS NOT NULL THEN 0 ELSE coalesce(g.n_rows, 0) END)::BIGINT AS n_items
  FROM qruns r LEFT JOIN qgate g USING (run_id)
)
"""

RUN_SUMMARY_SQL = f"""
WITH {_QUOTE_SUMMARY}
SELECT run_id, quality, message, raw_key, output_key, n_items FROM summary
"""

_RUN_LOG = f"""
{_QUOTE_SUMMARY}, {_PRICE_LINES}, {_PRICE_GATE_CTE}, {_BAR_LINES}, {_VALID_LOADS}, {_CANDIDATES},
{_bar_gate('cands', 'cgate')},
log AS (
  SELECT 'quote_ingest' AS job, s.run_id, f.ts, lower(s.quality) AS outcome, s.message, s.n_items AS n_rows
  FROM summary s JOIN (SELECT run_id, timezone('UTC', min(landed_at)) AS ts FROM quote_responses GROUP BY run_id) f
    USING (run_id)
  UNION ALL
  SELECT 'event_ingest', g.run_id, f.ts, CASE WHEN g.message = 'PASS' THEN 'pass' ELSE 'fail' END, g.message, g.n_rows
  FROM gate g JOIN (SELECT run_id, timezone('UTC', min(landed_at)) AS ts FROM price_events GROUP BY run_id) f
    USING (run_id)
  UNION ALL
  SELECT 'daily_ohlc', l.run_id, timezone('UTC', b.requested_at),
         CASE WHEN NOT l.valid THEN 'error' WHEN coalesce(c.message, '') = 'PASS' THEN 'pass' ELSE 'fail' END,
         CASE WHEN NOT l.valid THEN l.error ELSE coalesce(c.message, 'No records to validate') END,
         CASE WHEN NOT l.valid THEN 0 ELSE coalesce(c.n_rows, 0) END
  FROM loads_v l JOIN bar_loads b USING (run_id) LEFT JOIN cgate c USING (run_id)
  UNION ALL
  SELECT job, NULL, timezone('UTC', requested_at), 'throttled', NULL, 0 FROM invocations WHERE status = 'throttled'
),
metrics AS (
  SELECT job, run_id, ts, 'StorageRawWriteCount' AS metric, 1::BIGINT AS value FROM log
  WHERE job IN ('quote_ingest', 'event_ingest') AND outcome IN ('pass', 'fail')
  UNION ALL
  SELECT job, run_id, ts, 'QualityFailCount', 1::BIGINT FROM log
  WHERE job IN ('quote_ingest', 'event_ingest') AND outcome = 'fail'
)
"""

RUN_LOG_SQL = f"""
WITH {_RUN_LOG}
SELECT job, run_id, ts, outcome, message, n_rows::BIGINT AS n_rows FROM log
"""

RUN_METRICS_SQL = f"""
WITH {_RUN_LOG}
SELECT job, run_id, ts, metric, value FROM metrics
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH {_RUN_LOG}
SELECT job, CAST(ts AS DATE) AS day, message, count(*)::BIGINT AS n_runs, sum(n_rows)::BIGINT AS n_rows
FROM log WHERE outcome = 'fail' GROUP BY job, CAST(ts AS DATE), message
"""


def _grid(step: int) -> str:
    return f"""
periods AS (
  SELECT timezone('UTC', t) AS window_start
  FROM generate_series(TIMESTAMPTZ '2025-11-03 00:00:00+00', TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL {step} SECOND,
                       INTERVAL {step} SECOND) s(t)
)
"""


def _metric_alarm(metric: str, period: int, below_one: bool) -> str:
    breach = "coalesce(s.value, 0) < 1" if below_one else "coalesce(s.value, 0) > 0"
    return f"""
WITH {_RUN_LOG}, {_grid(period)},
sums AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ts) / ({period} * 1000000)) AS BIGINT) * {period} * 1000000) AS window_start,
         count(*) AS value
  FROM metrics WHERE metric = '{metric}' GROUP BY 1
)
SELECT g.window_start, coalesce(s.value, 0)::BIGINT AS value, CASE WHEN {breach} THEN 'ALARM' ELSE 'OK' END AS state
FROM periods g LEFT JOIN sums s USING (window_start)
"""


QUALITY_FAIL_ALARM_SQL = _metric_alarm("QualityFailCount", 300, False)
RAW_FRESHNESS_ALARM_SQL = _metric_alarm("StorageRawWriteCount", 600, True)

QUALITY_FAIL_ALARM_SLIDING_SQL = f"""
WITH {_RUN_LOG}, {_grid(60)},
fails AS (SELECT ts FROM metrics WHERE metric = 'QualityFailCount'),
sums AS (
  SELECT g.window_start, count(*) AS value
  FROM periods g JOIN fails f ON f.ts >= g.window_start AND f.ts < g.window_start + INTERVAL 300 SECOND
  GROUP BY g.window_start
)
SELECT g.window_start, coalesce(s.value, 0)::BIGINT AS value,
       CASE WHEN coalesce(s.value, 0) > 0 THEN 'ALARM' ELSE 'OK' END AS state
FROM periods g LEFT JOIN sums s USING (window_start)
"""


def _state_rows(sql: str, alarm: str) -> str:
    body = sql.strip()
    assert body.startswith("WITH")
    return f"SELECT '{alarm}' AS alarm, window_start, state FROM ({body})"


ALARM_TRANSITIONS_SQL = f"""
WITH states AS (
  {_state_rows(QUALITY_FAIL_ALARM_SQL, 'quality_fail_alarm')}
  UNION ALL {_state_rows(RAW_FRESHNESS_ALARM_SQL, 'raw_freshness_alarm')}
  UNION ALL {_state_rows(RUN_ERROR_ALARM_SQL, 'run_error_alarm')}
  UNION ALL {_state_rows(RUN_THROTTLE_ALARM_SQL, 'run_throttle_alarm')}
),
ordered AS (
  SELECT alarm, window_start, lag(state) OVER (PARTITION BY alarm ORDER BY window_start) AS from_state, state AS to_state
  FROM states
)
SELECT alarm, window_start, from_state, to_state FROM ordered
WHERE from_state IS NULL OR from_state <> to_state
"""

_PRICE_COLS = ("open", "high", "low", "close")


def _long(source: str, dataset: str, rules: dict[str, str]) -> str:
    parts = [
        f"SELECT '{dataset}' AS dataset, run_id, '{col}' AS \"column\", count(*)::BIGINT AS n_rows, "
        f"(count(*) FILTER (WHERE {cond}))::BIGINT AS n_violations FROM {source} GROUP BY run_id"
        for col, cond in rules.items()
    ]
    return " UNION ALL ".join(parts)


def _checked(body: str) -> str:
    return f"SELECT *, n_violations = 0 AS success FROM ({body})"


CHECK_NOT_NULL_SQL = f"""
WITH {_PRICE_LINES}, {_BAR_LINES}
{_checked(_long('norm', 'prices', {c: f'{c} IS NULL' for c in ('symbol', 'price', 'currency', 'ts_market', 'ts_ingest')})
          + ' UNION ALL ' + _long('curated', 'bars', {c: f'{c} IS NULL' for c in ('symbol', 'date', *_PRICE_COLS)}))}
"""

CHECK_PRICE_RANGE_SQL = f"""
WITH {_PRICE_LINES}, {_BAR_LINES}
{_checked(_long('norm', 'prices', {'price': 'price <= 0'}) + ' UNION ALL '
          + _long('curated', 'bars', {c: f'{c} <= 0' for c in _PRICE_COLS}))}
"""

CHECK_TIMESTAMPS_SQL = f"""
WITH {_PRICE_LINES}, {_BAR_LINES}
{_checked(_long('norm', 'prices', {c: f'NOT {_iso_ok(c)}' for c in ('ts_market', 'ts_ingest')}) + ' UNION ALL '
          + _long('curated', 'bars', {'date': f"NOT {_iso_ok('date')}"}))}
"""

_PATTERN_BREAK = "symbol IS NOT NULL AND NOT regexp_full_match(symbol, '[A-Z.\\-]{1,10}')"

CHECK_SYMBOL_PATTERN_SQL = f"""
WITH {_PRICE_LINES}, {_BAR_LINES}
SELECT dataset, run_id, n_rows, n_violations, n_violations = 0 AS success FROM (
  SELECT 'prices' AS dataset, run_id, count(*)::BIGINT AS n_rows,
         (count(*) FILTER (WHERE {_PATTERN_BREAK}))::BIGINT AS n_violations FROM norm GROUP BY run_id
  UNION ALL
  SELECT 'bars', run_id, count(*)::BIGINT, (count(*) FILTER (WHERE {_PATTERN_BREAK}))::BIGINT FROM curated GROUP BY run_id
)
"""


def _bar_run_check(cond: str) -> str:
    return f"""
WITH {_BAR_LINES}
SELECT run_id, count(*)::BIGINT AS n_rows, (count(*) FILTER (WHERE {cond}))::BIGINT AS n_violations,
       count(*) FILTER (WHERE {cond}) = 0 AS success
FROM curated GROUP BY run_id
"""


CHECK_NUMERIC_SQL = _bar_run_check("open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL")
CHECK_OHLC_INVARIANTS_SQL = _bar_run_check(
    "open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL "
    "AND (low > high OR open < low OR open > high OR close < low OR close > high)"
)

CHECK_REQUIRED_COLUMNS_SQL = f"""
WITH {_BAR_LINES},
has AS (
  SELECT run_id, {", ".join(f"coalesce(bool_or(NOT corrupt AND list_contains(keys, '{k}')), false) AS has_{k}" for k in _REQUIRED)}
  FROM curated GROUP BY run_id
)
SELECT run_id, list_filter([{", ".join(f"CASE WHEN NOT has_{k} THEN '{k}' END" for k in _REQUIRED)}], lambda x: x IS NOT NULL)
         AS missing,
       {" AND ".join(f"has_{k}" for k in _REQUIRED)} AS success
FROM has
"""

CHECK_NON_EMPTY_SQL = f"""
WITH {_QUOTE_SUMMARY}, {_BAR_LINES}, {_VALID_LOADS}, {_CANDIDATES}, {_bar_gate('cands', 'cgate')},
runs AS (
  SELECT 'bars' AS dataset, l.run_id, coalesce(c.n_rows, 0) AS n_rows
  FROM loads_v l LEFT JOIN cgate c USING (run_id) WHERE l.valid
  UNION ALL
  SELECT 'quotes', run_id, n_items FROM summary WHERE quality <> 'ERROR'
)
SELECT dataset, run_id, n_rows::BIGINT AS n_rows, (CASE WHEN n_rows = 0 THEN 1 ELSE 0 END)::BIGINT AS n_violations,
       n_rows > 0 AS success
FROM runs
"""

PRICE_VIOLATIONS_SQL = f"""
WITH {_PRICE_LINES},
v AS (
  SELECT run_id, seq, list_filter([
    CASE WHEN symbol IS NULL THEN 'symbol_null' END,
    CASE WHEN {_PATTERN_BREAK} THEN 'symbol_pattern' END,
    CASE WHEN price IS NULL THEN 'price_null' END,
    CASE WHEN price IS NOT NULL AND price <= 0 THEN 'price_range' END,
    CASE WHEN currency IS NULL THEN 'currency_null' END,
    CASE WHEN currency IS NOT NULL AND currency <> 'USD' THEN 'currency_set' END,
    CASE WHEN NOT {_iso_ok('ts_market')} THEN 'ts_market_unparseable' END,
    CASE WHEN NOT {_iso_ok('ts_ingest')} THEN 'ts_ingest_unparseable' END], lambda x: x IS NOT NULL) AS violations
  FROM norm
)
SELECT run_id, seq, violations FROM v WHERE len(violations) > 0
"""

_SERVED = LATEST_PRICES_SQL.strip()

SYMBOL_STALENESS_SQL = f"""
WITH served AS ({_SERVED})
SELECT symbol, ts_ingest,
       floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - ts_ingest) / 1e6)::BIGINT AS age_seconds,
       floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - ts_ingest) / 1e6) > 86400 AS stale
FROM served
"""

SERVE_DECIMAL_PRICES_SQL = f"""
WITH served AS ({_SERVED})
SELECT * FROM served WHERE symbol IN ('QVXR', 'ZENT.B', 'MOLK', 'NOPE')
"""

PRICE_AS_OF_SQL = LATEST_PRICES_SQL.replace(
    "passing AS (SELECT n.* FROM norm n JOIN gate g USING (run_id) WHERE g.message = 'PASS')",
    "passing AS (SELECT n.* FROM norm n JOIN gate g USING (run_id) WHERE g.message = 'PASS' AND n.run_id IN "
    "(SELECT run_id FROM price_events GROUP BY run_id HAVING min(landed_at) <= TIMESTAMPTZ '2025-12-15 00:00:00+00'))",
)
assert PRICE_AS_OF_SQL != LATEST_PRICES_SQL

LATEST_PRICE_HISTORY_SQL = f"""
WITH {_TRUSTED},
versions AS (
  SELECT symbol, run_id, seq, CAST(price AS DOUBLE) AS price FROM latest_snapshot
  UNION ALL SELECT symbol, run_id, seq, price FROM passing
),
o AS (
  SELECT symbol, run_id, seq, price,
         lead(run_id) OVER w AS next_run_id, lead(seq) OVER w AS next_seq
  FROM versions WINDOW w AS (PARTITION BY symbol ORDER BY run_id, seq)
)
SELECT symbol, run_id, seq::BIGINT AS seq, price, next_run_id, next_seq::BIGINT AS next_seq, next_run_id IS NULL AS current
FROM o
"""

RECONCILE_TICKS_WITH_BARS_SQL = f"""
WITH {_BAR_LINES}, {_PUBLISHED_VERSIONS},
ticks AS ({TICKS_TO_DAILY_BARS_SQL.strip()})
SELECT t.symbol, t.day AS date, t.low AS tick_low, t.high AS tick_high, t.close AS tick_close,
       m.low AS bar_low, m.high AS bar_high, m.close AS bar_close,
       coalesce(t.low < m.low OR t.high > m.high, false) AS outside
FROM ticks t JOIN merged m ON m.symbol = t.symbol AND m.date = t.day
"""


OHLC_DAILY_SQL = f"""
WITH {_BAR_LINES}
SELECT run_id, seq, symbol, date, open, high, low, close, volume, currency, ts_market, ts_ingest, source FROM curated
"""

SORT_DAILY_PRICES_SQL = f"""
WITH {_BAR_LINES}
SELECT run_id, seq,
       row_number() OVER (PARTITION BY run_id ORDER BY symbol ASC NULLS FIRST, date ASC NULLS FIRST, seq)::BIGINT AS pos
FROM bar_scan
"""

ROUTE_PRICES_SQL = f"""
WITH {_PRICE_LINES}, {_PRICE_GATE_CTE}
SELECT n.run_id, n.seq, CASE WHEN g.message = 'PASS' THEN 'curated' ELSE 'quarantine' END AS zone,
       n.symbol, n.price, n.currency, n.ts_market, n.ts_ingest, n.source
FROM norm n JOIN gate g USING (run_id)
"""

ROUTE_OHLC_SQL = f"""
WITH {_BAR_LINES}, {_bar_gate('curated', 'rgate')}
SELECT c.run_id, c.seq, CASE WHEN g.message = 'PASS' THEN 'analytics' ELSE 'quarantine' END AS zone,
       c.symbol, c.date, c.open, c.high, c.low, c.close, c.volume, c.currency, c.ts_market, c.ts_ingest, c.source
FROM curated c JOIN rgate g USING (run_id)
"""

DAILY_OHLC_LOAD_SQL = (
    f"WITH {_BAR_LINES}, {_VALID_LOADS}, {_CANDIDATES}, "
    + _PUBLISHED_VERSIONS.replace("{_bar_gate('curated', 'rgate')}", "")
    .replace(_bar_gate("curated", "rgate"), _bar_gate("cands", "rgate"))
    .replace("FROM curated c JOIN rgate g USING (run_id)", "FROM cands c JOIN rgate g USING (run_id)")
    + "SELECT * FROM merged"
)

_AUDIT_KEYS = ("symbol", "price", "currency", "ts_market", "ts_ingest", "source")


def _audit_checks() -> str:
    present = {k: f"list_contains(json_keys(obj), '{k}')" for k in _AUDIT_KEYS}
    is_string = {k: f"coalesce(json_type(obj, '$.{k}') = 'VARCHAR', false)" for k in _AUDIT_KEYS}
    price_number = (
        "coalesce(json_type(obj, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        "AND (obj ->> '$.price') NOT IN ('NaN', 'Infinity', '-Infinity'), false)"
    )
    right = {**is_string, "price": price_number}
    items = [f"CASE WHEN NOT {present[k]} THEN 'missing:{k}' END" for k in _AUDIT_KEYS]
    items += [f"CASE WHEN {present[k]} AND NOT {right[k]} THEN 'type:{k}' END" for k in _AUDIT_KEYS]
    items += [
        f"CASE WHEN {is_string['symbol']} AND length(obj ->> '$.symbol') NOT BETWEEN 1 AND 10 THEN 'symbol_length' END",
        f"CASE WHEN {is_string['currency']} AND length(obj ->> '$.currency') <> 3 THEN 'currency_length' END",
        f"CASE WHEN {price_number} AND TRY_CAST(obj ->> '$.price' AS DOUBLE) <= 0 THEN 'price_range' END",
    ]
    return ",\n      ".join(items)


AUDIT_PRICE_CONTRACT_SQL = f"""
WITH {_PRICE_LINES},
b AS (
  SELECT run_id, seq,
         CASE WHEN obj IS NULL THEN ['not_object']
              ELSE list_filter([
      {_audit_checks()}], lambda x: x IS NOT NULL) END AS breaches
  FROM objs
)
SELECT run_id, seq, len(breaches) = 0 AS ok, breaches FROM b
"""


TRADING_CALENDAR_SQL = f"""
WITH loads_v AS ({VALIDATE_LOAD_REQUESTS_SQL.strip()})
SELECT l.run_id, CAST(t AS DATE) AS date
FROM loads_v l, generate_series(CAST(l.window_start AS TIMESTAMP), CAST(l.window_end AS TIMESTAMP), INTERVAL 1 DAY) g(t)
WHERE l.valid AND isodow(CAST(t AS DATE)) <= 5
"""


WRITE_ZONE_SQL = """
WITH lines AS (SELECT run_id, seq, max(payload) AS payload FROM price_events GROUP BY run_id, seq)
SELECT 'raw/prices/prices_' || run_id || '.jsonl' AS path,
       (row_number() OVER (PARTITION BY run_id ORDER BY seq) - 1)::BIGINT AS line_no, payload AS line
FROM lines
"""

OHLC_SQL_TABLE_SQL = f"""
WITH {_BAR_LINES}, {_PUBLISHED_VERSIONS}
SELECT symbol, strftime(date, '%Y-%m') AS month, count(*)::BIGINT AS n_days, arg_min(open, date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close, sum(volume)::BIGINT AS volume
FROM merged GROUP BY symbol, strftime(date, '%Y-%m')
"""

MONTHLY_BARS_REPORT_SQL = f"""
WITH {_BAR_LINES}, {_PUBLISHED_VERSIONS}
SELECT symbol, currency, date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS n_days, arg_min(open, date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close, sum(volume)::DECIMAL(38, 0) AS volume
FROM merged GROUP BY ALL
"""

REBUILD_BARS_FROM_FILES_SQL = (
    f"WITH {_BAR_LINES}, {_PUBLISHED_VERSIONS} SELECT * FROM merged"
).replace("FROM ohlc_published", "FROM (SELECT * FROM ohlc_published WHERE false)")

BAR_FEATURES_SQL = f"""
WITH {_BAR_LINES}, {_PUBLISHED_VERSIONS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol, currency ORDER BY date) AS n FROM merged),
steps AS (
  SELECT a.*, CASE WHEN b.close > 0 THEN a.close / b.close - 1 END AS return_1,
         CASE WHEN f.close > 0 THEN a.close / f.close - 1 END AS return_5,
         CASE WHEN a.close > 0 THEN z.close / a.close - 1 END AS next_return
  FROM numbered a
  LEFT JOIN numbered b ON b.symbol = a.symbol AND b.currency = a.currency AND b.n = a.n - 1
  LEFT JOIN numbered f ON f.symbol = a.symbol AND f.currency = a.currency AND f.n = a.n - 5
  LEFT JOIN numbered z ON z.symbol = a.symbol AND z.currency = a.currency AND z.n = a.n + 1
)
SELECT a.symbol, a.date, a.currency, a.close, a.return_1, a.return_5,
       CASE WHEN count(p.close) = 20 THEN avg(p.close) END AS mean_close_20,
       CASE WHEN count(p.return_1) = 20 THEN stddev_samp(p.return_1) END AS volatility_20, a.next_return
FROM steps a JOIN steps p ON p.symbol = a.symbol AND p.currency = a.currency AND p.n BETWEEN a.n - 19 AND a.n
GROUP BY a.symbol, a.date, a.currency, a.close, a.return_1, a.return_5, a.next_return
"""

SYMBOL_OVERVIEW_SQL = f"""
WITH served AS ({_SERVED}),
bars AS (WITH {_BAR_LINES}, {_PUBLISHED_VERSIONS} SELECT * FROM merged),
prices AS (SELECT symbol, price, currency, ts_market, (ts_market AT TIME ZONE 'UTC')::DATE AS day FROM served),
previous AS (
  SELECT p.symbol, b.date, b.close FROM prices p JOIN bars b ON b.symbol = p.symbol AND b.currency = p.currency AND b.date < p.day
  QUALIFY row_number() OVER (PARTITION BY p.symbol ORDER BY b.date DESC) = 1
),
year AS (
  SELECT p.symbol, max(b.high) AS high, min(b.low) AS low
  FROM prices p JOIN bars b ON b.symbol = p.symbol AND b.currency = p.currency AND b.date < p.day AND b.date >= p.day - 364
  GROUP BY p.symbol
)
SELECT p.symbol, p.price, p.currency, p.ts_market, v.date AS prev_date, v.close AS prev_close,
       CASE WHEN v.close > 0 THEN (p.price::DOUBLE - v.close) / v.close * 100 END AS change_pct, y.high AS high_52w, y.low AS low_52w
FROM prices p LEFT JOIN previous v USING (symbol) LEFT JOIN year y USING (symbol)
"""

INCREMENTAL_PRICE_INGEST_SQL = f"""
WITH {_PRICE_LINES}, {_PRICE_GATE_CTE}
SELECT run_id, count(*) FILTER (g.message = 'PASS') AS n_curated, count(*) FILTER (g.message <> 'PASS') AS n_quarantined, g.message
FROM norm n JOIN gate g USING (run_id) GROUP BY run_id, g.message
"""

# The price served for each lookup's symbol at the moment of asking: a run counts from its first landing.
LOOKUP_AUDIT_SQL = f"""
WITH {_TRUSTED},
landed AS (SELECT run_id, min(landed_at) AS since FROM price_events GROUP BY run_id),
cands AS (
  SELECT symbol, price, timezone('UTC', ts_market) AS ts_market, timezone('UTC', ts_ingest) AS ts_ingest, run_id, seq,
         TIMESTAMPTZ '1900-01-01 00:00:00+00' AS since FROM latest_snapshot
  UNION ALL
  SELECT symbol, TRY_CAST(price AS DECIMAL(38, 18)), {_iso_ts('ts_market')}, {_iso_ts('ts_ingest')}, run_id, seq, since
  FROM passing JOIN landed USING (run_id)
),
asked AS (SELECT lookup_id, upper({_strip('symbol')}) AS symbol, asked_at FROM price_lookups),
served AS (
  SELECT lookup_id, max(struct_pack(run_id := c.run_id, seq := c.seq, price := c.price, ts_market := c.ts_market, ts_ingest := c.ts_ingest)) AS v
  FROM asked a JOIN cands c ON c.symbol = a.symbol AND c.since <= a.asked_at GROUP BY lookup_id
)
SELECT lookup_id, symbol, v.price AS price, v.ts_market AS ts_market, v.run_id AS run_id, v.seq::BIGINT AS seq,
       floor((epoch_us(timezone('UTC', asked_at)) - epoch_us(v.ts_ingest)) / 1000000)::BIGINT AS age_seconds
FROM asked LEFT JOIN served USING (lookup_id)
"""

# Published bars, and tick bars for weekdays without one.
COMPLETE_BAR_HISTORY_SQL = f"""
WITH provided AS ({MERGE_DAILY_BARS_SQL}), ticks AS ({TICKS_TO_DAILY_BARS_SQL})
SELECT symbol, date, open, high, low, close, volume, currency, 'provider' AS origin FROM provided
UNION ALL
SELECT symbol, day, open, high, low, close, NULL, 'USD', 'ticks' FROM ticks t
WHERE isodow(day) < 6 AND NOT EXISTS (SELECT 1 FROM provided p WHERE p.symbol = t.symbol AND p.date = t.day)
"""

# What each poller run delivered of its configured symbols, and which must be polled again.
POLL_COVERAGE_SQL = f"""
WITH {_QUOTE_SUMMARY},
asked AS (
  SELECT DISTINCT run_id, upper({_strip('s')}) AS symbol FROM (SELECT run_id, unnest(symbols) AS s FROM quote_polls) WHERE {_strip('s')} <> ''
),
answers AS (
  SELECT run_id, upper({_strip('symbol')}) AS symbol, bool_or(status = 'ok') AS any_ok, arg_min(status, seq) AS first_status FROM qs GROUP BY ALL
),
outcomes AS (
  SELECT a.run_id, a.symbol, CASE WHEN any_ok THEN 'ok' ELSE coalesce(first_status, 'missing') END AS outcome,
         coalesce(any_ok AND quality = 'PASS', false) AS published
  FROM asked a LEFT JOIN answers USING (run_id, symbol) LEFT JOIN summary s ON s.run_id = a.run_id
)
SELECT *, NOT EXISTS (SELECT 1 FROM outcomes l WHERE l.symbol = o.symbol AND l.run_id >= o.run_id AND l.published) AS poll_again FROM outcomes o
"""

# Quarantined runs judged again with euros allowed; a run that passes then is released and may be served.
_WIDER_GATE = _price_gate("norm", "wider").replace("currency <> 'USD'", "currency NOT IN ('USD', 'EUR')")
RELEASE_QUARANTINE_SQL = f"""
WITH {_PRICE_LINES}, {_PRICE_GATE_CTE}, {_WIDER_GATE},
served AS (
  SELECT max(v).run_id AS run_id FROM (
    SELECT symbol, struct_pack(run_id := run_id, seq := seq) AS v FROM latest_snapshot
    UNION ALL SELECT symbol, struct_pack(run_id := run_id, seq := seq) FROM norm JOIN wider w USING (run_id) WHERE w.message = 'PASS'
  ) GROUP BY symbol
)
SELECT w.run_id, w.message = 'PASS' AS released, w.message, w.n_rows::BIGINT AS n_events,
       CASE WHEN w.message = 'PASS' THEN (SELECT count(*) FROM served s WHERE s.run_id = w.run_id) ELSE 0 END AS n_served
FROM wider w JOIN gate g USING (run_id) WHERE g.message <> 'PASS'
"""

# Runs that hold an event of the wrong source and landed since it went wrong; what was served from them, and is now.
_WITHDRAWN = """passing AS (
  SELECT n.* FROM norm n JOIN gate g USING (run_id) WHERE g.message = 'PASS' AND n.run_id NOT IN (
    SELECT run_id FROM norm WHERE source = 'relay-7' INTERSECT
    SELECT run_id FROM price_events GROUP BY run_id HAVING min(landed_at) >= TIMESTAMPTZ '2025-12-01 00:00:00+00'))"""
_WITHOUT_SOURCE_SQL = LATEST_PRICES_SQL.replace(
    "passing AS (SELECT n.* FROM norm n JOIN gate g USING (run_id) WHERE g.message = 'PASS')", _WITHDRAWN
)
WITHDRAW_SOURCE_SQL = f"""
SELECT b.symbol, b.run_id AS old_run_id, b.price AS old_price, a.run_id AS new_run_id, a.price AS new_price
FROM ({LATEST_PRICES_SQL}) b LEFT JOIN ({_WITHOUT_SOURCE_SQL}) a USING (symbol)
WHERE (a.run_id, a.seq) IS DISTINCT FROM (b.run_id, b.seq)
"""

RAW_SCHEMA_DRIFT_SQL = """
WITH lines AS (
  SELECT dataset, run_id, seq, max(payload) AS payload, min(landed_at) AS landed_at
  FROM (SELECT 'events' AS dataset, * FROM price_events UNION ALL BY NAME SELECT 'bars' AS dataset, * FROM daily_bars_raw)
  GROUP BY dataset, run_id, seq
),
objs AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj FROM lines
),
fields AS (
  SELECT dataset, run_id, seq, landed_at, '' AS key, 'corrupt' AS type FROM objs WHERE obj IS NULL
  UNION ALL
  SELECT dataset, run_id, seq, landed_at, e.key,
         CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END
  FROM objs, json_each(obj) e
)
SELECT dataset, key, type, count(DISTINCT (run_id, seq)) AS n_lines, count(DISTINCT run_id) AS n_runs,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM fields GROUP BY dataset, key, type
"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL for the jobs whose result the SQL states."""
    return {
        "price_quality_gate": PRICE_QUALITY_GATE_SQL,
        "latest_trusted_prices": LATEST_TRUSTED_PRICES_SQL,
        "check_currency_set": CHECK_CURRENCY_SET_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "duplicate_landings": DUPLICATE_LANDINGS_SQL,
        "validate_load_requests": VALIDATE_LOAD_REQUESTS_SQL,
        "run_error_alarm": RUN_ERROR_ALARM_SQL,
        "run_throttle_alarm": RUN_THROTTLE_ALARM_SQL,
        "ohlc_quality_gate": OHLC_QUALITY_GATE_SQL,
        "curate_daily_prices": CURATE_DAILY_PRICES_SQL,
        "normalize_prices": NORMALIZE_PRICES_SQL,
        "symbol_day_grid": SYMBOL_DAY_GRID_SQL,
        "backfill_window": BACKFILL_WINDOW_SQL,
        "incremental_window": INCREMENTAL_WINDOW_SQL,
        "load_coverage": LOAD_COVERAGE_SQL,
        "zone_row_counts": ZONE_ROW_COUNTS_SQL,
        "merge_daily_bars": MERGE_DAILY_BARS_SQL,
        "bar_gaps": BAR_GAPS_SQL,
        "bar_revisions": BAR_REVISIONS_SQL,
        "ticks_to_daily_bars": TICKS_TO_DAILY_BARS_SQL,
        "latest_prices": LATEST_PRICES_SQL,
        "classify_quote_responses": CLASSIFY_QUOTE_RESPONSES_SQL,
        "extract_quotes": EXTRACT_QUOTES_SQL,
        "response_status_counts": RESPONSE_STATUS_COUNTS_SQL,
        "run_summary": RUN_SUMMARY_SQL,
        "run_log": RUN_LOG_SQL,
        "run_metrics": RUN_METRICS_SQL,
        "quarantine_summary": QUARANTINE_SUMMARY_SQL,
        "quality_fail_alarm": QUALITY_FAIL_ALARM_SQL,
        "raw_freshness_alarm": RAW_FRESHNESS_ALARM_SQL,
        "quality_fail_alarm_sliding": QUALITY_FAIL_ALARM_SLIDING_SQL,
        "alarm_transitions": ALARM_TRANSITIONS_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_price_range": CHECK_PRICE_RANGE_SQL,
        "check_timestamps": CHECK_TIMESTAMPS_SQL,
        "check_symbol_pattern": CHECK_SYMBOL_PATTERN_SQL,
        "check_numeric": CHECK_NUMERIC_SQL,
        "check_ohlc_invariants": CHECK_OHLC_INVARIANTS_SQL,
        "check_required_columns": CHECK_REQUIRED_COLUMNS_SQL,
        "check_non_empty": CHECK_NON_EMPTY_SQL,
        "price_violations": PRICE_VIOLATIONS_SQL,
        "symbol_staleness": SYMBOL_STALENESS_SQL,
        "serve_decimal_prices": SERVE_DECIMAL_PRICES_SQL,
        "price_as_of": PRICE_AS_OF_SQL,
        "latest_price_history": LATEST_PRICE_HISTORY_SQL,
        "reconcile_ticks_with_bars": RECONCILE_TICKS_WITH_BARS_SQL,
        "ohlc_daily": OHLC_DAILY_SQL,
        "sort_daily_prices": SORT_DAILY_PRICES_SQL,
        "route_prices": ROUTE_PRICES_SQL,
        "batch_price_ingest": ROUTE_PRICES_SQL,
        "route_ohlc": ROUTE_OHLC_SQL,
        "daily_ohlc_load": DAILY_OHLC_LOAD_SQL,
        "audit_price_contract": AUDIT_PRICE_CONTRACT_SQL,
        "trading_calendar": TRADING_CALENDAR_SQL,
        "write_zone": WRITE_ZONE_SQL,
        "ohlc_sql_table": OHLC_SQL_TABLE_SQL,
        "monthly_bars_report": MONTHLY_BARS_REPORT_SQL,
        "rebuild_bars_from_files": REBUILD_BARS_FROM_FILES_SQL,
        "bar_features": BAR_FEATURES_SQL,
        "symbol_overview": SYMBOL_OVERVIEW_SQL,
        "incremental_price_ingest": INCREMENTAL_PRICE_INGEST_SQL,
        "lookup_audit": LOOKUP_AUDIT_SQL,
        "release_quarantine": RELEASE_QUARANTINE_SQL,
        "withdraw_source": WITHDRAW_SOURCE_SQL,
        "complete_bar_history": COMPLETE_BAR_HISTORY_SQL,
        "poll_coverage": POLL_COVERAGE_SQL,
        "raw_schema_drift": RAW_SCHEMA_DRIFT_SQL,
    }
