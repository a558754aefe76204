"""DuckDB SQL stating what the price and profile reports return.

Each constant is a complete query over views named after the landed tables
(``price_lines``, ``price_files``, ``symbol_profiles``, ``profile_updates``).
The tests run it in DuckDB and compare its rows with the Spark report.  The
SQL states each rule directly and independently of the Spark code: windows
where the reports aggregate, explicit position arithmetic where they look
names up.
"""

# -- shared steps -----------------------------------------------------------------

# Lines split into fields: a field in double quotes may hold commas and
# doubled quotes; an odd number of quotes makes the fields null.
_SPLIT = r"""
lines AS (
  SELECT line_id, file_id, symbol, line_no, line_text,
         (length(line_text) - length(replace(line_text, '"', ''))) % 2 = 1 AS odd_quotes
  FROM price_lines
),
split AS (
  SELECT *,
    CASE WHEN odd_quotes THEN NULL
         WHEN strpos(line_text, '"') = 0 THEN string_split(line_text, ',')
         ELSE list_transform(
                regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
                lambda x: CASE WHEN starts_with(x, '"') THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"', 1), '""', '"')
                     || regexp_replace(x, '^"(?:[^"]|"")*"', '') ELSE x END)
    END AS fields
  FROM lines
)"""

# Lenient Y-M-D date of a text: 1 January of Y plus M-1 months plus D-1 days.
def _lenient(text: str) -> str:
    return rf"""CASE WHEN regexp_matches({text}, '^\d{{1,4}}-\d{{1,2}}-\d{{1,2}}(\D|$)') THEN
      CAST(make_date(CAST(regexp_extract({text}, '^(\d+)-(\d+)-(\d+)', 1) AS INTEGER), 1, 1)
           + to_months(CAST(regexp_extract({text}, '^(\d+)-(\d+)-(\d+)', 2) AS INTEGER) - 1)
           + to_days(CAST(regexp_extract({text}, '^(\d+)-(\d+)-(\d+)', 3) AS INTEGER) - 1) AS DATE)
    END"""


# Price text read as a double: trimmed, a strict decimal, NaN or Infinity.
def _number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match(trim({text}), '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)')
      THEN TRY_CAST(trim({text}) AS DOUBLE) END"""


def _name_pos(name: str) -> str:
    """1-based position of the last header element equal to ``name``."""
    return (f"CASE WHEN list_contains(header, '{name}') "
            f"THEN len(header) + 1 - list_position(list_reverse(header), '{name}') END")


_DATED = _SPLIT + f""",
dated AS (
  SELECT *, fields[1] AS first_field, {_lenient('fields[1]')} AS trade_date FROM split
)"""

_CHECKED = _DATED + f""",
headers AS (
  SELECT file_id, fields AS header FROM split WHERE line_no = 0
),
positioned AS (
  SELECT file_id, header, len(header) AS n_columns,
         {_name_pos('Date')} AS p_date, {_name_pos('High')} AS p_high, {_name_pos('Low')} AS p_low,
         {_name_pos('Close')} AS p_close, {_name_pos('Open')} AS p_open,
         {_name_pos('Adj Close')} AS p_adj, {_name_pos('Volume')} AS p_volume
  FROM headers
),
checked AS (
  SELECT d.*, p.header, p.n_columns, p.p_date, p.p_high, p.p_low, p.p_close, p.p_open, p.p_adj, p.p_volume,
         coalesce(p.header IS NOT NULL AND d.fields IS NOT NULL AND d.fields = p.header, false) AS is_header,
         coalesce(d.line_text <> '' AND d.fields IS NOT NULL AND len(d.fields) = p.n_columns, false) AS arity_ok,
         CASE WHEN len(d.fields) = p.n_columns THEN
           map_from_entries(list_transform(
             list_filter(list_zip(p.header, d.fields),
                         lambda e, i: len(p.header) + 1 - list_position(list_reverse(p.header), e[1]) = i),
             lambda e: {{'key': e[1], 'value': e[2]}}))
         END AS rec
  FROM dated d LEFT JOIN positioned p USING (file_id)
),
judged AS (
  SELECT *,
    CASE WHEN odd_quotes THEN 'quote'
         WHEN is_header THEN 'header'
         WHEN NOT arity_ok THEN 'arity'
         WHEN trade_date IS NULL THEN 'date' END AS reason
  FROM checked
)"""

_CLOSES = _CHECKED + f""",
closes AS (
  SELECT line_id, file_id, symbol, first_field, trade_date, rec,
         CAST(year(trade_date) AS VARCHAR) AS year,
         fields[p_close] AS close_text, {_number('fields[p_close]')} AS close
  FROM judged WHERE reason IS NULL
)"""

_PARSED = _CHECKED + f""",
parsed AS (
  SELECT line_id, file_id, symbol, fields[p_date] AS date_text,
         {_lenient('fields[p_date]')} AS trade_date,
         substring(fields[p_date], 1, 4) AS year_key,
         {_number('fields[p_high]')} AS high, {_number('fields[p_low]')} AS low,
         {_number('fields[p_close]')} AS close, rec
  FROM checked WHERE NOT is_header AND arity_ok
),
bars AS (
  SELECT *, high - low AS swing,
         (high - low) IS NOT NULL AND NOT isnan(high - low) AS valid
  FROM parsed WHERE trade_date IS NOT NULL
)"""

# -- line checks -------------------------------------------------------------------------

SPLIT_CSV_LINES = f"WITH {_SPLIT} SELECT line_id, fields FROM split"

SCAN_CSV_WITH_HEADER = f"""WITH {_SPLIT},
files AS (SELECT DISTINCT file_id FROM price_lines),
headers AS (SELECT file_id, fields AS header FROM split WHERE line_no = 0)
SELECT f.file_id, h.header, CAST(len(h.header) AS INTEGER) AS n_columns,
       CAST(CASE WHEN list_contains(h.header, 'Date')
            THEN len(h.header) - list_position(list_reverse(h.header), 'Date') END AS INTEGER) AS date_pos,
       CAST(CASE WHEN list_contains(h.header, 'Close')
            THEN len(h.header) - list_position(list_reverse(h.header), 'Close') END AS INTEGER) AS close_pos
FROM files f LEFT JOIN headers h USING (file_id)"""

DROP_UNPARSEABLE_LINES = f"""WITH {_SPLIT}
SELECT line_id, file_id, line_no, line_text FROM lines WHERE NOT odd_quotes"""

DROP_HEADER_ROWS = f"""WITH {_CHECKED}
SELECT line_id, file_id, line_no, line_text FROM checked WHERE NOT is_header"""

DROP_WRONG_ARITY = f"""WITH {_CHECKED}
SELECT line_id, file_id, line_no, line_text FROM checked WHERE arity_ok"""

PARSE_DATE_LENIENT = f"WITH {_DATED} SELECT line_id, first_field, trade_date FROM dated"

DROP_BAD_DATES = f"""WITH {_DATED}
SELECT line_id, file_id, line_no, line_text FROM dated WHERE trade_date IS NOT NULL"""

FILTER_BAD_RECORDS = f"""WITH {_CHECKED}
SELECT line_id, file_id, line_no, line_text FROM judged WHERE reason IS NULL"""

REJECTED_RECORDS = f"""WITH {_CHECKED}
SELECT line_id, file_id, line_no, line_text, reason FROM judged WHERE reason IS NOT NULL"""

CALENDAR_YEAR = f"""WITH {_DATED}
SELECT line_id, trade_date, CAST(year(trade_date) AS VARCHAR) AS year FROM dated WHERE trade_date IS NOT NULL"""

YEAR_PREFIX = f"""WITH {_DATED}
SELECT line_id, first_field, substring(first_field, 1, 4) AS prefix FROM dated WHERE fields IS NOT NULL"""

TO_DOUBLE = f"WITH {_CLOSES} SELECT line_id, close_text, close FROM closes"

# -- typed rows ------------------------------------------------------------------------------

PARSE_KEYED_BY_YEAR_PREFIX = f"""WITH {_PARSED}
SELECT line_id, symbol, year_key, date_text, high, low, close FROM parsed"""

DAILY_SWING = f"WITH {_PARSED} SELECT line_id, high - low AS swing FROM parsed"

PRICE_MIDPOINT = f"WITH {_PARSED} SELECT line_id, (high + low) / 2 AS mid FROM parsed"

# -- yearly figures ----------------------------------------------------------------------------

# The mean of decimal prices: an exact decimal sum divided by the count.
# Mean closes sum each price as DECIMAL(38, 12) read from its shortest text, as the
# library does, and turn the sum into the nearest double through text.
YEARLY_AVG_CLOSE = f"""WITH {_CLOSES}
SELECT symbol, year, count(*) AS n, count(close) AS n_close,
       CASE WHEN bool_or(isnan(close)) THEN 'NaN'::DOUBLE
            ELSE CAST(CAST(sum(CAST(CAST(CASE WHEN NOT isnan(close) THEN close END AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE)
                 / count(close) END AS avg_close
FROM closes GROUP BY symbol, year"""

YEARLY_ENDPOINT_CLOSE = f"""WITH {_CLOSES},
ordered AS (
  SELECT symbol, year, line_id, close,
         row_number() OVER (PARTITION BY symbol, year ORDER BY line_id) AS up,
         row_number() OVER (PARTITION BY symbol, year ORDER BY line_id DESC) AS down,
         count(*) OVER (PARTITION BY symbol, year) AS n
  FROM closes
)
SELECT f.symbol, f.year, f.n, f.line_id AS first_line_id, f.close AS first_close,
       CASE WHEN f.n >= 2 THEN (f.close + l.close) / 2 END AS endpoint_close
FROM ordered f JOIN ordered l ON f.symbol = l.symbol AND f.year = l.year AND l.down = 1
WHERE f.up = 1"""

_PREFIX_ORDERED = _PARSED + """,
ordered AS (
  SELECT symbol, year_key AS year, line_id, close,
         row_number() OVER (PARTITION BY symbol, year_key ORDER BY line_id) AS up,
         row_number() OVER (PARTITION BY symbol, year_key ORDER BY line_id DESC) AS down,
         count(*) OVER (PARTITION BY symbol, year_key) AS n
  FROM parsed WHERE year_key IS NOT NULL
)"""

YEARLY_ENDPOINT_CLOSE_BY_PREFIX = f"""WITH {_PREFIX_ORDERED}
SELECT f.symbol, f.year, f.n, f.line_id AS first_line_id, f.close AS first_close,
       CASE WHEN f.n >= 2 THEN (f.close + l.close) / 2 END AS endpoint_close
FROM ordered f JOIN ordered l ON f.symbol = l.symbol AND f.year = l.year AND l.down = 1
WHERE f.up = 1"""

# -- swings ----------------------------------------------------------------------------------------

_PER_DATE = _PARSED + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                               ORDER BY valid DESC, CASE WHEN valid THEN swing END DESC, line_id) AS r,
            count(*) OVER (PARTITION BY symbol, trade_date) AS n_bars
  FROM bars
)"""

MAX_SWING_PER_DATE = f"""WITH {_PER_DATE}
SELECT symbol, trade_date, line_id, high, low, close, swing, n_bars FROM ranked WHERE r = 1"""

MAX_SWING_PER_YEAR = f"""WITH {_PARSED},
keyed AS (
  SELECT *, high - low AS swing, (high - low) IS NOT NULL AND NOT isnan(high - low) AS valid
  FROM parsed WHERE year_key IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, year_key
                               ORDER BY valid DESC, CASE WHEN valid THEN swing END DESC, line_id) AS r
  FROM keyed
)
SELECT symbol, year_key AS year, line_id, date_text, high, low, close, swing FROM ranked WHERE r = 1"""

MAX_SWING_OVERALL = f"""WITH {_PARSED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol
                               ORDER BY valid DESC, CASE WHEN valid THEN swing END DESC, trade_date, line_id) AS r
  FROM bars
)
SELECT symbol, trade_date, line_id, high, low, close, swing FROM ranked WHERE r = 1"""

RECORD_COUNTS = f"""WITH {_PARSED}
SELECT p.symbol, count(*) AS n_parsed, count(p.trade_date) AS n_kept,
       count(DISTINCT p.trade_date) AS n_dates
FROM parsed p GROUP BY p.symbol"""

SWING_AT_LEAST = f"""WITH {_PARSED}
SELECT line_id, symbol, trade_date, high, low, swing FROM bars"""

SWING_SPIKE_DAYS = f"""WITH {_PER_DATE}
SELECT symbol, CAST(year(trade_date) AS VARCHAR) AS year, count(*) AS n_days, max(swing) AS max_swing,
       min(trade_date) AS first_day
FROM ranked WHERE r = 1 AND valid AND swing >= 0.0
GROUP BY symbol, year(trade_date)"""

REVISED_BARS = f"""WITH {_PARSED}
SELECT symbol, trade_date, count(*) AS n_bars,
       count(DISTINCT CASE WHEN close IS NOT NULL AND NOT isnan(close) THEN close END) AS n_closes,
       min(CASE WHEN NOT isnan(close) THEN close END) AS min_close,
       max(CASE WHEN NOT isnan(close) THEN close END) AS max_close,
       max(CASE WHEN close IS NOT NULL AND NOT isnan(close) THEN line_id END) AS latest_line_id
FROM bars GROUP BY symbol, trade_date
HAVING count(DISTINCT CASE WHEN close IS NOT NULL AND NOT isnan(close) THEN close END) >= 2"""

ROLLED_OVER_DATES = f"""WITH {_CHECKED}
SELECT line_id, symbol, first_field, trade_date, CAST(year(trade_date) AS VARCHAR) AS year,
       substring(first_field, 1, 4) AS prefix,
       CAST(year(trade_date) AS VARCHAR) <> substring(first_field, 1, 4) AS year_differs
FROM judged WHERE reason IS NULL AND first_field <> strftime(trade_date, '%Y-%m-%d')"""

SORT_BY_DATE = f"""WITH {_PARSED}
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_date, line_id) AS pos, line_id, trade_date
FROM bars"""

SORT_BY_YEAR = f"""WITH {_PREFIX_ORDERED},
yearly AS (
  SELECT f.symbol, f.year, CASE WHEN f.n >= 2 THEN (f.close + l.close) / 2 END AS endpoint_close
  FROM ordered f JOIN ordered l ON f.symbol = l.symbol AND f.year = l.year AND l.down = 1
  WHERE f.up = 1
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY year COLLATE "C") AS pos, year, endpoint_close
FROM yearly"""

# -- data quality ------------------------------------------------------------------------------------

FILE_COMPLETENESS_CHECK = """
SELECT f.file_id, f.symbol, f.declared_lines, coalesce(l.n, 0) AS received_lines,
       CASE WHEN f.declared_lines IS NULL THEN 'unknown'
            WHEN coalesce(l.n, 0) = f.declared_lines THEN 'complete'
            WHEN coalesce(l.n, 0) < f.declared_lines THEN 'short'
            ELSE 'long' END AS status
FROM price_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM price_lines GROUP BY file_id) l USING (file_id)"""

REJECT_SUMMARY_BY_FILE = f"""WITH {_CHECKED},
sizes AS (SELECT file_id, count(*) AS total FROM price_lines GROUP BY file_id)
SELECT j.file_id, j.reason, f.symbol, f.feed, count(*) AS n_lines, min(j.line_no) AS first_line_no,
       count(*) / max(s.total) AS share
FROM judged j JOIN sizes s USING (file_id) LEFT JOIN price_files f USING (file_id)
WHERE j.reason IS NOT NULL
GROUP BY j.file_id, j.reason, f.symbol, f.feed"""

HEADER_LAYOUTS = f"""WITH {_SPLIT},
per_file AS (
  SELECT file_id, any_value(symbol) AS symbol, count(*) AS n,
         max(CASE WHEN line_no = 0 THEN line_text END) AS layout,
         max(CASE WHEN line_no = 0 THEN list_contains(fields, 'Date') END) AS has_date,
         max(CASE WHEN line_no = 0 THEN list_contains(fields, 'Close') END) AS has_close
  FROM split GROUP BY file_id
)
SELECT layout, count(*) AS n_files, count(DISTINCT symbol) AS n_symbols, sum(n) AS n_lines,
       min(file_id) AS first_file_id, coalesce(bool_or(has_date), false) AS has_date,
       coalesce(bool_or(has_close), false) AS has_close
FROM per_file WHERE layout IS NOT NULL GROUP BY layout"""

# -- keyed records -------------------------------------------------------------------------------------

JOIN_INNER = """
SELECT l.symbol, l.rec_id, r.upd_id, l.attrs AS left_attrs, r.attrs AS right_attrs
FROM symbol_profiles l JOIN profile_updates r ON l.symbol = r.symbol"""

JOIN_LEFT_OUTER = """
SELECT l.symbol, l.rec_id, r.upd_id, l.attrs AS left_attrs, r.attrs AS right_attrs
FROM symbol_profiles l LEFT JOIN profile_updates r ON l.symbol = r.symbol"""

CONCAT_LABELS = """
SELECT rec_id, symbol || ':' || CAST(rec_id AS VARCHAR) AS label, symbol || CAST(rec_id AS VARCHAR) AS tag,
       'tupe-' || CAST(rec_id AS VARCHAR) AS pair_key
FROM symbol_profiles"""

MAP_GET_PUT = """
SELECT rec_id, attrs['sector'] AS sector, cardinality(attrs) = 0 AS is_empty,
       map_concat(map_from_entries(list_filter(map_entries(attrs), lambda e: e.key <> 'checked')),
                  MAP {'checked': 'yes'}) AS stamped
FROM symbol_profiles"""

# -- records of lines ------------------------------------------------------------------------

RECORD_TO_MAP = f"WITH {_CHECKED} SELECT line_id, rec FROM checked"

PARSE_CLOSE_RECORDS = f"WITH {_CLOSES} SELECT line_id, file_id, symbol, rec, close FROM closes"

KEY_BY_YEAR = f"WITH {_CLOSES} SELECT line_id, symbol, year, close, rec FROM closes"

KEY_BY_YEAR_NESTED = f"""WITH {_CLOSES}
SELECT year, {{'year': year, 'record': {{'line_id': line_id, 'symbol': symbol, 'close': close, 'rec': rec}}}} AS value
FROM closes"""

PARSE_KEYED_BY_DATE = f"""WITH {_PARSED}
SELECT line_id, symbol, trade_date, high, low, close, rec FROM parsed"""

DROP_NULL_OR_EMPTY = f"""WITH {_PARSED}
SELECT line_id, symbol, trade_date, high, low, close, rec FROM bars"""

PROJECT_VALUES = f"WITH {_PARSED} SELECT line_id, symbol, high, low, close, rec FROM parsed"

YEARLY_ENDPOINT_CLOSE_NESTED = f"""WITH {_CLOSES},
ordered AS (
  SELECT symbol, year, line_id, close,
         row_number() OVER (PARTITION BY symbol, year ORDER BY line_id) AS up,
         row_number() OVER (PARTITION BY symbol, year ORDER BY line_id DESC) AS down,
         count(*) OVER (PARTITION BY symbol, year) AS n
  FROM closes
)
SELECT f.year, {{'year': f.year, 'record': {{'symbol': f.symbol, 'n': f.n, 'first_line_id': f.line_id,
       'first_close': f.close, 'endpoint_close': CASE WHEN f.n >= 2 THEN (f.close + l.close) / 2 END}}}} AS value
FROM ordered f JOIN ordered l ON f.symbol = l.symbol AND f.year = l.year AND l.down = 1
WHERE f.up = 1"""

# -- merges of keyed records ------------------------------------------------------------------


def _merge(a: str, b: str) -> str:
    """Map ``a`` merged with map ``b``: b's keys win, null values included."""
    return (f"map_concat(map_from_entries(list_filter(map_entries({a}), "
            f"lambda e: NOT list_contains(map_keys({b}), e.key))), {b})")


JOIN_LEFT_MERGE = f"""
SELECT l.symbol, l.rec_id, r.upd_id,
       CASE WHEN r.upd_id IS NULL THEN l.attrs ELSE {_merge('l.attrs', 'r.attrs')} END AS merged
FROM symbol_profiles l LEFT JOIN profile_updates r ON l.symbol = r.symbol"""

MERGE_MAPS = """
WITH entries AS (
  SELECT symbol, rec_id, unnest(map_entries(attrs)) AS e FROM symbol_profiles
),
carried AS (
  SELECT p.rec_id, e.e.key AS k, arg_max_null(e.e.value, e.rec_id) AS v
  FROM symbol_profiles p JOIN entries e ON e.symbol = p.symbol AND e.rec_id <= p.rec_id
  GROUP BY p.rec_id, e.e.key
),
maps AS (
  SELECT rec_id, map_from_entries(list({'key': k, 'value': v})) AS carried FROM carried GROUP BY rec_id
)
SELECT p.rec_id, p.symbol, coalesce(m.carried, MAP {}::MAP(VARCHAR, VARCHAR)) AS carried
FROM symbol_profiles p LEFT JOIN maps m USING (rec_id)"""

# Pairs of the inner join in fold order, numbered within each group; the fold
# keeps the last pair apart and lets later maps win field by field.
def _fold(group_cols: str, order_cols: str) -> str:
    return f"""
WITH joined AS (
  SELECT 0 AS g, l.symbol, l.rec_id, r.upd_id, l.attrs AS la, r.attrs AS ra
  FROM symbol_profiles l JOIN profile_updates r ON l.symbol = r.symbol
),
pairs AS (
  SELECT *, row_number() OVER (PARTITION BY {group_cols} ORDER BY {order_cols}) AS i,
            count(*) OVER (PARTITION BY {group_cols}) AS k
  FROM joined
),
sides AS (
  SELECT {group_cols}, i, 0 AS side, unnest(map_entries(la)) AS e FROM pairs WHERE i < k
  UNION ALL
  SELECT {group_cols}, i, 1 AS side, unnest(map_entries(ra)) AS e FROM pairs WHERE i < k
),
fields AS (
  SELECT {group_cols}, e.key AS f, arg_max_null(e.value, i * 2 + side) AS v FROM sides GROUP BY {group_cols}, e.key
),
folded AS (
  SELECT {group_cols}, map_from_entries(list({{'key': f, 'value': v}})) AS m FROM fields GROUP BY {group_cols}
),
last_pair AS (SELECT * FROM pairs WHERE i = k)
"""


FOLD_JOINED_BY_KEY = _fold("symbol", "rec_id, upd_id") + f"""
SELECT p.symbol, p.k AS n_pairs,
       CASE WHEN p.k = 1 THEN p.la ELSE coalesce(f.m, MAP {{}}::MAP(VARCHAR, VARCHAR)) END AS "left",
       CASE WHEN p.k = 1 THEN p.ra ELSE {_merge('p.la', 'p.ra')} END AS "right"
FROM last_pair p LEFT JOIN folded f USING (symbol)"""

FOLD_JOINED_OVERALL = _fold("g", "symbol COLLATE \"C\", rec_id, upd_id") + f"""
SELECT (SELECT string_agg(symbol, '-' ORDER BY symbol COLLATE "C", rec_id, upd_id) FROM pairs) AS keys,
       p.k AS n_pairs,
       CASE WHEN p.k = 1 THEN p.la ELSE coalesce(f.m, MAP {{}}::MAP(VARCHAR, VARCHAR)) END AS "left",
       CASE WHEN p.k = 1 THEN p.ra ELSE {_merge('p.la', 'p.ra')} END AS "right"
FROM last_pair p LEFT JOIN folded f USING (g)"""

_MERGED_PROFILES = """
base AS (
  SELECT symbol, arg_max(rec_id, (loaded_at, rec_id)) AS base_rec_id FROM symbol_profiles GROUP BY symbol
),
base_attrs AS (
  SELECT b.symbol, b.base_rec_id, p.attrs FROM base b JOIN symbol_profiles p ON p.rec_id = b.base_rec_id
),
matched AS (
  SELECT u.* FROM profile_updates u WHERE u.symbol IN (SELECT symbol FROM base)
),
counts AS (
  SELECT symbol, count(*) AS n_updates, arg_max(upd_id, (updated_at, upd_id)) AS last_upd_id
  FROM matched GROUP BY symbol
),
changes AS (
  SELECT symbol, map_from_entries(list({'key': f, 'value': v})) AS m FROM (
    SELECT symbol, e.key AS f, arg_max_null(e.value, (updated_at, upd_id)) AS v
    FROM (SELECT symbol, updated_at, upd_id, unnest(map_entries(attrs)) AS e FROM matched)
    GROUP BY symbol, e.key)
  GROUP BY symbol
),
merged AS (
  SELECT b.symbol, b.base_rec_id,
         CASE WHEN c.m IS NULL THEN b.attrs ELSE """ + _merge("b.attrs", "c.m") + """ END AS attrs,
         coalesce(n.n_updates, 0) AS n_updates, n.last_upd_id
  FROM base_attrs b LEFT JOIN changes c USING (symbol) LEFT JOIN counts n USING (symbol)
)"""

MERGE_PROFILE_UPDATES = f"WITH {_MERGED_PROFILES} SELECT * FROM merged"

ENRICH_BARS_WITH_PROFILES = f"""WITH {_PARSED}, {_MERGED_PROFILES}
SELECT b.line_id, b.symbol, b.trade_date, b.close,
       m.attrs['exchange'] AS exchange, m.attrs['currency'] AS currency, m.attrs['sector'] AS sector
FROM bars b LEFT JOIN merged m USING (symbol)"""

JOIN_MERGE_JOB = JOIN_LEFT_MERGE

# -- jobs ------------------------------------------------------------------------------------------

YEARLY_AVERAGES_JOB = f"""WITH {_CLOSES},
ordered AS (
  SELECT symbol, year, line_id, close,
         row_number() OVER (PARTITION BY symbol, year ORDER BY line_id) AS up,
         row_number() OVER (PARTITION BY symbol, year ORDER BY line_id DESC) AS down
  FROM closes
),
ends AS (
  SELECT f.symbol, f.year, f.line_id AS first_line_id, (f.close + l.close) / 2 AS mid
  FROM ordered f JOIN ordered l ON f.symbol = l.symbol AND f.year = l.year AND l.down = 1
  WHERE f.up = 1
),
means AS (
  SELECT symbol, year, count(*) AS n,
         CASE WHEN bool_or(isnan(close)) THEN 'NaN'::DOUBLE
              ELSE CAST(CAST(sum(CAST(CAST(CASE WHEN NOT isnan(close) THEN close END AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE)
                   / count(close) END AS avg_close
  FROM closes GROUP BY symbol, year
)
SELECT m.symbol, m.year, m.n, m.avg_close, e.first_line_id, CASE WHEN m.n >= 2 THEN e.mid END AS endpoint_close
FROM means m JOIN ends e USING (symbol, year)"""

SWING_REPORT_JOB = f"""WITH {_PARSED},
widest AS (
  SELECT symbol, trade_date, line_id, swing,
         row_number() OVER (PARTITION BY symbol
                            ORDER BY valid DESC, CASE WHEN valid THEN swing END DESC, trade_date, line_id) AS r
  FROM bars
),
counts AS (
  SELECT symbol, count(*) AS n_parsed, count(trade_date) AS n_kept, count(DISTINCT trade_date) AS n_dates
  FROM parsed GROUP BY symbol
)
SELECT c.symbol, c.n_parsed, c.n_kept, c.n_dates, w.trade_date AS widest_date, w.line_id AS widest_line_id,
       w.swing AS widest_swing
FROM counts c LEFT JOIN (SELECT * FROM widest WHERE r = 1) w USING (symbol)"""

_LOADED = _CHECKED + f""",
typed AS (
  SELECT line_id, file_id, symbol, trade_date, reason,
         {_number('fields[p_open]')} AS open, {_number('fields[p_high]')} AS high,
         {_number('fields[p_low]')} AS low, {_number('fields[p_close]')} AS close,
         {_number('fields[p_adj]')} AS adj_close, fields[p_volume] AS volume
  FROM judged
),
loaded AS (
  SELECT t.line_id, t.file_id, t.symbol, t.trade_date, t.open, t.high, t.low, t.close, t.adj_close, t.volume,
         f.landed_at
  FROM typed t LEFT JOIN price_files f USING (file_id)
  WHERE t.reason IS NULL AND t.high IS NOT NULL AND t.low IS NOT NULL AND t.close IS NOT NULL
)"""

INGEST_PRICE_FILES = f"WITH {_LOADED} SELECT * FROM loaded"

UPSERT_DAILY_BARS = f"""WITH {_LOADED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at DESC, line_id DESC) AS r,
            count(*) OVER (PARTITION BY symbol, trade_date) AS n_versions
  FROM loaded
)
SELECT symbol, trade_date, line_id, file_id, open, high, low, close, adj_close, volume, n_versions
FROM ranked WHERE r = 1"""

SCAN_TEXT_LINES = """
SELECT regexp_replace(f.file_path, '[^/]*$', '') || f.file_id || '.csv' AS file_path, l.line_no, l.line_text FROM price_lines l JOIN price_files f USING (file_id)"""

STREAM_LANDED_FILES = INGEST_PRICE_FILES

WRITE_RECORDS_TEXT = f"""WITH {_PARSED}
SELECT '{{' || array_to_string(list_transform(map_entries(rec), lambda e: e.key || '=' ||
           CASE WHEN e.key = 'Date' THEN strftime(trade_date, '%Y-%m-%d') ELSE coalesce(e.value, 'null') END),
         ', ') || '}}' AS line_out
FROM bars"""

WRITE_PAIRS_TEXT = f"""WITH {_CLOSES},
ordered AS (
  SELECT symbol, year, line_id, close, rec,
         row_number() OVER (PARTITION BY symbol, year ORDER BY line_id) AS up,
         row_number() OVER (PARTITION BY symbol, year ORDER BY line_id DESC) AS down,
         count(*) OVER (PARTITION BY symbol, year) AS n
  FROM closes
),
firsts AS (
  SELECT f.symbol, f.year, f.rec, CASE WHEN f.n >= 2 THEN (f.close + l.close) / 2 END AS endpoint_close
  FROM ordered f JOIN ordered l ON f.symbol = l.symbol AND f.year = l.year AND l.down = 1
  WHERE f.up = 1
)
SELECT symbol, year,
       '(' || year || ',{{' ||
       array_to_string(list_transform(map_entries(rec), lambda e: e.key || '=' || coalesce(e.value, 'null')), ', ')
       || CASE WHEN endpoint_close IS NULL THEN ''
               WHEN isnan(endpoint_close) THEN ', Avg Close=NaN'
               ELSE ', Avg Close=' || CAST(endpoint_close AS VARCHAR) END
       || '}})' AS line_out
FROM firsts"""

# -- streams over the quote topic ---------------------------------------------------------------

_QUOTES = r"""
msgs AS (
  SELECT *, msg_value IS NOT NULL AND (length(msg_value) - length(replace(msg_value, '"', ''))) % 2 = 1 AS odd,
         CASE WHEN msg_value IS NULL THEN NULL
              WHEN (length(msg_value) - length(replace(msg_value, '"', ''))) % 2 = 1 THEN NULL
              WHEN strpos(msg_value, '"') = 0 THEN string_split(msg_value, ',')
              ELSE list_transform(
                regexp_extract_all(',' || msg_value, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
                lambda x: CASE WHEN starts_with(x, '"') THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"', 1), '""', '"')
                     || regexp_replace(x, '^"(?:[^"]|"")*"', '') ELSE x END)
         END AS fields
  FROM quote_messages
),""" + f"""
typed AS (
  SELECT *, {_lenient('fields[1]')} AS trade_date,
         {_number('fields[3]')} AS high, {_number('fields[4]')} AS low, {_number('fields[5]')} AS close,
         fields[6] AS volume
  FROM msgs
),
judged AS (
  SELECT *, CASE WHEN msg_value IS NULL THEN 'tombstone'
                 WHEN odd THEN 'quote'
                 WHEN fields = ['Date', 'Open', 'High', 'Low', 'Close', 'Volume'] THEN 'header'
                 WHEN msg_value = '' OR len(fields) <> 6 THEN 'arity'
                 WHEN trade_date IS NULL THEN 'date'
                 WHEN high IS NULL OR low IS NULL OR close IS NULL THEN 'number' END AS reason
  FROM typed
),
accepted AS (
  SELECT topic_part, msg_offset, msg_key AS symbol, trade_date, high, low, close, volume, arrived_at,
         high - low AS swing, (high - low) IS NOT NULL AND NOT isnan(high - low) AS valid
  FROM judged WHERE reason IS NULL
)"""

STREAM_INGEST_QUOTES = f"""WITH {_QUOTES}
SELECT topic_part, msg_offset, symbol, trade_date, high, low, close, volume, arrived_at FROM accepted"""

STREAM_SPIKE_ALERTS = f"""WITH {_QUOTES}
SELECT topic_part, msg_offset, symbol, trade_date, swing, arrived_at FROM accepted WHERE valid AND swing >= 0.0"""

DEDUPE_QUOTE_STREAM = """
SELECT topic_part, msg_offset, msg_key, msg_value, event_ts, arrived_at FROM (
  SELECT *, lag(arrived_at) OVER (PARTITION BY msg_key, msg_value ORDER BY arrived_at, topic_part, msg_offset) AS copied_at
  FROM quote_messages)
WHERE copied_at IS NULL OR arrived_at - copied_at > INTERVAL 24 HOURS"""

STREAM_YEARLY_STATS = f"""WITH {_QUOTES},
keyed AS (SELECT *, CAST(year(trade_date) AS VARCHAR) AS year FROM accepted WHERE symbol IS NOT NULL),
widest AS (
  SELECT symbol, year, trade_date, swing,
         row_number() OVER (PARTITION BY symbol, year
             ORDER BY valid DESC, CASE WHEN valid THEN swing END DESC, trade_date, topic_part, msg_offset) AS r
  FROM keyed
),
means AS (
  SELECT symbol, year, count(*) AS n,
         CASE WHEN bool_or(isnan(close)) THEN 'NaN'::DOUBLE
              WHEN bool_or(close = 'inf'::DOUBLE) AND bool_or(close = '-inf'::DOUBLE) THEN 'NaN'::DOUBLE
              WHEN bool_or(close = 'inf'::DOUBLE) THEN 'inf'::DOUBLE
              WHEN bool_or(close = '-inf'::DOUBLE) THEN '-inf'::DOUBLE
              ELSE CAST(CAST(sum(CAST(CAST(CASE WHEN NOT isnan(close) THEN close END AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE)
                   / count(close) END AS avg_close
  FROM keyed GROUP BY symbol, year
)
SELECT m.symbol, m.year, m.n, m.avg_close, w.trade_date AS widest_date, w.swing AS widest_swing
FROM means m JOIN widest w ON m.symbol = w.symbol AND m.year = w.year AND w.r = 1"""

# -- price-history reports ---------------------------------------------------------------------------

MONTHLY_BARS = f"""WITH {_LOADED},
current_days AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at DESC, line_id DESC) AS r
    FROM loaded) WHERE r = 1
)
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS n_days,
       min(trade_date) AS first_day, max(trade_date) AS last_day,
       arg_min_null(open, trade_date) AS open,
       max(CASE WHEN NOT isnan(high) THEN high END) AS high,
       min(CASE WHEN NOT isnan(low) THEN low END) AS low,
       arg_max_null(close, trade_date) AS close
FROM current_days GROUP BY symbol, date_trunc('month', trade_date)"""

MISSING_TRADING_DAYS = f"""WITH {_PARSED},
dates AS (SELECT DISTINCT symbol, trade_date FROM bars),
spans AS (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM dates GROUP BY symbol),
calendar AS (
  SELECT s.symbol, CAST(d.d AS DATE) AS trade_date
  FROM spans s, LATERAL generate_series(s.first_date, s.last_date, INTERVAL 1 DAY) AS d(d)
  WHERE isodow(d.d) <= 5
),
missing AS (
  SELECT c.symbol, c.trade_date FROM calendar c
  WHERE NOT EXISTS (SELECT 1 FROM dates x WHERE x.symbol = c.symbol AND x.trade_date = c.trade_date)
)
SELECT s.symbol, s.first_date, s.last_date,
       (SELECT count(*) FROM calendar c WHERE c.symbol = s.symbol) AS n_weekdays,
       (SELECT count(*) FROM missing m WHERE m.symbol = s.symbol) AS n_missing,
       (SELECT min(trade_date) FROM missing m WHERE m.symbol = s.symbol) AS first_missing
FROM spans s"""

YEARLY_RETURNS = f"""WITH {_LOADED},
current_days AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at DESC, line_id DESC) AS r
    FROM loaded) WHERE r = 1
)
SELECT symbol, CAST(year(trade_date) AS VARCHAR) AS year, count(*) AS n_days,
       min(trade_date) AS first_day, max(trade_date) AS last_day,
       arg_min_null(close, trade_date) AS first_close, arg_max_null(close, trade_date) AS last_close,
       CASE WHEN arg_min_null(close, trade_date) <> 0
            THEN arg_max_null(close, trade_date) / arg_min_null(close, trade_date) - 1 END AS change
FROM current_days GROUP BY symbol, year(trade_date)"""

MOVING_AVERAGE_CLOSE = f"""WITH {_LOADED},
current_days AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at DESC, line_id DESC) AS r
    FROM loaded) WHERE r = 1
)
SELECT symbol, trade_date, close,
       count(*) OVER w AS n_in_window,
       CASE WHEN bool_or(isnan(close)) OVER w THEN 'NaN'::DOUBLE
            ELSE CAST(CAST(sum(CAST(CAST(CASE WHEN NOT isnan(close) THEN close END AS VARCHAR) AS DECIMAL(38, 12))) OVER w AS VARCHAR) AS DOUBLE)
                 / count(CASE WHEN NOT isnan(close) THEN 1 END) OVER w END AS avg_close
FROM current_days
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

DUPLICATE_LINES = """
SELECT file_id, min(symbol) AS symbol, line_text, count(*) AS n_copies, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no
FROM price_lines GROUP BY file_id, line_text HAVING count(*) > 1"""

# -- market reports ------------------------------------------------------------------------------------

_CURRENT_DAYS = _LOADED + """,
current_days AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at DESC, line_id DESC) AS r
    FROM loaded) WHERE r = 1
),
priced AS (SELECT * FROM current_days WHERE isfinite(close) AND close > 0)"""

INCREMENTAL_YEARLY_STATS = f"""WITH {_CURRENT_DAYS},
days AS (
  SELECT *, CAST(year(trade_date) AS VARCHAR) AS year, CASE WHEN NOT isnan(high - low) THEN high - low END AS swing
  FROM current_days
),
widest AS (
  SELECT symbol, year, trade_date, swing, row_number() OVER (PARTITION BY symbol, year ORDER BY swing DESC, trade_date) AS place
  FROM days WHERE swing IS NOT NULL
)
SELECT d.symbol, d.year, count(*) AS n,
       CASE WHEN bool_or(isnan(close)) THEN 'NaN'::DOUBLE
            ELSE CAST(CAST(sum(CAST(CAST(CASE WHEN NOT isnan(close) THEN close END AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE)
                 / count(close) END AS avg_close,
       any_value(w.trade_date) AS widest_date, any_value(w.swing) AS widest_swing
FROM days d LEFT JOIN widest w ON w.symbol = d.symbol AND w.year = d.year AND w.place = 1
GROUP BY d.symbol, d.year"""

SYMBOL_RISK_REPORT = f"""WITH {_CURRENT_DAYS},
steps AS (
  SELECT *, ln(close / lag(close) OVER w) AS step, max(close) OVER w AS peak
  FROM priced WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
falls AS (
  SELECT *, (peak - close) / peak AS fall,
         row_number() OVER (PARTITION BY symbol ORDER BY (peak - close) / peak DESC, trade_date) AS place
  FROM steps
)
SELECT f.symbol, s.n_bars, s.volatility, f.fall AS max_drawdown,
       CASE WHEN f.fall > 0 THEN (SELECT min(p.trade_date) FROM priced p WHERE p.symbol = f.symbol AND p.close = f.peak) END AS peak_date,
       CASE WHEN f.fall > 0 THEN f.trade_date END AS trough_date
FROM falls f JOIN (
  SELECT symbol, count(*) AS n_bars, CASE WHEN count(step) >= 2 THEN stddev_samp(step) * sqrt(252) END AS volatility
  FROM steps GROUP BY symbol) s ON s.symbol = f.symbol AND f.place = 1"""

LONGEST_TRENDS = f"""WITH {_CURRENT_DAYS},
steps AS (
  SELECT *, coalesce(close > lag(close) OVER w, false) AS rises FROM priced WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
numbered AS (SELECT *, sum(CASE WHEN rises THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY trade_date) AS run FROM steps),
runs AS (
  SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_bars,
         arg_max(close, trade_date) / arg_min(close, trade_date) AS growth
  FROM numbered GROUP BY symbol, run HAVING count(*) > 1
)
SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY n_bars DESC, first_date) = 1"""

OVERLAPPING_FILE_RANGES = f"""WITH {_LOADED},
closes AS (SELECT symbol, file_id, trade_date, arg_max(close, line_id) AS close FROM loaded GROUP BY ALL),
ranges AS (SELECT symbol, file_id, min(trade_date) AS first, max(trade_date) AS last FROM closes GROUP BY ALL),
common AS (
  SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) AS n_common,
         count(*) FILTER (NOT (a.close = b.close OR abs(a.close - b.close) <= 0.006)) AS n_conflicts
  FROM closes a JOIN closes b ON a.symbol = b.symbol AND a.trade_date = b.trade_date AND a.file_id < b.file_id GROUP BY ALL
)
SELECT a.symbol, a.file_id AS file_a, b.file_id AS file_b, greatest(a.first, b.first) AS overlap_from, least(a.last, b.last) AS overlap_to,
       coalesce(c.n_common, 0) AS n_common, coalesce(c.n_conflicts, 0) AS n_conflicts
FROM ranges a JOIN ranges b ON a.symbol = b.symbol AND a.file_id < b.file_id AND a.first <= b.last AND b.first <= a.last
LEFT JOIN common c ON c.file_a = a.file_id AND c.file_b = b.file_id"""

DETECT_PRICE_SPIKES = f"""WITH {_CURRENT_DAYS},
usable AS (
  SELECT symbol, trade_date, line_id, (high - low) / close AS day_range, {_number("replace(volume, ',', '')")} AS v
  FROM priced WHERE isfinite(high) AND isfinite(low) AND low > 0 AND high >= low
),
clean AS (SELECT *, CASE WHEN isfinite(v) THEN v END AS volume FROM usable),
compared AS (
  SELECT *, count(*) OVER w AS n, avg(day_range) OVER w AS base_range, avg(volume) OVER w AS base_volume
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, trade_date, line_id, day_range, base_range, CASE WHEN base_volume <> 0 THEN volume / base_volume END AS volume_ratio
FROM compared WHERE n = 20 AND day_range > 0 AND day_range >= 3 * base_range"""

SECTOR_INDEX_JOB = f"""WITH {_CURRENT_DAYS}, {_MERGED_PROFILES},
spans AS (
  SELECT p.symbol, min(trade_date) AS first, max(trade_date) AS last,
         coalesce(nullif(trim(any_value(m.attrs['sector'])), ''), 'unknown') AS sector
  FROM priced p LEFT JOIN merged m USING (symbol) GROUP BY p.symbol
),
dates AS (
  SELECT s.sector, p.trade_date, count(*) AS present FROM priced p JOIN spans s USING (symbol) GROUP BY ALL
),
counted AS (
  SELECT d.sector, d.trade_date FROM dates d JOIN spans s ON s.sector = d.sector AND d.trade_date BETWEEN s.first AND s.last
  GROUP BY d.sector, d.trade_date, d.present HAVING 2 * d.present >= count(*)
),
returns AS (
  SELECT sector, trade_date, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS change
  FROM priced JOIN spans USING (symbol) JOIN counted USING (sector, trade_date)
),
means AS (
  SELECT sector, trade_date, count(*) AS n_symbols, avg(change) AS mean_return
  FROM returns WHERE change IS NOT NULL GROUP BY sector, trade_date
)
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level FROM means"""

RECONCILE_QUOTES_WITH_FILES = f"""WITH latest AS (
  WITH {_QUOTES}
  SELECT symbol, trade_date, high, low, close,
         row_number() OVER (PARTITION BY symbol, trade_date ORDER BY arrived_at DESC, topic_part DESC, msg_offset DESC) AS place,
         count(*) OVER (PARTITION BY symbol, trade_date) AS n_messages
  FROM accepted WHERE symbol IS NOT NULL
),
filed AS (WITH {_CURRENT_DAYS} SELECT * FROM current_days)
SELECT coalesce(f.symbol, q.symbol) AS symbol, coalesce(f.trade_date, q.trade_date) AS trade_date,
       f.close AS file_close, q.close AS quote_close, coalesce(q.n_messages, 0) AS n_messages,
       CASE WHEN q.symbol IS NULL THEN 'file_only' WHEN f.symbol IS NULL THEN 'quote_only'
            WHEN (f.high = q.high OR abs(f.high - q.high) <= 0.006) AND (f.low = q.low OR abs(f.low - q.low) <= 0.006)
             AND (f.close = q.close OR abs(f.close - q.close) <= 0.006) THEN 'agree' ELSE 'differ' END AS status
FROM filed f FULL JOIN (SELECT * FROM latest WHERE place = 1) q ON f.symbol = q.symbol AND f.trade_date = q.trade_date"""

MERGE_QUOTES_INTO_BARS = f"""WITH messages AS (
  WITH {_QUOTES}
  SELECT symbol, trade_date, high, low, close, volume, arrived_at AS received_at, 'quote' AS source,
         0 AS of_file, topic_part AS major, msg_offset AS minor
  FROM accepted WHERE symbol IS NOT NULL
),
filed AS (
  WITH {_LOADED}
  SELECT symbol, trade_date, high, low, close, volume, landed_at AS received_at, 'file' AS source,
         1 AS of_file, line_id AS major, 0 AS minor
  FROM loaded
),
ranked AS (
  SELECT *, count(*) FILTER (of_file = 1) OVER (PARTITION BY symbol, trade_date) AS n_file,
         count(*) FILTER (of_file = 0) OVER (PARTITION BY symbol, trade_date) AS n_quote,
         row_number() OVER (PARTITION BY symbol, trade_date
             ORDER BY received_at DESC, of_file DESC, major DESC, minor DESC) AS place
  FROM (SELECT * FROM messages UNION ALL SELECT * FROM filed)
)
SELECT symbol, trade_date, high, low, close, volume, received_at, source, n_file, n_quote FROM ranked WHERE place = 1"""

QUOTE_SESSIONS = f"""WITH {_QUOTES},
timed AS (
  SELECT a.symbol, coalesce(m.event_ts, m.arrived_at) AS moment
  FROM accepted a JOIN quote_messages m ON m.topic_part = a.topic_part AND m.msg_offset = a.msg_offset WHERE a.symbol IS NOT NULL
),
starts AS (SELECT *, coalesce(moment - lag(moment) OVER w > INTERVAL 30 MINUTES, true) AS starts FROM timed WINDOW w AS (PARTITION BY symbol ORDER BY moment)),
numbered AS (SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY moment ROWS UNBOUNDED PRECEDING) AS burst FROM starts),
bursts AS (SELECT symbol, min(moment) AS start_ts, max(moment) AS end_ts, count(*) AS n_messages FROM numbered GROUP BY symbol, burst)
SELECT *, (epoch_us(start_ts) - epoch_us(lag(end_ts) OVER (PARTITION BY symbol ORDER BY start_ts))) / 1e6 AS gap_seconds FROM bursts"""

FREQUENT_REJECT_TEXTS = f"""WITH {_CHECKED},
rejects AS (SELECT f.feed, j.line_text FROM judged j JOIN price_files f USING (file_id) WHERE j.reason IS NOT NULL AND j.line_no > 0)
SELECT feed, line_text, (SELECT count(*) FROM rejects r WHERE r.feed = rejects.feed) AS n_rejected, count(*) AS n_low, count(*) AS n_high
FROM rejects GROUP BY feed, line_text HAVING 100 * count(*) >= n_rejected"""

MATCH_QUOTES_TO_FILES_STREAM = f"""WITH quotes AS (WITH {_QUOTES} SELECT * FROM accepted WHERE symbol IS NOT NULL),
filed AS (WITH {_LOADED} SELECT * FROM loaded),
confirmed AS (
  SELECT q.topic_part, q.msg_offset, f.line_id, f.landed_at,
         row_number() OVER (PARTITION BY q.topic_part, q.msg_offset ORDER BY f.landed_at, f.line_id) AS place
  FROM quotes q JOIN filed f ON f.symbol = q.symbol AND f.trade_date = q.trade_date
  WHERE (f.close = q.close OR abs(f.close - q.close) <= 0.006)
    AND f.landed_at BETWEEN q.arrived_at - INTERVAL 30 DAYS AND q.arrived_at + INTERVAL 30 DAYS
)
SELECT q.topic_part, q.msg_offset, q.symbol, q.trade_date, q.close, q.arrived_at, c.line_id, c.landed_at
FROM quotes q LEFT JOIN confirmed c ON c.topic_part = q.topic_part AND c.msg_offset = q.msg_offset AND c.place = 1"""

BY_QUERY: dict[str, str] = {
    "incremental_yearly_stats": INCREMENTAL_YEARLY_STATS,
    "split_csv_lines": SPLIT_CSV_LINES,
    "scan_csv_with_header": SCAN_CSV_WITH_HEADER,
    "drop_unparseable_lines": DROP_UNPARSEABLE_LINES,
    "drop_header_rows": DROP_HEADER_ROWS,
    "drop_wrong_arity": DROP_WRONG_ARITY,
    "parse_date_lenient": PARSE_DATE_LENIENT,
    "drop_bad_dates": DROP_BAD_DATES,
    "filter_bad_records": FILTER_BAD_RECORDS,
    "rejected_records": REJECTED_RECORDS,
    "calendar_year": CALENDAR_YEAR,
    "year_prefix": YEAR_PREFIX,
    "to_double": TO_DOUBLE,
    "parse_keyed_by_year_prefix": PARSE_KEYED_BY_YEAR_PREFIX,
    "daily_swing": DAILY_SWING,
    "price_midpoint": PRICE_MIDPOINT,
    "yearly_avg_close": YEARLY_AVG_CLOSE,
    "yearly_endpoint_close": YEARLY_ENDPOINT_CLOSE,
    "yearly_endpoint_close_by_prefix": YEARLY_ENDPOINT_CLOSE_BY_PREFIX,
    "max_swing_per_date": MAX_SWING_PER_DATE,
    "max_swing_per_year": MAX_SWING_PER_YEAR,
    "max_swing_overall": MAX_SWING_OVERALL,
    "record_counts": RECORD_COUNTS,
    "swing_at_least": SWING_AT_LEAST,
    "swing_spike_days": SWING_SPIKE_DAYS,
    "revised_bars": REVISED_BARS,
    "rolled_over_dates": ROLLED_OVER_DATES,
    "sort_by_date": SORT_BY_DATE,
    "sort_by_year": SORT_BY_YEAR,
    "join_inner": JOIN_INNER,
    "join_left_outer": JOIN_LEFT_OUTER,
    "concat_labels": CONCAT_LABELS,
    "map_get_put": MAP_GET_PUT,
    "record_to_map": RECORD_TO_MAP,
    "parse_close_records": PARSE_CLOSE_RECORDS,
    "key_by_year": KEY_BY_YEAR,
    "key_by_year_nested": KEY_BY_YEAR_NESTED,
    "parse_keyed_by_date": PARSE_KEYED_BY_DATE,
    "drop_null_or_empty": DROP_NULL_OR_EMPTY,
    "project_values": PROJECT_VALUES,
    "yearly_endpoint_close_nested": YEARLY_ENDPOINT_CLOSE_NESTED,
    "join_left_merge": JOIN_LEFT_MERGE,
    "merge_maps": MERGE_MAPS,
    "fold_joined_by_key": FOLD_JOINED_BY_KEY,
    "fold_joined_overall": FOLD_JOINED_OVERALL,
    "merge_profile_updates": MERGE_PROFILE_UPDATES,
    "enrich_bars_with_profiles": ENRICH_BARS_WITH_PROFILES,
    "join_merge_job": JOIN_MERGE_JOB,
    "yearly_averages_job": YEARLY_AVERAGES_JOB,
    "swing_report_job": SWING_REPORT_JOB,
    "ingest_price_files": INGEST_PRICE_FILES,
    "upsert_daily_bars": UPSERT_DAILY_BARS,
    "scan_text_lines": SCAN_TEXT_LINES,
    "stream_landed_files": STREAM_LANDED_FILES,
    "write_records_text": WRITE_RECORDS_TEXT,
    "write_pairs_text": WRITE_PAIRS_TEXT,
}
