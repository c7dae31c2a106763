"""DuckDB reference queries that define the expected output of the price and mention jobs."""

_BARS = """
bars AS (
    SELECT symbol, bar_ts, bar_id,
        CASE WHEN NOT isnan(close_price) THEN close_price END AS close_price,
        CASE WHEN NOT isnan(volume) THEN volume END AS volume,
        epoch_us(bar_ts) AS us,
        timezone('America/Los_Angeles', bar_ts) AS local_time,
        CAST(timezone('America/Los_Angeles', bar_ts) AS DATE) AS trade_day
    FROM price_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY bar_id DESC) = 1
)"""

_LABELS = """
labels AS (
    SELECT *, (day_close - close_price) / nullif(close_price, 0) AS pct_change_eod,
        coalesce(pct_change_eod > 0, false) AS price_rose,
        CAST(isodow(local_time) - 1 AS INTEGER) AS day_of_week, hour(local_time) < 12 AS morning
    FROM (
        SELECT *, first_value(close_price) OVER (PARTITION BY symbol, trade_day ORDER BY us DESC) AS day_close
        FROM bars
    )
)"""

_LAGS = """
lags AS (
    SELECT b.symbol, b.bar_ts, near.close_price AS lag_30_min, far.close_price AS lag_7_day
    FROM bars b
    LEFT JOIN bars near ON near.symbol = b.symbol AND near.us = b.us - 1800000000
    LEFT JOIN bars far ON far.symbol = b.symbol AND far.us = b.us - 604800000000
)"""

_ROLLING = """
rolling AS (
    SELECT symbol, bar_ts, count(*) OVER w AS n_bars,
        avg(close_price) OVER w AS close_mean, stddev_samp(close_price) OVER w AS close_std,
        avg(volume) OVER w AS volume_mean, stddev_samp(volume) OVER w AS volume_std
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY us RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
)"""

_EXPANDING = """
expanding AS (
    SELECT symbol, bar_ts,
        CASE WHEN count(close_price) OVER w >= 200 THEN avg(close_price) OVER w END AS close_mean,
        CASE WHEN count(volume) OVER w >= 200 THEN avg(volume) OVER w END AS volume_mean
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY us ROWS UNBOUNDED PRECEDING)
)"""

_MOMENTUM = """
levels AS (
    SELECT symbol, trade_day,
        list_avg(list(close_price ORDER BY bar_ts)[:5]) AS opening,
        list_avg(list(close_price ORDER BY bar_ts DESC)[:5]) AS closing,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_day) AS day_no
    FROM {source} WHERE close_price IS NOT NULL GROUP BY symbol, trade_day
),
smoothed AS (
    SELECT symbol, day_no, opening AS fast, opening AS slow, CAST(0 AS DOUBLE) AS signal
    FROM levels WHERE day_no = 1
    UNION ALL
    SELECT l.symbol, l.day_no, (11 * s.fast + 2 * l.opening) / 13, (25 * s.slow + 2 * l.opening) / 27,
        (4 * s.signal + (11 * s.fast + 2 * l.opening) / 13 - (25 * s.slow + 2 * l.opening) / 27) / 5
    FROM smoothed s JOIN levels l ON l.symbol = s.symbol AND l.day_no = s.day_no + 1
),
momentum AS (
    SELECT symbol, trade_day, opening, closing,
        (opening - lag(closing) OVER w) / nullif(lag(closing) OVER w, 0) AS overnight_change,
        fast - slow AS macd_line, signal AS macd_signal
    FROM levels JOIN smoothed USING (symbol, day_no)
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_day)
)"""

_TIMED = r"""
timed AS (
    SELECT *, us // 60000000 AS minute_no
    FROM (
        SELECT *, CASE
            WHEN regexp_full_match(date_tweeted, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN epoch_us(try_strptime(date_tweeted, '%Y-%m-%d %H:%M:%S'))
            WHEN regexp_full_match(date_tweeted, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d')
                THEN epoch_us(try_strptime(date_tweeted, '%Y-%m-%d %H:%M:%S%z'))
            WHEN regexp_full_match(date_tweeted, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
                THEN epoch_us(try_strptime(date_tweeted, '%Y-%m-%dT%H:%M:%S.%gZ'))
            WHEN regexp_full_match(date_tweeted, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN epoch_us(try_strptime(date_tweeted, '%m/%d/%Y %H:%M'))
            WHEN regexp_full_match(date_tweeted, '([A-Z][a-z]{2} ){2}\d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}')
                THEN epoch_us(try_strptime(date_tweeted, '%a %b %d %H:%M:%S %z %Y'))
            END AS us
        FROM stock_mentions
    )
    WHERE us IS NOT NULL
),
minutes AS (
    SELECT symbol, minute_no, count(tweet_unique_id) AS n_mentions,
        count(*) FILTER (author_verified) AS n_verified
    FROM timed GROUP BY symbol, minute_no
)"""

_SOCIAL = """
social AS (
    SELECT b.symbol, b.bar_ts, b.close_price,
        CAST(coalesce(sum(m.n_mentions), 0) AS BIGINT) AS mentions_7_day,
        CAST(coalesce(sum(m.n_verified) FILTER (m.minute_no > b.us // 60000000 - 1440), 0) AS BIGINT) AS verified_1_day
    FROM bars b
    JOIN (SELECT symbol, min(minute_no) AS first_no, max(minute_no) AS last_no FROM minutes GROUP BY symbol) e
        ON e.symbol = b.symbol
    LEFT JOIN minutes m ON m.symbol = b.symbol AND m.minute_no BETWEEN b.us // 60000000 - 10079 AND b.us // 60000000
    WHERE b.us % 60000000 = 0 AND b.us // 60000000 BETWEEN e.first_no AND e.last_no
    GROUP BY b.symbol, b.bar_ts, b.close_price
)"""

_BASE = f"""{_BARS}, {_LABELS}, {_LAGS}, {_ROLLING}, {_EXPANDING},
base AS (
    SELECT * FROM (
        SELECT symbol, bar_ts, trade_day, close_price, volume, pct_change_eod, price_rose,
            day_of_week AS feature_dayofweek, morning AS feature_morning,
            lag_30_min AS feature_lag_30_min, lag_7_day AS feature_lag_7_day,
            r.close_mean AS feature_rolling_close_mean, r.close_std AS feature_rolling_close_std,
            r.volume_mean AS feature_rolling_volume_mean, r.volume_std AS feature_rolling_volume_std,
            e.close_mean AS feature_expanding_close_mean, e.volume_mean AS feature_expanding_volume_mean
        FROM labels
        JOIN lags USING (symbol, bar_ts)
        JOIN rolling r USING (symbol, bar_ts)
        JOIN expanding e USING (symbol, bar_ts)
    )
    WHERE COLUMNS(*) IS NOT NULL
)"""

_FULL = f"""{_BASE}, {_MOMENTUM.format(source="base")}, {_TIMED}, {_SOCIAL},
complete AS (
    SELECT base.*, overnight_change AS feature_overnight_change, macd_signal AS feature_macd,
        mentions_7_day AS feature_mentions_7_day, verified_1_day AS feature_verified_1_day
    FROM base JOIN momentum USING (symbol, trade_day) JOIN social USING (symbol, bar_ts)
    WHERE overnight_change IS NOT NULL
)"""

LATEST_BARS = f"WITH {_BARS} SELECT symbol, bar_ts, trade_day, bar_id, close_price, volume FROM bars"

HOURLY_SPLIT = f"""
WITH {_BARS}
SELECT symbol, bar_ts, local_time, CASE WHEN trade_day <= DATE '2021-05-31' THEN 'train' ELSE 'test' END AS side,
    close_price, volume
FROM bars WHERE minute(local_time) = 0"""

FORWARD_FOLDS = """
WITH instants AS (
    SELECT bar_ts, row_number() OVER (ORDER BY bar_ts) - 1 AS place, count(*) OVER () AS n, unnest([0, 1]) AS fold
    FROM (SELECT DISTINCT bar_ts FROM price_bars)
)
SELECT fold, symbol, bar_ts, CASE WHEN place < n - (2 - fold) * (n // 3) THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT symbol, bar_ts FROM price_bars) JOIN instants USING (bar_ts)
WHERE n >= 3 AND place < n - (1 - fold) * (n // 3)"""

FIRST_BARS = f"""
WITH {_BARS}
SELECT CAST(row_number() OVER (ORDER BY bar_ts, symbol) AS INTEGER) AS row_no, symbol, bar_ts, close_price, volume
FROM bars QUALIFY row_no <= 5"""

DAY_END_LABELS = f"""
WITH {_BARS}, {_LABELS}
SELECT symbol, bar_ts, trade_day, day_of_week, morning, day_close, pct_change_eod, price_rose FROM labels"""

TIME_LAGS = f"WITH {_BARS}, {_LAGS} SELECT * FROM lags"

ROLLING_STATS = f"WITH {_BARS}, {_ROLLING} SELECT * FROM rolling"

EXPANDING_MEANS = f"WITH {_BARS}, {_EXPANDING} SELECT * FROM expanding"

EXPONENTIAL_MEANS = f"""
WITH RECURSIVE {_BARS},
priced AS MATERIALIZED (
    SELECT symbol, bar_ts, close_price, row_number() OVER (PARTITION BY symbol ORDER BY us) AS step
    FROM bars WHERE close_price IS NOT NULL
),
smoothed AS (
    SELECT symbol, bar_ts, step, close_price AS ewma_12, close_price AS ewma_26 FROM priced WHERE step = 1
    UNION ALL
    SELECT p.symbol, p.bar_ts, p.step,
        (11 * s.ewma_12 + 2 * p.close_price) / 13, (25 * s.ewma_26 + 2 * p.close_price) / 27
    FROM smoothed s JOIN priced p ON p.symbol = s.symbol AND p.step = s.step + 1
)
SELECT symbol, bar_ts, ewma_12, ewma_26 FROM smoothed"""

DAILY_FEATURES = f"""WITH RECURSIVE {_BARS}, {_MOMENTUM.format(source="bars")} SELECT * FROM momentum"""

MINUTE_LEVELS = f"""
WITH {_BARS}
SELECT symbol, trade_day, list_avg(list(close_price ORDER BY us)[:5]) AS opening,
    list_avg(list(close_price ORDER BY us DESC)[:5]) AS closing
FROM (
    SELECT * FROM bars WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, us // 60000000 ORDER BY us DESC) = 1
)
GROUP BY symbol, trade_day"""

FORECAST_RMSE = f"""
WITH {_BARS}, {_LABELS},
targets AS (SELECT symbol, trade_day, pct_change_eod FROM labels WHERE pct_change_eod IS NOT NULL),
forecasts AS (
    SELECT symbol, avg(pct_change_eod) AS forecast FROM targets WHERE trade_day <= DATE '2021-05-31' GROUP BY symbol
)
SELECT symbol, forecast, count(*) AS n_test, sqrt(avg(pow(pct_change_eod - forecast, 2))) AS rmse
FROM targets JOIN forecasts USING (symbol) WHERE trade_day > DATE '2021-05-31' GROUP BY symbol, forecast"""

READABLE_MENTIONS = rf"""
WITH {_TIMED}
SELECT tweet_unique_id,
    CASE WHEN symbol NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN symbol END AS symbol,
    timezone('UTC', make_timestamp(us)) AS tweeted_at,
    timezone('America/Los_Angeles', timezone('UTC', make_timestamp(us))) AS local_time, author_verified,
    CASE WHEN body NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN body END AS body
FROM timed"""

SYMBOL_MINUTE_COUNTS = f"""
WITH {_TIMED}
SELECT symbol, to_timestamp(minute_no * 60) AS minute_ts, n_mentions, n_verified
FROM minutes WHERE symbol IS NOT NULL"""

MINUTE_SERIES = f"""
WITH {_TIMED},
series AS (
    SELECT minute_no, CAST(coalesce(sum(n_mentions), 0) AS BIGINT) AS n_mentions,
        CAST(coalesce(sum(n_verified), 0) AS BIGINT) AS n_verified
    FROM (SELECT unnest(generate_series(min(minute_no), max(minute_no))) AS minute_no FROM minutes)
    LEFT JOIN minutes USING (minute_no) GROUP BY minute_no
)
SELECT to_timestamp(minute_no * 60) AS minute_ts, n_mentions, n_verified,
    CAST(sum(n_mentions) OVER (ORDER BY minute_no ROWS 10079 PRECEDING) AS BIGINT) AS mentions_7_day,
    CAST(sum(n_verified) OVER (ORDER BY minute_no ROWS 1439 PRECEDING) AS BIGINT) AS verified_1_day
FROM series"""

HOURLY_SERIES = f"""
WITH {_TIMED},
hours AS (
    SELECT symbol, unnest(generate_series(min(minute_no) // 60, max(minute_no) // 60)) AS hour_no
    FROM minutes WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT h.symbol, to_timestamp(hour_no * 3600) AS hour_ts, CAST(coalesce(sum(n_mentions), 0) AS BIGINT) AS n_mentions,
    CAST(coalesce(sum(n_verified), 0) AS BIGINT) AS n_verified
FROM hours h LEFT JOIN minutes m ON m.symbol = h.symbol AND m.minute_no // 60 = h.hour_no
GROUP BY h.symbol, hour_no"""

MENTION_COUNTS = f"WITH {_BARS}, {_TIMED}, {_SOCIAL} SELECT * FROM social"

BASE_FEATURES = f"WITH {_BASE} SELECT * FROM base"

FULL_FEATURES = f"WITH RECURSIVE {_FULL} SELECT * FROM complete"

POLYNOMIAL_FEATURES = f"""
WITH RECURSIVE {_FULL}
SELECT symbol, bar_ts, x || flatten([[x[i] * x[j] FOR j IN range(i, 15)] FOR i IN range(1, 15)]) AS terms
FROM (
    SELECT symbol, bar_ts, CAST([
        feature_dayofweek, CAST(feature_morning AS INTEGER), feature_lag_30_min, feature_lag_7_day,
        feature_rolling_close_mean, feature_rolling_close_std, feature_rolling_volume_mean,
        feature_rolling_volume_std, feature_expanding_close_mean, feature_expanding_volume_mean,
        feature_overnight_change, feature_macd, feature_mentions_7_day, feature_verified_1_day
    ] AS DOUBLE[]) AS x
    FROM complete WHERE minute(timezone('America/Los_Angeles', bar_ts)) = 0
)"""
