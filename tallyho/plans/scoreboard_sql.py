"""Reference SQL (DuckDB dialect) for the scoreboard jobs.

Each constant states, over a view ``score_messages``, what one job in
:mod:`tallyho.plans.scoreboard` returns. The replay rules are written
directly: a batch per minute of publish time, a watermark per batch from
earlier batches, and per-window drop and on-time conditions as correlated
subqueries. Jobs whose output carries the emission clock, or is approximate,
have no constant.
"""

from __future__ import annotations

from tallyho.functions.numbers import unicode_digits

_FROM, _TO = unicode_digits()


def _strict(expr: str, sql_type: str) -> str:
    return (f"CASE WHEN regexp_full_match(translate({expr}, '{_FROM}', '{_TO}'), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(translate({expr}, '{_FROM}', '{_TO}') AS {sql_type}) END")


_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

# parsed: every message row with its fields and reason; events: valid, once per message_id.
PARSED = f"""
raw AS (
  SELECT message_id, publish_time AT TIME ZONE 'UTC' AS publish_time, timestamp_ms, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS pieces
  FROM score_messages
), parsed AS (
  SELECT message_id, publish_time, timestamp_ms, value,
         {_TRIM.format(x='pieces[1]')} AS "user",
         {_TRIM.format(x='pieces[2]')} AS team,
         {_strict('pieces[3]', 'INTEGER')} AS score,
         {_strict('pieces[4]', 'BIGINT')} AS payload_ts,
         epoch_ms(timestamp_ms) AS event_time,
         len(pieces) AS n_pieces
  FROM raw
), checked AS (
  SELECT *, CASE WHEN timestamp_ms IS NULL THEN 'no_event_time'
                 WHEN n_pieces < 4 THEN 'too_few_fields'
                 WHEN score IS NULL THEN 'bad_score'
                 WHEN payload_ts IS NULL THEN 'bad_timestamp' END AS reason
  FROM parsed
), events AS (
  SELECT * FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY message_id) = 1
)"""


def _replay(window_minutes: int, lateness_minutes: int) -> str:
    """CTEs ``batches`` (batch_minute, wm) and ``replayed`` (events with window and dropped)."""
    w_us = window_minutes * 60_000_000
    return f"""{PARSED},
tagged AS (
  SELECT *, make_timestamp((epoch_us(publish_time) // 60000000) * 60000000) AS batch_minute,
         make_timestamp((epoch_us(event_time) // {w_us}) * {w_us}) AS window_start,
         make_timestamp((epoch_us(event_time) // {w_us}) * {w_us} + {w_us}) AS window_end
  FROM events
), batches AS (
  SELECT batch_minute,
         max(batch_max) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM (SELECT batch_minute, max(event_time) AS batch_max FROM tagged GROUP BY batch_minute)
), replayed AS (
  SELECT t.*, b.wm,
         coalesce(b.wm >= t.window_end + INTERVAL {lateness_minutes} MINUTE, false) AS dropped
  FROM tagged t JOIN batches b USING (batch_minute)
)"""


def _totals(window_minutes: int, lateness_minutes: int) -> str:
    return f"""WITH {_replay(window_minutes, lateness_minutes)}
SELECT team, window_start, CAST(sum(score) AS BIGINT) AS total_score, count(*) AS messages
FROM replayed WHERE NOT dropped GROUP BY team, window_start"""


PARSE_SCORE_MESSAGES_SQL = f"""WITH {PARSED}
SELECT message_id, "user", team, score, payload_ts, event_time FROM events"""

SCORE_MESSAGE_REJECTS_SQL = f"""WITH {PARSED}
SELECT message_id, publish_time, timestamp_ms, value, reason FROM checked WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id) = 1"""

DEDUP_SCORE_MESSAGES_SQL = """
SELECT message_id, publish_time AT TIME ZONE 'UTC' AS publish_time, timestamp_ms, value
FROM score_messages QUALIFY row_number() OVER (PARTITION BY message_id) = 1"""

REDELIVERED_MESSAGES_SQL = """
SELECT message_id, min(publish_time AT TIME ZONE 'UTC') AS publish_time, count(*) AS copies
FROM score_messages GROUP BY message_id HAVING count(*) > 1"""

EVENT_TIME_MISMATCH_SQL = f"""WITH {PARSED}
SELECT message_id, "user", team, timestamp_ms, payload_ts FROM events WHERE payload_ts <> timestamp_ms"""

EVENT_DELAY_PROFILE_SQL = f"""WITH {PARSED},
d AS (SELECT team, epoch_us(publish_time) - epoch_us(event_time) AS delay FROM events)
SELECT team,
       CASE WHEN delay < 0 THEN 'ahead' WHEN delay < 60000000 THEN 'under_1m'
            WHEN delay < 600000000 THEN '1m_10m' WHEN delay < 3600000000 THEN '10m_60m'
            WHEN delay < 10800000000 THEN '1h_3h' ELSE '3h_plus' END AS bucket,
       count(*) AS messages, CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1, 2"""

TEAM_WINDOW_TOTALS_SQL = _totals(60, 120)
TEAM_WINDOW_TOTALS_FINAL_ONLY_SQL = _totals(2, 0)
TEAM_WINDOW_TOTALS_SHORT_SQL = _totals(2, 600)

LATE_SCORE_DROPS_SQL = f"""WITH {_replay(60, 120)}
SELECT message_id, "user", team, score, event_time, window_start, wm AS watermark,
       CAST(floor((epoch_us(wm) - epoch_us(window_end)) / 60000000.0) AS BIGINT) AS minutes_past
FROM replayed WHERE dropped"""

TEAM_WINDOW_RECONCILIATION_SQL = f"""WITH {_replay(60, 120)}
SELECT team, window_start, CAST(sum(score) AS BIGINT) AS all_total,
       CAST(coalesce(sum(score) FILTER (WHERE NOT dropped), 0) AS BIGINT) AS counted_total,
       count(*) FILTER (WHERE dropped) AS dropped_messages
FROM replayed GROUP BY team, window_start"""

FAIR_TEAM_TOTALS_SQL = f"""WITH {PARSED},
placed AS (
  SELECT "user", team, score, make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start FROM events
), players AS (
  SELECT window_start, "user", sum(score) AS score FROM placed GROUP BY window_start, "user"
), hours AS (
  SELECT window_start, sum(score) AS total, count(*) AS users FROM players GROUP BY window_start
), suspects AS (
  SELECT p.window_start, p."user" FROM players p JOIN hours h ON h.window_start = p.window_start
  WHERE h.total > 0 AND 2 * p.score * h.users > 5 * h.total
)
SELECT e.team, e.window_start,
       CAST(coalesce(sum(e.score) FILTER (WHERE s."user" IS NULL), 0) AS BIGINT) AS total_score,
       CAST(coalesce(sum(e.score) FILTER (WHERE s."user" IS NOT NULL), 0) AS BIGINT) AS suspect_score,
       count(DISTINCT s."user") AS suspects
FROM placed e LEFT JOIN suspects s ON s.window_start = e.window_start AND s."user" = e."user"
GROUP BY e.team, e.window_start"""

TEAM_SCORE_PANES_BACKFILL_SQL = f"""WITH {_replay(60, 120)},
updates AS (
  SELECT team, window_start, window_end, batch_minute, CAST(sum(score) AS BIGINT) AS delta,
         CASE WHEN any_value(wm) IS NULL OR any_value(wm) < window_end THEN 'EARLY' ELSE 'LATE' END AS timing
  FROM replayed WHERE NOT dropped GROUP BY team, window_start, window_end, batch_minute
), windows AS (
  SELECT team, window_start, window_end, min(batch_minute) AS first_batch,
         (SELECT min(b.batch_minute) FROM batches b WHERE b.wm >= u.window_end) AS on_time_batch
  FROM updates u GROUP BY team, window_start, window_end
), rows AS (
  SELECT team, window_start, batch_minute, delta, timing, 1 AS kind FROM updates
  UNION ALL
  SELECT team, window_start, on_time_batch, 0, 'ON_TIME', 0 FROM windows
  WHERE on_time_batch IS NOT NULL AND first_batch < on_time_batch
)
SELECT team, window_start,
       CAST(row_number() OVER w - 1 AS INTEGER) AS pane_index, timing,
       CAST(sum(delta) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_score,
       batch_minute
FROM rows WINDOW w AS (PARTITION BY team, window_start ORDER BY batch_minute, kind)"""

TOP_TEAM_WINDOWS_SQL = f"""WITH t AS ({_totals(60, 120)})
SELECT window_start, CAST(rank() OVER (PARTITION BY window_start ORDER BY total_score DESC) AS INTEGER) AS rank,
       team, total_score
FROM t QUALIFY rank <= 3"""

TEAM_DAILY_TOTALS_JST_SQL = f"""WITH {PARSED}
SELECT team, CAST(event_time + INTERVAL 9 HOUR AS DATE) AS day, CAST(sum(score) AS BIGINT) AS total_score,
       count(*) AS messages, count(DISTINCT "user") AS distinct_users
FROM events GROUP BY 1, 2"""

TEAM_WINDOW_ACTIVE_USERS_SQL = f"""WITH {PARSED}
SELECT team, make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start,
       count(DISTINCT "user") AS active_users, count(*) AS messages
FROM events GROUP BY 1, 2"""

USER_LEADERBOARD_SQL = f"""WITH {PARSED},
t AS (SELECT "user", CAST(sum(score) AS BIGINT) AS total_score, count(*) AS messages FROM events GROUP BY "user")
SELECT CAST(rank() OVER (ORDER BY total_score DESC) AS INTEGER) AS rank, "user", total_score, messages
FROM t QUALIFY rank <= 100"""

USER_TEAM_SWITCHES_SQL = f"""WITH {PARSED}
SELECT "user", count(DISTINCT team) AS teams, count(*) AS messages,
       arg_min(team, (event_time, message_id)) AS first_team
FROM events GROUP BY "user" HAVING count(DISTINCT team) >= 2"""

SCORE_REJECT_SUMMARY_SQL = f"""WITH {PARSED},
rejects AS (SELECT * FROM checked WHERE reason IS NOT NULL QUALIFY row_number() OVER (PARTITION BY message_id) = 1)
SELECT CAST(publish_time AS DATE) AS day, reason, count(*) AS messages FROM rejects GROUP BY 1, 2"""

USER_PLAY_SESSIONS_SQL = f"""WITH {PARSED},
gaps AS (
  SELECT "user", score, event_time,
         coalesce(event_time - lag(event_time) OVER o >= INTERVAL 30 MINUTE, true) AS begins
  FROM events WINDOW o AS (PARTITION BY "user" ORDER BY event_time)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY "user" ORDER BY event_time) AS session FROM gaps
)
SELECT "user", min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS messages,
       CAST(sum(score) AS BIGINT) AS total_score
FROM numbered GROUP BY "user", session"""

_TIME_HEADER = "decode(list_filter(headers, lambda h: h.key = 'timestamp_ms')[-1].value)"

# The topic's records take the place of the stored messages.
INGEST_SCORE_TOPIC_SQL = f"""WITH score_messages AS (
  SELECT "partition" || '-' || "offset" AS message_id, "timestamp" AS publish_time, decode(value) AS value,
         {_strict(_TIME_HEADER, 'BIGINT')} AS timestamp_ms
  FROM topic_records
), {PARSED}
SELECT CAST(split_part(message_id, '-', 1) AS INTEGER) AS "partition", CAST(split_part(message_id, '-', 2) AS BIGINT) AS "offset",
       "user", team, score, payload_ts, event_time
FROM events"""

PLAYER_RETENTION_SQL = f"""WITH {PARSED},
days AS (SELECT DISTINCT "user", CAST(event_time + INTERVAL 9 HOUR AS DATE) AS day FROM events),
firsts AS (SELECT "user", min(day) AS first_day FROM days GROUP BY "user"),
sizes AS (SELECT first_day, count(*) AS cohort_size FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS players, cohort_size, count(*) / cohort_size AS retention
FROM days JOIN firsts USING ("user") JOIN sizes USING (first_day) GROUP BY first_day, days_after, cohort_size"""
