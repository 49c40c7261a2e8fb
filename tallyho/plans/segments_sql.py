"""Reference SQL (DuckDB dialect) for the segmentation jobs.

Each constant states, over views named after the raw tables, what one job in
:mod:`tallyho.plans.segments` returns; the test suite runs both and compares
them. They are written row-at-a-time and relationally, independent of the
Spark plans. Jobs that fail on undecodable histories have no constant: SQL
cannot state a failure.
"""

from __future__ import annotations

from tallyho.functions.numbers import unicode_digits

_FROM, _TO = unicode_digits()

# Decoded history rows: rid (row identity), user_id, action_history, actions, reason.
DECODED_HISTORIES = f"""
h AS (
  SELECT row_number() OVER () AS rid, user_id, action_history,
         translate(action_history, '{_FROM}', '{_TO}') AS t
  FROM user_histories
), p AS (
  SELECT rid, user_id, action_history,
         CASE WHEN t IS NULL OR t = '' THEN NULL
              WHEN regexp_replace(t, '[|]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(t, '[|]+$', ''), '|') END AS pieces
  FROM h
), d AS (
  SELECT rid, user_id, action_history,
         list_transform(pieces, lambda x: TRY_CAST(x AS BIGINT)) AS actions,
         CASE WHEN action_history IS NULL THEN 'null'
              WHEN action_history = '' THEN 'empty'
              ELSE list_filter(list_transform(pieces, lambda x:
                     CASE WHEN x = '' THEN 'empty_token'
                          WHEN NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL
                          THEN 'bad_token' END), lambda r: r IS NOT NULL)[1] END AS reason
  FROM p
), good AS (
  SELECT rid, user_id, action_history, actions FROM d WHERE reason IS NULL
), counts AS (
  SELECT rid, user_id, action_id, count(*) AS action_count
  FROM (SELECT rid, user_id, unnest(actions) AS action_id FROM good)
  GROUP BY rid, user_id, action_id
), matches AS (
  SELECT r.unit_id, c.rid, c.user_id, r.id AS segment_id, c.action_id, c.action_count
  FROM counts c JOIN segment_rules r ON r.action_id = c.action_id
  WHERE CASE r.symbol WHEN 1 THEN c.action_count >= r.frequency
                      WHEN 2 THEN c.action_count = r.frequency
                      WHEN 3 THEN c.action_count <= r.frequency END
)"""

LOAD_USER_HISTORIES_SQL = "SELECT user_id, action_history FROM user_histories"

LOAD_SEGMENT_RULES_SQL = "SELECT id, unit_id, action_id, frequency, symbol FROM segment_rules"

VALIDATE_SEGMENT_RULES_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM segment_rules)
SELECT id, 'unknown_symbol' AS problem FROM r WHERE symbol IS NULL OR symbol NOT IN (1, 2, 3)
UNION ALL
SELECT id, 'null_field' FROM r WHERE id IS NULL OR unit_id IS NULL OR action_id IS NULL OR frequency IS NULL
UNION ALL
SELECT id, 'duplicate_id' FROM r WHERE id IS NOT NULL AND copies > 1
"""

HISTORY_DECODE_REJECTS_SQL = f"""WITH {DECODED_HISTORIES}
SELECT user_id, action_history, reason FROM d WHERE reason IS NOT NULL"""

HISTORY_ACTION_COUNTS_SQL = f"""WITH {DECODED_HISTORIES}
SELECT user_id, action_id, CAST(action_count AS INTEGER) AS action_count FROM counts"""

SEGMENT_USERS_DROP_BAD_SQL = f"""WITH {DECODED_HISTORIES}
SELECT unit_id, user_id, segment_id FROM matches"""

SEGMENT_USERS_FOR_UNIT_SQL = f"""WITH {DECODED_HISTORIES}
SELECT unit_id, user_id, segment_id FROM matches WHERE unit_id = 1"""

SEGMENT_MATCH_DETAILS_SQL = f"""WITH {DECODED_HISTORIES}
SELECT unit_id, user_id, segment_id, action_id, CAST(action_count AS INTEGER) AS action_count FROM matches"""

SEGMENT_USERS_MERGED_HISTORIES_SQL = f"""WITH {DECODED_HISTORIES},
once AS (SELECT DISTINCT user_id, action_history, actions FROM good),
per_user AS (
  SELECT user_id, action_id, count(*) AS c
  FROM (SELECT user_id, unnest(actions) AS action_id FROM once)
  GROUP BY user_id, action_id
)
SELECT DISTINCT r.unit_id, u.user_id, r.id AS segment_id
FROM per_user u JOIN segment_rules r ON r.action_id = u.action_id
WHERE CASE r.symbol WHEN 1 THEN u.c >= r.frequency WHEN 2 THEN u.c = r.frequency
                    WHEN 3 THEN u.c <= r.frequency END"""

SEGMENT_MEMBERSHIPS_DISTINCT_SQL = f"""WITH {DECODED_HISTORIES}
SELECT unit_id, user_id, segment_id, count(*) AS matching_rows
FROM matches GROUP BY unit_id, user_id, segment_id"""

_LATER_HISTORIES = DECODED_HISTORIES.replace("FROM user_histories", "FROM checked_histories")

# States the changes only where every later history can be decoded; otherwise the job fails.
SEGMENT_MEMBERSHIP_CHANGES_SQL = f"""
WITH earlier AS (WITH {DECODED_HISTORIES} SELECT DISTINCT unit_id, user_id, segment_id FROM matches),
later AS (WITH {_LATER_HISTORIES} SELECT DISTINCT unit_id, user_id, segment_id FROM matches)
SELECT *, 'joined' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'left' AS change FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)"""

SEGMENT_SIZES_SQL = f"""WITH {DECODED_HISTORIES}
SELECT r.unit_id, r.id AS segment_id,
       count(m.user_id) AS member_rows, count(DISTINCT m.user_id) AS distinct_users
FROM segment_rules r LEFT JOIN matches m ON m.segment_id = r.id
GROUP BY r.unit_id, r.id"""

SEGMENT_OVERLAP_SQL = f"""WITH {DECODED_HISTORIES},
m AS (SELECT DISTINCT unit_id, user_id, segment_id FROM matches)
SELECT a.unit_id, a.segment_id AS segment_a, b.segment_id AS segment_b, count(*) AS shared_users
FROM m a JOIN m b ON a.unit_id = b.unit_id AND a.user_id = b.user_id AND a.segment_id < b.segment_id
GROUP BY a.unit_id, a.segment_id, b.segment_id"""

UNMATCHED_SEGMENTS_SQL = f"""WITH {DECODED_HISTORIES},
presence AS (SELECT action_id, count(*) AS n FROM counts GROUP BY action_id)
SELECT r.id, r.unit_id, r.action_id, r.frequency, r.symbol, coalesce(p.n, 0) AS rows_with_action
FROM segment_rules r LEFT JOIN presence p ON p.action_id = r.action_id
WHERE r.id NOT IN (SELECT segment_id FROM matches)"""

USERS_WITHOUT_SEGMENT_SQL = f"""WITH {DECODED_HISTORIES},
rows_per_user AS (SELECT user_id, count(*) AS history_rows FROM good GROUP BY user_id),
actions_per_user AS (SELECT user_id, count(DISTINCT action_id) AS distinct_actions FROM counts GROUP BY user_id)
SELECT r.user_id, r.history_rows, coalesce(a.distinct_actions, 0) AS distinct_actions
FROM rows_per_user r LEFT JOIN actions_per_user a ON a.user_id = r.user_id
WHERE r.user_id NOT IN (SELECT user_id FROM matches)"""

ACTION_USAGE_PROFILE_SQL = f"""WITH {DECODED_HISTORIES},
ranked AS (
  SELECT action_id, action_count,
         row_number() OVER (PARTITION BY action_id ORDER BY action_count) AS pos,
         count(*) OVER (PARTITION BY action_id) AS k
  FROM counts
)
SELECT action_id, count(*) AS rows_with_action, CAST(sum(action_count) AS BIGINT) AS total_occurrences,
       CAST(max(action_count) AS INTEGER) AS max_count,
       CAST(max(CASE WHEN pos = CAST(ceil(k / 2.0) AS BIGINT) THEN action_count END) AS INTEGER) AS median_count
FROM ranked GROUP BY action_id"""

SEGMENT_UNIT_COVERAGE_SQL = f"""WITH {DECODED_HISTORIES},
sizes AS (
  SELECT r.unit_id, r.id, count(m.user_id) AS member_rows
  FROM segment_rules r LEFT JOIN matches m ON m.segment_id = r.id GROUP BY r.unit_id, r.id
), reached AS (SELECT unit_id, count(DISTINCT user_id) AS distinct_users FROM matches GROUP BY unit_id)
SELECT s.unit_id, count(*) AS rules, count(*) FILTER (WHERE member_rows > 0) AS rules_with_members,
       CAST(sum(member_rows) AS BIGINT) AS member_rows, coalesce(any_value(r.distinct_users), 0) AS distinct_users
FROM sizes s LEFT JOIN reached r ON r.unit_id = s.unit_id GROUP BY s.unit_id"""

DECODE_HISTORIES_SQL = f"""WITH {_LATER_HISTORIES}
SELECT user_id, actions, CAST(len(actions) AS INTEGER) AS n_actions FROM good"""

SEGMENT_USERS_SQL = f"""WITH {_LATER_HISTORIES}
SELECT unit_id, user_id, segment_id FROM matches"""
