"""Reference SQL (DuckDB dialect) for the JSON-stream jobs, over a view ``json_lines``."""

from __future__ import annotations


def _field(doc: str, name: str) -> str:
    return (f"CASE WHEN json_type({doc}, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({doc}, '$.{name}') AS BIGINT) END")


# records: one row per record with line_offset, received_at, record_index, fields and corrupt.
RECORDS = f"""
lines AS (
  SELECT line_offset, received_at AT TIME ZONE 'UTC' AS received_at, value,
         CASE WHEN regexp_full_match(value, '[ \\t\\r\\n]*') THEN 'blank'
              WHEN NOT json_valid(value) THEN 'corrupt'
              WHEN json_type(value) = 'OBJECT' THEN 'object'
              WHEN json_type(value) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(json_extract(value, '$[*]'),
                                                             lambda e: json_type(e) = 'OBJECT')), true)
              THEN 'array'
              ELSE 'corrupt' END AS kind
  FROM json_lines
), docs AS (
  SELECT line_offset, received_at, 0 AS record_index, json(value) AS doc, false AS corrupt
  FROM lines WHERE kind = 'object'
  UNION ALL
  SELECT line_offset, received_at, generate_subscripts(json_extract(value, '$[*]'), 1) - 1,
         unnest(json_extract(value, '$[*]')), false
  FROM lines WHERE kind = 'array'
  UNION ALL
  SELECT line_offset, received_at, 0, NULL, true FROM lines WHERE kind = 'corrupt'
), records AS (
  SELECT line_offset, received_at, CAST(record_index AS INTEGER) AS record_index,
         {_field('doc', 'a_id')} AS a_id, {_field('doc', 'b_id')} AS b_id,
         {_field('doc', 'count')} AS count, corrupt,
         make_timestamp((epoch_us(received_at) // 10000000) * 10000000) AS batch_start
  FROM docs
)"""

PARSE_JSON_LINES_SQL = f"""WITH {RECORDS}
SELECT line_offset, record_index, a_id, b_id, count, corrupt FROM records"""

JSON_CORRUPT_LINES_SQL = f"""WITH {RECORDS}
SELECT line_offset, received_at, value FROM lines WHERE kind = 'corrupt'"""

STREAM_JSON_SUMMARY_SQL = f"""WITH {RECORDS}
SELECT batch_start, a_id, b_id, CAST(sum(count) AS BIGINT) AS sum_count FROM records GROUP BY batch_start, a_id, b_id"""

STREAM_JSON_SUMMARY_SQL_SQL = f"""WITH {RECORDS}
SELECT batch_start, a_id, b_id, CAST(sum(count) AS BIGINT) AS "SUM" FROM records GROUP BY batch_start, a_id, b_id"""

JSON_SUMMARY_TOTAL_SQL = f"""WITH {RECORDS}
SELECT a_id, b_id, CAST(sum(count) AS BIGINT) AS sum_count, count(*) AS records FROM records GROUP BY a_id, b_id"""
