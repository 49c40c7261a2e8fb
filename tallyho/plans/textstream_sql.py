"""Reference SQL (DuckDB dialect) for the text-stream jobs, over a view ``text_lines``."""

from __future__ import annotations

# w: each line with its words (cut at U+0020, trailing empty pieces dropped).
WORDS = """
w AS (
  SELECT line_offset, received_at AT TIME ZONE 'UTC' AS received_at,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM text_lines
), tokens AS (
  SELECT line_offset, received_at, generate_subscripts(words, 1) - 1 AS position, unnest(words) AS word
  FROM w
), batched AS (
  SELECT *, make_timestamp((epoch_us(received_at) // 10000000) * 10000000) AS batch_start FROM tokens
)"""

TOKENIZE_LINES_SQL = f"""WITH {WORDS}
SELECT line_offset, CAST(position AS INTEGER) AS position, word FROM tokens"""

STREAM_WORD_COUNTS_SQL = f"""WITH {WORDS}
SELECT batch_start, word, count(*) AS count FROM batched GROUP BY batch_start, word"""

STREAM_TOP_WORDS_SQL = f"""WITH {WORDS},
c AS (SELECT batch_start, word, count(*) AS count FROM batched GROUP BY batch_start, word)
SELECT batch_start, CAST(rank() OVER (PARTITION BY batch_start ORDER BY count DESC) AS INTEGER) AS rank,
       word, count
FROM c QUALIFY rank <= 10"""

WORD_COUNTS_TOTAL_SQL = f"""WITH {WORDS}
SELECT word, count(*) AS count, count(DISTINCT line_offset) AS lines FROM tokens GROUP BY word"""

TRENDING_WORDS_SQL = f"""WITH {WORDS},
hours AS (SELECT date_trunc('hour', received_at) AS hour_start, word, count(*) AS count FROM tokens GROUP BY hour_start, word),
rises AS (
  SELECT h.hour_start, h.word, h.count, coalesce(p.count, 0) AS previous
  FROM hours h LEFT JOIN hours p ON p.word = h.word AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
  WHERE h.count > coalesce(p.count, 0)
)
SELECT hour_start, CAST(rank() OVER (PARTITION BY hour_start ORDER BY growth DESC) AS INTEGER) AS rank, word, count, previous, growth
FROM (SELECT *, CAST((count - previous) * (count - previous) AS DOUBLE) / (count + previous) AS growth FROM rises)
QUALIFY rank <= 10"""
