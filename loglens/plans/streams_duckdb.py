"""DuckDB statements stating what the stream jobs return once all input is processed."""

SOCKET_TOKENS_CTE = """
toks AS (
  SELECT make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 5000000) AS batch_start,
         unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM socket_lines
)"""

SOCKET_WORD_COUNT_PER_BATCH = f"""WITH {SOCKET_TOKENS_CTE}
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY batch_start, word"""

SOCKET_WORD_COUNT_TOTAL = f"""WITH {SOCKET_TOKENS_CTE}
SELECT word, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY word"""
