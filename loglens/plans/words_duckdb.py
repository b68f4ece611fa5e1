"""DuckDB statements stating what the word-count jobs return (over ``corpus_lines``)."""

# JVM split(" ") semantics: '' -> [''], only spaces -> [], else split the
# right-trimmed line at each single space, keeping empty tokens.
TOKENS_CTE = """
toks AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS token
  FROM corpus_lines
),
wc AS (SELECT token AS word, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY token)"""

TOKENS = f"WITH {TOKENS_CTE} SELECT token FROM toks"

WORD_COUNT = f"WITH {TOKENS_CTE} SELECT word, count FROM wc"

WORD_COUNT_BY_NUM = f"WITH {TOKENS_CTE} SELECT word, count AS num FROM wc ORDER BY num DESC, word"

WORD_COUNT_ASCENDING = (
    f"WITH {TOKENS_CTE} SELECT word AS words, count AS totalNum FROM wc ORDER BY totalNum, words"
)

TOP_WORDS = f"""WITH {TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM wc ORDER BY count DESC, word LIMIT 20"""

RAREST_WORDS = f"""WITH {TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count, word) AS INTEGER) AS rank, word, count
FROM wc ORDER BY count, word LIMIT 20"""

TOKEN_TOTALS = f"""WITH {TOKENS_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM corpus_lines) AS lines,
       (SELECT CAST(count(*) AS BIGINT) FROM toks) AS tokens,
       (SELECT CAST(count(DISTINCT token) AS BIGINT) FROM toks) AS distinct_tokens"""

PREFIX_ROLLUP = f"""WITH {TOKENS_CTE},
p AS (SELECT split_part(word, '_', 1) AS prefix, CAST(sum(count) AS BIGINT) AS count FROM wc GROUP BY 1)
SELECT prefix, count, '(' || prefix || ',' || CAST(count AS VARCHAR) || ')' AS line FROM p"""

WORD_COUNT_LINES = f"""WITH {TOKENS_CTE}
SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line FROM wc"""

WORD_COUNT_AS_INT = f"WITH {TOKENS_CTE} SELECT word, CAST(count AS INTEGER) AS count FROM wc"

TEXT_SCAN = "SELECT value FROM corpus_lines"
