"""DuckDB statements stating what the geolocation jobs return.

They run over views named like the input tables (``ip_rule_lines``,
``access_log_lines``) and serve as independent checks of the Spark jobs: a
plain ``BETWEEN`` join instead of the bucketed one, and the address fold done
in 128-bit arithmetic masked to 64 bits (two's complement) instead of native
shifts.
"""

# Valid distinct rules: >= 7 '|' fields, fields 2 and 3 (1-based 3 and 4 here)
# signed 64-bit integers with start <= end, province field 6 verbatim.
RULES_CTE = r"""
rule_fields AS (
  SELECT string_split(value, '|') AS p FROM ip_rule_lines
),
rule_parts AS (
  SELECT
    CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS s,
    CASE WHEN regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS e,
    p[7] AS province
  FROM rule_fields WHERE len(p) >= 7
),
rules AS (
  SELECT DISTINCT s AS start_num, e AS end_num, province
  FROM rule_parts WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
)"""

# Every log line with the folded numeric address of field 1 (NULL if malformed).
LOG_CTE = r"""
log_fields AS (
  SELECT value, string_split(value, '|') AS p FROM access_log_lines
),
log_addr AS (
  SELECT value, CASE WHEN len(p) >= 2 THEN rtrim(trim(p[2], ' '), '.') END AS a FROM log_fields
),
log_fold AS (
  SELECT value,
    CASE WHEN regexp_full_match(a, '-?[0-9]+(\.-?[0-9]+)*') THEN
      list_reduce(
        list_prepend(0::HUGEINT,
          list_transform(string_split(a, '.'), lambda x: TRY_CAST(x AS BIGINT)::HUGEINT)),
        lambda acc, x: ((acc << 8) | x) & 18446744073709551615::HUGEINT)
    END AS u
  FROM log_addr
),
log AS (
  SELECT value,
    CAST(CASE WHEN u >= 9223372036854775808::HUGEINT THEN u - 18446744073709551616::HUGEINT
              ELSE u END AS BIGINT) AS ip_num
  FROM log_fold
),
located AS (
  SELECT log.value, log.ip_num, r.start_num, r.end_num,
         coalesce(r.province, '未知') AS province
  FROM log LEFT JOIN rules r ON log.ip_num BETWEEN r.start_num AND r.end_num
)"""

PROVINCE_HITS = f"""
WITH {RULES_CTE}, {LOG_CTE}
SELECT province, CAST(count(*) AS BIGINT) AS count FROM located GROUP BY province
"""

PROVINCE_HITS_ORDERED = f"""
WITH {RULES_CTE}, {LOG_CTE}
SELECT province, CAST(count(*) AS BIGINT) AS counts FROM located GROUP BY province
ORDER BY counts DESC, province ASC
"""

PROVINCE_HITS_AS_INT = f"""
WITH {RULES_CTE}, {LOG_CTE}
SELECT province, CAST(count(*) AS INTEGER) AS count FROM located GROUP BY province
"""

LOCATED_LINES = f"""
WITH {RULES_CTE}, {LOG_CTE}
SELECT value, ip_num, province FROM located
"""

VALID_RULES = f"""
WITH {RULES_CTE}
SELECT start_num, end_num, province FROM rules
"""

LOG_NUMBERS = f"""
WITH {RULES_CTE}, {LOG_CTE}
SELECT value, ip_num FROM log
"""

ADDRESS_NUMBERS = r"""
WITH texts AS (
  SELECT DISTINCT string_split(value, '|')[2] AS ip FROM access_log_lines
  WHERE len(string_split(value, '|')) >= 2
),
folded AS (
  SELECT ip, rtrim(trim(ip, ' '), '.') AS a FROM texts
),
u AS (
  SELECT ip,
    CASE WHEN regexp_full_match(a, '-?[0-9]+(\.-?[0-9]+)*') THEN
      list_reduce(
        list_prepend(0::HUGEINT,
          list_transform(string_split(a, '.'), lambda x: TRY_CAST(x AS BIGINT)::HUGEINT)),
        lambda acc, x: ((acc << 8) | x) & 18446744073709551615::HUGEINT)
    END AS u
  FROM folded
)
SELECT ip, CAST(CASE WHEN u >= 9223372036854775808::HUGEINT THEN u - 18446744073709551616::HUGEINT
                     ELSE u END AS BIGINT) AS ip_num
FROM u
"""

REJECTED_RULE_LINES = r"""
WITH f AS (SELECT value, string_split(value, '|') AS p FROM ip_rule_lines),
parts AS (
  SELECT value, len(p) >= 7 AS wide,
    CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS s,
    CASE WHEN regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS e
  FROM f
)
SELECT value FROM parts
WHERE NOT (wide AND s IS NOT NULL AND e IS NOT NULL AND s <= e)
   OR wide IS NULL OR s IS NULL OR e IS NULL
"""

REJECTED_LOG_LINES = f"""
WITH {RULES_CTE}, {LOG_CTE}
SELECT value FROM log WHERE ip_num IS NULL
"""

ADDRESS_LOOKUP = f"""
WITH {RULES_CTE}, {LOG_CTE}
SELECT d.ip_num, r.start_num, r.end_num, r.province
FROM (SELECT DISTINCT ip_num FROM log WHERE ip_num IS NOT NULL) d
LEFT JOIN rules r ON d.ip_num BETWEEN r.start_num AND r.end_num
"""

ADDRESS_LABELS = f"""
WITH {RULES_CTE}, {LOG_CTE}
SELECT d.ip_num, coalesce(r.province, '未知') AS province
FROM (SELECT DISTINCT ip_num FROM log) d
LEFT JOIN rules r ON d.ip_num BETWEEN r.start_num AND r.end_num
"""

UNKNOWN_ADDRESS_HITS = f"""
WITH {RULES_CTE}, {LOG_CTE}
SELECT ip_num, CAST(count(*) AS BIGINT) AS hits FROM located
WHERE ip_num IS NOT NULL AND start_num IS NULL
GROUP BY ip_num
"""

TOP_PROVINCES = f"""
WITH {RULES_CTE}, {LOG_CTE},
hits AS (SELECT province, CAST(count(*) AS BIGINT) AS hits FROM located GROUP BY province)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, province ASC) AS INTEGER) AS rank, province, hits
FROM hits ORDER BY hits DESC, province ASC LIMIT 20
"""

TOP_CLIENT_ADDRESSES = f"""
WITH {RULES_CTE}, {LOG_CTE},
hits AS (
  SELECT ip_num, any_value(province) AS province, CAST(count(*) AS BIGINT) AS hits
  FROM located WHERE ip_num IS NOT NULL GROUP BY ip_num
)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, ip_num ASC) AS INTEGER) AS rank,
       ip_num, province, hits
FROM hits ORDER BY hits DESC, ip_num ASC LIMIT 20
"""

RULE_OVERLAPS = f"""
WITH {RULES_CTE}
SELECT a.start_num AS a_start, a.end_num AS a_end, a.province AS a_province,
       b.start_num AS b_start, b.end_num AS b_end, b.province AS b_province
FROM rules a JOIN rules b
  ON b.start_num BETWEEN a.start_num AND a.end_num
 AND (b.start_num > a.start_num
      OR (b.start_num = a.start_num AND (b.end_num > a.end_num
          OR (b.end_num = a.end_num AND b.province > a.province))))
"""

PROVINCE_HIT_LINES = f"""
WITH {RULES_CTE}, {LOG_CTE}
SELECT '(' || province || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM located GROUP BY province
"""

PROVINCE_HITS_BY_HOUR = f"""
WITH {RULES_CTE}, {LOG_CTE}
SELECT CAST(date_trunc('hour', try_strptime(split_part(value, '|', 1), '%Y%m%d%H%M%S%g')) AS TIMESTAMP) AS hour,
       province, CAST(count(*) AS BIGINT) AS count
FROM located GROUP BY 1, 2
"""
