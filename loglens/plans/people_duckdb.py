"""DuckDB statements stating what the people jobs return (over ``people_lines``)."""

PEOPLE_CTE = """
pf AS (SELECT value, string_split(rtrim(value, ' '), ' ') AS p FROM people_lines),
people AS (
  SELECT value, p[1] AS name,
    CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS age,
    CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS fv
  FROM pf
),
texts AS (
  SELECT name, age, fv,
    'name: ' || coalesce(name, 'null') || ', age: ' || coalesce(CAST(age AS VARCHAR), 'null')
    || ', fv: ' || coalesce(CAST(fv AS VARCHAR), 'null') AS text
  FROM people
)"""

PEOPLE = f"WITH {PEOPLE_CTE} SELECT name, age, fv FROM people"

PEOPLE_WITH_TEXT = f"WITH {PEOPLE_CTE} SELECT name, age, fv, text FROM texts"

PEOPLE_TEXT = f"WITH {PEOPLE_CTE} SELECT text FROM texts"

REJECTED_PEOPLE = f"""WITH {PEOPLE_CTE}
SELECT value FROM people WHERE age IS NULL OR fv IS NULL OR coalesce(name, '') = ''"""

FIRST_PEOPLE = f"""WITH {PEOPLE_CTE}
SELECT CAST(row_number() OVER (ORDER BY fv DESC NULLS LAST, age ASC NULLS LAST, name) AS INTEGER) AS rank,
       name, age, fv
FROM people ORDER BY fv DESC NULLS LAST, age ASC NULLS LAST, name LIMIT 20"""

SORTED_TEXT_LINES = f"""WITH {PEOPLE_CTE}
SELECT CAST(row_number() OVER (ORDER BY fv DESC NULLS LAST, age ASC NULLS LAST, name) - 1 AS BIGINT) AS pos,
       text
FROM texts"""
