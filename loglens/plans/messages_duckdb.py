"""DuckDB statements stating what the message jobs return (over ``topic_records``)."""

OFFSET_RANGES = """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS records
FROM topic_records WHERE topic IN ('shop_orders')
GROUP BY topic, partition
"""

KEY_COUNTS = """
SELECT decode(key) AS key, CAST(count(*) AS BIGINT) AS count FROM topic_records GROUP BY 1
"""
