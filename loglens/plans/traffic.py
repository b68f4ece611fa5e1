"""Jobs over whole access-log lines: late lines, visits, page rankings and a typed table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.addresses import ip_number, pipe_field, pipe_fields
from loglens.functions.times import line_millis, millis
from loglens.operators.ordering import top_k_per_group
from loglens.operators.ranges import RangeIndex, range_join
from loglens.operators.running import BEFORE, TOP, earlier_maximum, with_block_maxima
from loglens.plans.geo import LOG_TABLE, RULE_TABLE, label, rule_index
from loglens.session import scratch_path
from loglens.sinks.catalog import create_table, replace_rows
from loglens.sinks.text import write_rejected
from loglens.sources.access_log import with_ip_number
from loglens.sources.tables import read_lines_table

HOUR_MS, DAY_MS = 3_600_000, 86_400_000
MOST_HITS = (("hits", "desc"), ("host", "asc"), ("path", "asc"))
LOG_COLUMNS = (
    "day DATE, logged_at TIMESTAMP, ip STRING, ip_num BIGINT, province STRING, host STRING, path STRING, "
    "user_agent STRING, referer STRING, status INT, bytes BIGINT"
)


def late_lines(scan: DataFrame, lag_ms: int = HOUR_MS) -> DataFrame:
    """``value, behind_ms``: lines logged more than ``lag_ms`` before the newest time of the lines above them.

    ``scan`` must be a plain file scan; its lines go by file name and place.  A stream of the same log whose
    watermark allows that lag would drop these lines.  Lines without a time are left out.

    The text of a line that cannot be late does not leave its task.
    """
    block = ["_file", "_start"]
    timed = scan.select(
        "value", line_millis().alias("_ms"), F.input_file_name().alias("_file"), F.input_file_block_start().alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
    ).where(F.col("_ms").isNotNull())
    bounded = with_block_maxima(timed, "_ms", block)
    possibly_late = F.greatest(BEFORE, TOP) - F.col("_ms") > lag_ms
    light = bounded.select(*block, "_row", "_ms", BEFORE, F.when(possibly_late, F.col("value")).alias("value"))
    behind = earlier_maximum("_ms", block, ["_row"]) - F.col("_ms")
    return light.select("value", behind.alias("behind_ms")).where(F.col("behind_ms") > lag_ms)


def visits(log_lines: DataFrame, gap_ms: int = HOUR_MS // 2) -> DataFrame:
    """``ip_num, started_at, ended_at, hits``: the requests of an address with at most ``gap_ms`` between them.

    Times no further apart than the gap always belong together.  So each address is first counted in
    steps of that length, before anything is shuffled, and only these steps are put in order: a busy address
    has no more of them than a quiet one.  Lines without a time or an address are left out.
    """
    step = max(gap_ms, 1)
    times = with_ip_number(log_lines).select("ip_num", line_millis().alias("ms")).where("ip_num IS NOT NULL AND ms IS NOT NULL")
    steps = times.groupBy("ip_num", (F.col("ms") - F.pmod("ms", F.lit(step))).alias("step")).agg(
        F.min("ms").alias("first"), F.max("ms").alias("last"), F.count("*").alias("hits"))
    in_order = Window.partitionBy("ip_num").orderBy("step")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_ms, F.lit(True))
    numbered = steps.withColumn("opens", opens.cast("int")).withColumn("visit", F.sum("opens").over(in_order))
    return numbered.groupBy("ip_num", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits")
    ).select("ip_num", F.timestamp_millis("first").alias("started_at"), F.timestamp_millis("last").alias("ended_at"), "hits")


def top_pages(log_lines: DataFrame, index: RangeIndex, k: int = 10) -> DataFrame:
    """``province, rank, host, path, hits``: the ``k`` pages of every province that are asked for most.

    A page is a host and a path without its query.  Ties go by host and path.  Lines without a path are left out.
    """
    fields = pipe_fields("value")
    pages = with_ip_number(log_lines).where(F.size(fields) >= 4).select(
        "ip_num", F.get(fields, 2).alias("host"), F.substring_index(F.get(fields, 3), "?", 1).alias("path"))
    hits = range_join(pages, "ip_num", index).groupBy(label().alias("province"), "host", "path").agg(F.count("*").alias("hits"))
    return top_k_per_group(hits, ["province"], MOST_HITS, k).select("province", "rank", "host", "path", "hits")


def _count(text: Column) -> Column:
    """BIGINT of ASCII digits within 64 bits, else NULL."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def _date(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int"))


def with_log_fields(log_lines: DataFrame) -> DataFrame:
    """Add ``fits`` and the fields of a log line from its time to its bytes.

    A user agent may hold '|', so the last fields are counted from the end of the line.
    """
    fields = pipe_fields("value")
    size = F.size("_fields")

    def field(place: int) -> Column:
        return F.get("_fields", F.lit(place) if place >= 0 else size + place)

    time, sent, status = millis(field(0)), _count(field(-1)), field(-2)
    agent = F.array_join(F.slice("_fields", F.lit(5), F.greatest(size - 7, F.lit(0))), "|")
    fits = (size >= 8) & time.isNotNull() & status.rlike(r"\A[0-9]{3}\z") & (sent.isNotNull() | (field(-1) == "-"))
    return log_lines.select("value", fields.alias("_fields")).select(
        "value", F.coalesce(fits, F.lit(False)).alias("fits"), F.timestamp_millis(time).alias("logged_at"),
        _date(time).alias("day"), field(1).alias("ip"), ip_number(field(1)).alias("ip_num"), field(2).alias("host"), field(3).alias("path"),
        agent.alias("user_agent"), field(-3).alias("referer"), status.try_cast("int").alias("status"), sent.alias("bytes"),
    )


def store_log(log_lines: DataFrame, index: RangeIndex, table: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Write log lines with their provinces to folder ``table``, by day, and lines that do not fit to ``quarantine``.

    Returns both read back: columns of ``LOG_COLUMNS``, and ``value`` as it was.  Every line is in one of them,
    repeated ones as often as they came.  Both folders must be new.

    Tasks write the days they read, so no line is shuffled: a log in order of time has few days in a task.
    """
    parsed = with_log_fields(log_lines)
    names = [column.split()[0] for column in LOG_COLUMNS.split(", ")]
    located = range_join(parsed.where("fits"), "ip_num", index).withColumn("province", label())
    located.select(*names).write.partitionBy("day").parquet(table)
    rejected = write_rejected(parsed.where("NOT fits").select("value"), quarantine)
    return log_lines.sparkSession.read.schema(LOG_COLUMNS).parquet(table).select(*names), rejected


def search_term(line: str = "value") -> Column:
    """What a log line's path asks for after ``q=``, decoded; NULL if it has none.

    '%' without two hex digits after it stays as it is.
    """
    pieces = F.split(F.regexp_extract(pipe_field(line, 3), r"(?s)\?(.*)", 1), "&")
    asked = F.substring(F.get(F.filter(pieces, lambda p: p.startswith("q=")), 0), 3, 2**31 - 1)
    term = F.url_decode(F.regexp_replace(asked, "%(?![0-9A-Fa-f]{2})", "%25"))
    return F.when(term != "", term)


def hourly_searches(log_lines: DataFrame) -> DataFrame:
    """``hour, term, searches``: how often each term was searched for in each hour.  Works on streams too.

    ``hour`` is in milliseconds.  Lines without a time or a term are left out.
    """
    asked = log_lines.select(line_millis().alias("ms"), search_term().alias("term"))
    hour = F.col("ms") - F.pmod("ms", F.lit(HOUR_MS))
    return asked.where("ms IS NOT NULL AND term IS NOT NULL").groupBy(hour.alias("hour"), "term").agg(F.count("*").alias("searches"))


def trending(hourly: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """``window_start, rank, term, searches``: the ``k`` most searched terms of every ``hours`` hours, hour by hour."""
    back = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("back")
    windows = hourly.select("hour", "term", "searches", back).groupBy((F.col("hour") - F.col("back") * HOUR_MS).alias("ms"), "term")
    counts = windows.agg(F.sum("searches").alias("searches")).select(F.timestamp_millis("ms").alias("window_start"), "term", "searches")
    best = top_k_per_group(counts, ["window_start"], (("searches", "desc"), ("term", "asc")), k)
    return best.select("window_start", "rank", "term", "searches")


def traffic_report(log_lines: DataFrame, index: RangeIndex) -> DataFrame:
    """``day, province, hits, visitors, bytes`` for each day and province, with totals over either and both as NULL.

    Visitors are different addresses.  Lines without a time are left out; what is no number of bytes counts as 0.
    """
    fields = pipe_fields("value")
    sent = F.when(F.size(fields) >= 8, _count(F.get(fields, F.size(fields) - 1)))
    lines = with_ip_number(log_lines).select("ip_num", _date(line_millis()).alias("day"), F.coalesce(sent, F.lit(0)).alias("bytes"))
    # First one row for each visitor and day, so that the totals need not go through all lines again.
    visitors = lines.where("day IS NOT NULL").groupBy("day", "ip_num").agg(
        F.count("*").alias("hits"), F.sum(F.col("bytes").cast("decimal(28,0)")).alias("bytes"))
    located = range_join(visitors, "ip_num", index).select("day", label().alias("province"), "ip_num", "hits", "bytes")
    return located.cube("day", "province").agg(
        F.sum("hits").alias("hits"), F.count_distinct("ip_num").alias("visitors"), F.sum("bytes").cast("decimal(38,0)").alias("bytes"))


def retention(log_lines: DataFrame) -> DataFrame:
    """``first_day, days_later, visitors, share``: how many of the addresses first seen on a day come back later.

    ``share`` is relative to all addresses first seen on that day.  Lines without a time or an address are left out.
    """
    seen = with_ip_number(log_lines).select("ip_num", _date(line_millis()).alias("day")).where("ip_num IS NOT NULL AND day IS NOT NULL").distinct()
    first = F.min("day").over(Window.partitionBy("ip_num"))
    counts = seen.select(first.alias("first_day"), "day").groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(
        F.count("*").alias("visitors"))
    everyone = F.max("visitors").over(Window.partitionBy("first_day"))  # nobody comes back without having come
    return counts.select("first_day", "days_later", "visitors", (F.col("visitors") / everyone).alias("share"))


# Jobs over a folder of Parquet tables holding the raw lines.


def late_lines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines more than an hour behind."""
    return late_lines(read_lines_table(spark, folder, LOG_TABLE))


def visits_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Visits with pauses of at most half an hour."""
    return visits(read_lines_table(spark, folder, LOG_TABLE))


def top_pages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most requested pages of every province."""
    return top_pages(read_lines_table(spark, folder, LOG_TABLE), rule_index(read_lines_table(spark, folder, RULE_TABLE)))


def stored_log_from_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The log as a typed table by day; lines that do not fit lie beside it."""
    target = output or scratch_path(spark, "access-log")
    index = rule_index(read_lines_table(spark, folder, RULE_TABLE))
    return store_log(read_lines_table(spark, folder, LOG_TABLE), index, f"{target}/lines", f"{target}/rejected")[0]


def retention_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """How many client addresses come back, by their first day."""
    return retention(read_lines_table(spark, folder, LOG_TABLE))


def traffic_report_from_tables(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The traffic report in catalog table ``table``, whose rows it replaces; a new one of its own if none is named."""
    name = table or f"traffic_report_{uuid.uuid4().hex[:12]}"
    create_table(spark, name, "day DATE, province STRING, hits BIGINT, visitors BIGINT, bytes DECIMAL(38,0)", if_not_exists=True)
    index = rule_index(read_lines_table(spark, folder, RULE_TABLE))
    replace_rows(traffic_report(read_lines_table(spark, folder, LOG_TABLE), index), name)
    return spark.table(name)
