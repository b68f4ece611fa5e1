"""IP geolocation jobs: locate access-log addresses in range rules and count hits.

Plan shape at scale: the log (the big, growing table) is scanned once and
joined map-side against the broadcast bucket index of the rules (a bounded
lookup table), so no log row is shuffled for the lookup.  Counts per label
combine map-side before a shuffle of at most (tasks x labels) rows.  Jobs that
need one row per distinct address aggregate first, so the hot address reaches
the shuffle as one partial count per task.

Parsing is lenient by default: lines that cannot be parsed are skipped (rules)
or labelled unknown (log lines), and the ``*_rejected`` jobs quarantine them.
Strict mode stops the job on the first bad line instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import UNKNOWN_LABEL
from loglens.functions.text import pair_line
from loglens.operators.counting import count_by, salted_count
from loglens.operators.lookup_function import register_range_function
from loglens.operators.ordering import top_k
from loglens.operators.ranges import (
    RangeIndex,
    assert_disjoint,
    build_range_index,
    overlapping_pairs,
    range_join,
)
from loglens.session import scratch_path
from loglens.sinks.text import write_rejected
from loglens.sources.access_log import address_texts, with_ip_number
from loglens.sources.rules import parse_rules
from loglens.sources.text import read_lines


def rule_index(rule_lines: DataFrame, strict: bool = False, **index_options) -> RangeIndex:
    """Parse rule lines and bucket them for the range join.

    Overlapping rules fail here, in a small job of their own.
    """
    rules = parse_rules(rule_lines, strict=strict)
    return assert_disjoint(build_range_index(rules, **index_options))


def label(province_col: str = "province") -> F.Column:
    """The province, or the unknown label when no rule matched."""
    return F.coalesce(F.col(province_col), F.lit(UNKNOWN_LABEL))


def locate_lines(log_lines: DataFrame, index: RangeIndex, strict: bool = False) -> DataFrame:
    """``value, ip_num, province``: one row per log line, label filled in."""
    located = range_join(with_ip_number(log_lines, strict=strict), "ip_num", index)
    return located.select("value", "ip_num", label().alias("province"))


def province_hits(log_lines: DataFrame, index: RangeIndex, strict: bool = False) -> DataFrame:
    """``province, count``: log lines per label, misses under the unknown label."""
    return count_by(locate_lines(log_lines, index, strict=strict), "province")


def province_hits_from_files(
    spark: SparkSession, rules_path: str, log_path: str, strict: bool = False
) -> DataFrame:
    """Entry point: hits per province from rule and log text files."""
    index = rule_index(read_lines(spark, rules_path), strict=strict)
    return province_hits(read_lines(spark, log_path), index, strict=strict)


TIMESTAMP_DIGITS = 17  # field 0 of a log line: yyyyMMddHHmmssSSS, UTC


def log_timestamp(line: str = "value") -> F.Column:
    """Field 0 as a time-zone-free timestamp, NULL unless it is a valid yyyyMMddHHmmssSSS.

    Built from its digit groups, so the result does not depend on the session
    time zone.
    """
    from loglens.functions.addresses import pipe_field

    text = pipe_field(line, 0)

    def digits(start: int, length: int) -> F.Column:
        return F.substring(text, start, length).cast("int")

    seconds = F.concat(F.substring(text, 13, 2), F.lit("."), F.substring(text, 15, 3)).cast("decimal(5,3)")
    stamp = F.try_make_timestamp_ntz(digits(1, 4), digits(5, 2), digits(7, 2), digits(9, 2), digits(11, 2), seconds)
    return F.when(text.rlike(rf"\A[0-9]{{{TIMESTAMP_DIGITS}}}\z"), stamp)


def log_hour(line: str = "value") -> F.Column:
    """The hour of field 0 as a time-zone-free timestamp, NULL unless field 0 is valid."""
    stamp = log_timestamp(line)
    hour = F.try_make_timestamp_ntz(
        F.year(stamp), F.month(stamp), F.dayofmonth(stamp), F.hour(stamp), F.lit(0), F.lit(0)
    )
    return F.when(stamp.isNotNull(), hour)


def province_hits_by_hour(log_lines: DataFrame, index: RangeIndex) -> DataFrame:
    """``hour, province, count``: log lines per hour of their timestamp and label.

    ``hour`` is NULL for lines whose field 0 is not a valid timestamp, so the
    counts still sum to the number of lines.
    """
    located = range_join(
        with_ip_number(log_lines).select("ip_num", log_hour().alias("hour")),
        "ip_num",
        index,
    )
    return located.groupBy("hour", label().alias("province")).agg(F.count(F.lit(1)).alias("count"))


def salted_province_hits(log_lines: DataFrame, index: RangeIndex, salts: int = 4) -> DataFrame:
    """Hits per province through a two-stage salted count; equals :func:`province_hits`."""
    located = locate_lines(log_lines, index)
    return salted_count(located, "province", salts=salts, identity=["value", "ip_num"])


def top_provinces(log_lines: DataFrame, index: RangeIndex, k: int = 20) -> DataFrame:
    """``rank, province, hits``: the k labels with most hits, ties by province."""
    hits = province_hits(log_lines, index).withColumnRenamed("count", "hits")
    return top_k(hits, (("hits", "desc"), ("province", "asc")), k)


def address_hits(log_lines: DataFrame) -> DataFrame:
    """``ip_num, hits`` for every distinct well-formed address."""
    numbers = with_ip_number(log_lines).where(F.col("ip_num").isNotNull())
    return count_by(numbers, "ip_num", name="hits")


def top_client_addresses(log_lines: DataFrame, index: RangeIndex, k: int = 20) -> DataFrame:
    """``rank, ip_num, province, hits``: the k busiest addresses and their labels.

    Aggregates per address first, keeps the top k, and looks up only those.
    """
    top = top_k(address_hits(log_lines), (("hits", "desc"), ("ip_num", "asc")), k)
    located = range_join(top, "ip_num", index)
    return located.select("rank", "ip_num", label().alias("province"), "hits").orderBy("rank")


def unknown_address_hits(log_lines: DataFrame, index: RangeIndex) -> DataFrame:
    """``ip_num, hits`` for well-formed addresses that no rule covers.

    The anti join runs map-side before aggregating, so only uncovered lines
    reach the shuffle.
    """
    numbers = with_ip_number(log_lines).where(F.col("ip_num").isNotNull())
    uncovered = range_join(numbers, "ip_num", index, how="left_anti")
    return count_by(uncovered, "ip_num", name="hits")


def address_lookup(log_lines: DataFrame, index: RangeIndex) -> DataFrame:
    """``ip_num, start_num, end_num, province`` for every distinct non-NULL address.

    Rule columns are NULL for addresses that no rule covers.
    """
    distinct = with_ip_number(log_lines).where(F.col("ip_num").isNotNull()).select("ip_num").distinct()
    return range_join(distinct, "ip_num", index, keep_bounds=True)


def address_numbers(log_lines: DataFrame) -> DataFrame:
    """``ip, ip_num`` for every distinct address text in field 1, as written."""
    from loglens.functions.addresses import ip_number

    texts = address_texts(log_lines).distinct()
    return texts.select("ip", ip_number("ip").alias("ip_num"))


def rule_overlaps(rule_lines: DataFrame, **index_options) -> DataFrame:
    """Pairs of distinct valid rules whose ranges overlap (no rows: fit for lookup)."""
    index = build_range_index(parse_rules(rule_lines), **index_options)
    pairs = overlapping_pairs(index, payload="province")
    return pairs.select(
        "a_start", "a_end", F.col("a_payload").alias("a_province"),
        "b_start", "b_end", F.col("b_payload").alias("b_province"),
    )


def province_hit_lines(log_lines: DataFrame, index: RangeIndex) -> DataFrame:
    """``line``: '(province,count)' text for every label."""
    return province_hits(log_lines, index).select(pair_line("province", "count").alias("line"))


LOG_VIEW = "access_log"
PROVINCE_FUNCTION = "ip_province"

# Hits per province in SQL, grouped by the lookup function's result.  Spark turns
# the function into a hash join, and the partial count leaves at most one row per
# label per task for the shuffle.
PROVINCE_HITS_STATEMENT = f"""
SELECT {PROVINCE_FUNCTION}(ip_num) AS province, COUNT(*) AS counts
FROM {LOG_VIEW}
GROUP BY {PROVINCE_FUNCTION}(ip_num)
ORDER BY counts DESC, province ASC
"""

DISTINCT_ADDRESS_LABELS_STATEMENT = f"""
SELECT ip_num, {PROVINCE_FUNCTION}(ip_num) AS province
FROM (SELECT DISTINCT ip_num FROM {LOG_VIEW})
"""


def register_log_and_function(
    spark: SparkSession, rule_lines: DataFrame, log_lines: DataFrame
) -> None:
    """Register the parsed log as a session view and the lookup as a SQL function."""
    register_range_function(spark, rule_index(rule_lines), name=PROVINCE_FUNCTION)
    with_ip_number(log_lines).createOrReplaceTempView(LOG_VIEW)


def province_hits_sql(spark: SparkSession, rule_lines: DataFrame, log_lines: DataFrame) -> DataFrame:
    """``province, counts`` answered by a SQL statement, most hits first."""
    register_log_and_function(spark, rule_lines, log_lines)
    return spark.sql(PROVINCE_HITS_STATEMENT)


def address_labels_sql(spark: SparkSession, rule_lines: DataFrame, log_lines: DataFrame) -> DataFrame:
    """``ip_num, province`` for each distinct log address (NULL included) via the SQL function."""
    register_log_and_function(spark, rule_lines, log_lines)
    return spark.sql(DISTINCT_ADDRESS_LABELS_STATEMENT)


# Jobs over a folder of Parquet tables holding the raw lines
# (``ip_rule_lines`` and ``access_log_lines``, one ``value`` per line).

RULE_TABLE = "ip_rule_lines"
LOG_TABLE = "access_log_lines"


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    from loglens.sources.tables import read_lines_table

    return read_lines_table(spark, folder, RULE_TABLE), read_lines_table(spark, folder, LOG_TABLE)


def located_lines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line with its address number and province label."""
    rules, log = _tables(spark, folder)
    return locate_lines(log, rule_index(rules))


def province_hits_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per province over the line tables."""
    rules, log = _tables(spark, folder)
    return province_hits(log, rule_index(rules))


def province_hits_sql_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per province through a session view, a SQL function and a SQL statement."""
    rules, log = _tables(spark, folder)
    return province_hits_sql(spark, rules, log)


def address_labels_sql_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL lookup function applied to every distinct log address."""
    rules, log = _tables(spark, folder)
    return address_labels_sql(spark, rules, log)


def province_hits_by_hour_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per hour and province over the line tables."""
    rules, log = _tables(spark, folder)
    return province_hits_by_hour(log, rule_index(rules))


def salted_province_hits_from_tables(spark: SparkSession, folder: str, salts: int = 4) -> DataFrame:
    """Hits per province through a salted two-stage count."""
    rules, log = _tables(spark, folder)
    return salted_province_hits(log, rule_index(rules), salts=salts)


def top_provinces_from_tables(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k labels with most hits."""
    rules, log = _tables(spark, folder)
    return top_provinces(log, rule_index(rules), k=k)


def top_client_addresses_from_tables(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k busiest client addresses with their labels."""
    rules, log = _tables(spark, folder)
    return top_client_addresses(log, rule_index(rules), k=k)


def unknown_address_hits_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per well-formed address outside every rule."""
    rules, log = _tables(spark, folder)
    return unknown_address_hits(log, rule_index(rules))


def address_lookup_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The containing rule of every distinct log address."""
    rules, log = _tables(spark, folder)
    return address_lookup(log, rule_index(rules))


def address_numbers_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct address text of the log with its number."""
    _, log = _tables(spark, folder)
    return address_numbers(log)


def rule_overlaps_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping rule pairs of the rule table."""
    rules, _ = _tables(spark, folder)
    return rule_overlaps(rules)


def rejected_rule_lines_from_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rule lines that cannot serve as rules."""
    from loglens.sources.rules import rejected_rule_lines

    rules, _ = _tables(spark, folder)
    return write_rejected(rejected_rule_lines(rules), output or scratch_path(spark, "rejected-rule-lines"))


def rejected_log_lines_from_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Log lines whose client address is missing or malformed."""
    from loglens.sources.access_log import rejected_log_lines

    _, log = _tables(spark, folder)
    return write_rejected(rejected_log_lines(log), output or scratch_path(spark, "rejected-log-lines"))
