"""People records: parse, validate, render and sort by swappable multi-key rules.

Sorting is a global, range-partitioned ``orderBy``; ties on the rule's keys
are broken by name where a repeatable order matters (top-k, file output).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.records import person_text
from loglens.operators.ordering import BY_FV_DESC_AGE_ASC, Rule, sort_by, sort_columns, top_k
from loglens.session import scratch_path
from loglens.sinks.text import read_back_in_order, write_in_order, write_rejected
from loglens.sources.people import parse_people, rejected_people_lines
from loglens.sources.tables import read_lines_table

PEOPLE_TABLE = "people_lines"


def with_text(people: DataFrame) -> DataFrame:
    """Add ``text``: 'name: N, age: A, fv: F' with NULL written as 'null'."""
    return people.select("*", person_text("name", "age", "fv").alias("text"))


def sort_self_ordered(people: DataFrame) -> DataFrame:
    """``name, age, fv, text`` in the record's own order: fv descending, age ascending."""
    return sort_by(with_text(people), BY_FV_DESC_AGE_ASC)


def sort_by_derived_key(people: DataFrame, key: list[Column] | None = None) -> DataFrame:
    """Sort by key expressions computed from part of the row; the key is not output."""
    from loglens.operators.ordering import TIE_BREAK, with_tie_break

    key = key if key is not None else [F.col("fv").desc_nulls_last(), F.col("age").asc_nulls_last()]
    return with_tie_break(people).orderBy(*key, F.col(TIE_BREAK)).select("name", "age", "fv")


def sort_by_rule(people: DataFrame, rule: Rule = BY_FV_DESC_AGE_ASC) -> DataFrame:
    """Sort by a rule defined apart from the data; pass another rule to reorder."""
    return sort_by(people, rule).select("name", "age", "fv")


def first_people(people: DataFrame, k: int = 20, rule: Rule = BY_FV_DESC_AGE_ASC) -> DataFrame:
    """``rank, name, age, fv``: the first k people under ``rule``, ties by name."""
    return top_k(people, (*rule, ("name", "asc")), k).select("rank", "name", "age", "fv")


def sorted_people_to_files(
    spark: SparkSession, people: DataFrame, path: str, rule: Rule = BY_FV_DESC_AGE_ASC
) -> DataFrame:
    """Write rendered records in rule order (ties by name) as text files whose names keep the order.

    Returns ``pos, text``: the files' lines read back in file order.
    """
    from loglens.operators.ordering import TIE_BREAK, with_tie_break

    order = [*sort_columns((*rule, ("name", "asc"))), F.col(TIE_BREAK)]
    rows = with_tie_break(with_text(people)).select("text", "fv", "age", "name", TIE_BREAK)
    write_in_order(rows, path, order=order)
    return read_back_in_order(spark, path, name="text")


# Jobs over a folder of Parquet tables holding ``people_lines``.


def _people_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines_table(spark, folder, PEOPLE_TABLE)


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return parse_people(_people_lines(spark, folder))


def delimited_columns_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """People lines parsed into typed ``name, age, fv``."""
    return _people(spark, folder)


def record_texts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every people record rendered as text."""
    return with_text(_people(spark, folder)).select("text")


def rejected_people_from_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """People lines without a name, an integer age and an integer fv."""
    rejected = rejected_people_lines(_people_lines(spark, folder))
    return write_rejected(rejected, output or scratch_path(spark, "rejected-people"))


def sort_self_ordered_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """People with their text, fv descending then age ascending."""
    return sort_self_ordered(_people(spark, folder))


def sort_by_derived_key_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """People sorted by a key derived from fv and age."""
    return sort_by_derived_key(_people(spark, folder))


def sort_by_rule_from_tables(spark: SparkSession, folder: str, rule: Rule = BY_FV_DESC_AGE_ASC) -> DataFrame:
    """People sorted by an ordering rule passed in (default fv desc, age asc)."""
    return sort_by_rule(_people(spark, folder), rule)


def first_people_from_tables(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The first k people under the default rule, ranked."""
    return first_people(_people(spark, folder), k)


def sorted_people_to_files_from_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rendered people in default order as text files, read back with positions."""
    return sorted_people_to_files(spark, _people(spark, folder), output or scratch_path(spark, "people-sorted"))
