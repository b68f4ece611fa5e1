import pytest

from loglens.sources.rules import parse_rules, rejected_rule_lines
from tests.conftest import lines_df

GOOD = "3.0.0.0|3.0.1.255|50331648|50332159|east|land|河谷|town||carrier|100|Land|LD|1.5|2.5"


def test_parse_sample_and_variants(spark):
    lines = [
        GOOD,
        GOOD,  # verbatim repeat counts once
        "x|y|5|9|c|d|São Paulo|e\r",
        "x|y|-7|-3|c|d|",
        "x|y|1|2|c|d",  # six fields
        "x|y| 1|2|c|d|p",
        "x|y|1a|2|c|d|p",
        "x|y|9|3|c|d|inverted",
        "x|y|1|99999999999999999999|c|d|p",
        "# comment",
        "",
        "x|y|0012|0013|c|d|p|",
    ]
    rules = {tuple(r) for r in parse_rules(lines_df(spark, lines)).collect()}
    assert rules == {
        (50331648, 50332159, "河谷"),
        (5, 9, "São Paulo"),
        (-7, -3, ""),
        (12, 13, "p"),
    }
    rejected = [r.value for r in rejected_rule_lines(lines_df(spark, lines)).collect()]
    assert sorted(rejected) == sorted(lines[4:11])


def test_strict_rules_stop_the_job(spark):
    with pytest.raises(Exception, match="malformed rule line"):
        parse_rules(lines_df(spark, [GOOD, "bad"]), strict=True).collect()
