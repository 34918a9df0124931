"""Key rules on hand-written tokens placed in field 0."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.functions import keys
from landfall.operators import cleaning

# token, kept by 32-bit, 64-bit, unbounded rules
TOKENS = [
    ("42", True, True, True), ("+42", True, True, True), ("-42", True, True, True),
    ("007", True, True, True), ("-0", True, True, True), ("2147483647", True, True, True),
    ("-2147483648", True, True, True), ("0000000000000000000000000000001", True, True, True),
    ("٤٢", True, True, True), ("４２", True, True, True),
    ("2147483648", False, True, True), ("-2147483649", False, True, True),
    ("9223372036854775807", False, True, True), ("-9223372036854775808", False, True, True),
    ("9223372036854775808", False, False, True), ("-9223372036854775809", False, False, True),
    ("9" * 40, False, False, True),
    (" 42", False, False, True), ("42 ", False, False, True), ("\t42", False, False, True),
    ("\xa042", False, False, True),
    ("4.0", False, False, False), ("1e3", False, False, False), ("0x1F", False, False, False),
    ("1_000", False, False, False), ("42L", False, False, False), ('"42"', False, False, False),
    ("abc", False, False, False), ("+", False, False, False), ("-", False, False, False),
    ("", False, False, False),
]


def test_key_tokens(spark):
    rows = [(t + ",rest", a, b, c) for t, a, b, c in TOKENS]
    df = spark.createDataFrame(rows, "value string, e32 boolean, e64 boolean, eub boolean")
    got = df.select(
        "value", "e32", "e64", "eub",
        keys.key_rule("int32").alias("k32"), keys.key_rule("int64").alias("k64"),
        keys.key_rule("unbounded").alias("kub"),
    ).collect()
    for r in got:
        assert (r.k32, r.k64, r.kub) == (r.e32, r.e64, r.eub), r.value


@pytest.mark.parametrize("line", ["", ",,,", ",", None])
def test_blank_comma_and_null_lines_dropped(spark, line):
    df = spark.createDataFrame([(line,)], "value string")
    r = df.select(*[keys.key_rule(k).alias(k) for k in keys.KINDS]).first()
    assert (r.int32, r.int64, r.unbounded) == (False, False, False)


def test_parse_int64_values(spark):
    df = spark.createDataFrame([("007",), ("+7",), ("７",), ("٧",), (" 7",), ("7.0",), ("1_000",),
                                ("9223372036854775808",), ("-0",)], "k string")
    got = [r[0] for r in df.select(keys.parse_int64("k")).collect()]
    assert got == [7, 7, 7, 7, None, None, None, None, 0]


def test_reject_reasons(spark):
    values = ["", ",a", "Record_ID,x", " 5,x", "99999999999999999999,x", "abc,x", "5,x"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.reason for r in df.select(keys.reject_reason("value").alias("reason")).collect()]
    assert got == ["empty_line", "empty_key", "header", "whitespace", "overflow", "not_integer", None]


def test_rules_work_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("1e3,x",), ("12,x",)], "value string")
        assert [r[0] for r in df.select(keys.key_rule("int64")).collect()] == [False, True]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


keys_text = st.one_of(
    st.from_regex(r"\A[ +\-]?[0-9]{1,25}[ ]?\Z", fullmatch=True),
    st.text(alphabet="0123456789+-_ .eE\t٤１,", max_size=22),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(keys_text, min_size=1, max_size=20))
def test_rule_nesting_and_idempotence(spark, tokens):
    df = spark.createDataFrame([(t + ",x",) for t in tokens], "value string")
    flags = df.select("value", keys.key_rule("int32").alias("a"), keys.key_rule("int64").alias("b"),
                      keys.key_rule("unbounded").alias("c")).collect()
    for r in flags:
        assert (not r.a or r.b) and (not r.b or r.c), r.value
    once = cleaning.keep_lines(df, "int64")
    twice = cleaning.keep_lines(once, "int64")
    assert sorted(r.value for r in once.collect()) == sorted(r.value for r in twice.collect())


def test_translation_only_touches_non_ascii(spark):
    df = spark.createDataFrame([("12",), ("١٢",), ("x\U0001d7d8",)], "k string")
    assert [r[0] for r in df.select(keys.ascii_digits(F.col("k"))).collect()] == ["12", "12", "x0"]


def test_rule_changes_by_file_against_token_table(spark):
    # two files: every token in a.txt, plus a null and a comma-only line in b.txt
    rows = [("a.txt", t + ",rest") for t, *_ in TOKENS] + [("b.txt", None), ("b.txt", ",,,"), ("b.txt", "5,x")]
    df = spark.createDataFrame(rows, "path string, value string").repartition(3)
    got = {r.path: r for r in cleaning.rule_changes_by_file(df).collect()}
    gained64 = sorted(t for t, a, b, _ in TOKENS if b and not a)
    gained_unb = sorted(t for t, _, b, c in TOKENS if c and not b)
    a = got["a.txt"]
    assert a.lines_read == len(TOKENS)
    assert (a.kept_int32, a.kept_int64, a.kept_unbounded) == (
        sum(t[1] for t in TOKENS), sum(t[2] for t in TOKENS), sum(t[3] for t in TOKENS))
    assert (a.gained_by_int64, a.gained_by_unbounded) == (len(gained64), len(gained_unb))
    assert a.example_int64_key == min(gained64, key=lambda s: s.encode())
    assert a.example_unbounded_key == min(gained_unb, key=lambda s: s.encode())
    b = got["b.txt"]
    assert (b.lines_read, b.kept_int32, b.kept_int64, b.kept_unbounded) == (3, 1, 1, 1)
    assert (b.gained_by_int64, b.gained_by_unbounded, b.example_int64_key) == (0, 0, None)


def test_digits_of_newer_scripts_pass_the_wider_rules(spark):
    """Kawi digits are younger than the character tables of some regular expression engines."""
    row = spark.createDataFrame([("\U00011f51\U00011f52,a",)], "value string").select(
        keys.key_rule("int64").alias("a"), keys.key_rule("unbounded").alias("b")).first()
    assert row.a and row.b
