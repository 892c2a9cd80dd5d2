"""Boundary and edge-case tests for the business rule functions."""

from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, explode, lit, upper

from tankbook.functions.amounts import fact_total, rounded_ratio
from tankbook.functions.calendar import classify_shift, time_of_day
from tankbook.functions.fuels import detect_fuel_type
from tankbook.functions.invoice_fields import parse_issue_time, parse_number
from tankbook.functions.invoice_xml import parse_invoice_xml
from tankbook.period import ALL_TIME, EMPTY_PERIOD, Period
from tests import plain_load
from tests.builders import day, dec

MAX_MEASURE = Decimal("999999999999.999999")
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def apply(spark, column_fn, inputs):
    """Apply a column function to each input and return a dict mapping inputs to results."""
    df = spark.range(1).select(explode(lit(list(inputs))).alias("text"))
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_parse_number(spark):
    valid = {
        None: 0,
        " +1.5E2 ": 150,
        "-.5": -0.5,
        "5.": 5,
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049": 0,
        "0" * 60 + "7." + "0" * 60: 7,
        "0e99": 0,
        "1e-999999999": 0,
        "999999999999.9999994": MAX_MEASURE,
    }
    invalid = [
        "",
        " ",
        ".",
        "12,50",
        "$310.00",
        "NaN",
        "Infinity",
        "1_0",
        "1d",
        "0x1",
        "١٢",
        "1\n",
    ]
    too_large = ["999999999999.9999995", "1e12", "1e2147483647", "1e99999999999"]
    expected = {text: dec(value) for text, value in valid.items()}
    expected |= dict.fromkeys(invalid + too_large)
    assert apply(spark, parse_number, expected) == expected


@few_examples
@given(st.lists(st.text("0019+-.eE ", max_size=8), min_size=100, max_size=200))
def test_parse_number_matches_python_reference(spark, texts):
    assert apply(spark, parse_number, texts) == {
        text: plain_load.number(text) for text in texts
    }


def test_parse_issue_time(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-06T23:59:59.5Z": datetime(2025, 1, 6, 23, 59, 59, 500000),
        "2025-01-06T06:00:00-06:00": datetime(2025, 1, 6, 6),
    }
    expected |= dict.fromkeys(
        [None, "", "2025", "2025-02-29", "0000-01-01", "06/01/2025 06:00"]
    )
    invalid_suffixes = [
        "Z",
        " ",
        "\n",
        "T06:00",
        "T24:00:00",
        "T23:59:60",
        "T06:00:00.1234567",
    ]
    expected |= dict.fromkeys(f"2025-01-06{suffix}" for suffix in invalid_suffixes)
    assert apply(spark, parse_issue_time, expected) == expected


def test_parse_invoice_xml_uses_declared_encoding_and_rejects_unsafe_entities(
    spark, tmp_path
):
    def build_xml(encoding, version):
        text = f'<?xml version="1.0" encoding="{encoding}"?><x Version="{version}"/>'
        return text.encode(encoding)

    # The last three documents are synthetic: one corrupted and two malicious (XXE, billion laughs).
    (tmp_path / "private").write_text("<fine/>")
    external_entity = f'<!ENTITY e SYSTEM "{tmp_path}/private">'
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(12)
    )
    expected = {
        build_xml("windows-1252", "€"): "€",
        build_xml("Shift_JIS", "軽油"): "軽油",
        build_xml("Shift_JIS", "") + b"\x81": None,
        f'<!DOCTYPE x [{external_entity}]><x Version="1">&e;</x>'.encode(): None,
        f'<!DOCTYPE x [<!ENTITY e0 "ha">{nested_entities}]><x Version="&e12;"/>'.encode(): None,
    }
    versions = apply(
        spark, lambda xml: parse_invoice_xml(xml)["root"]["Version"], expected
    )
    assert versions == expected


def test_fuel_type_follows_rule_precedence(spark):
    expected = {
        " magna ": "Regular",
        "Diesel lote 1987": "Regular",
        "Aceite premium": "Premium",
        "Diesel premium": "Premium",
        "gaſoil": "Diesel",
        "Diésel": None,
        "Gasolina 91": None,
        "": None,
    }
    assert (
        apply(spark, lambda text: detect_fuel_type(upper(text)), expected) == expected
    )


def test_custom_fuel_keywords_are_matched_literally(spark):
    keywords = {"Etanol": ["e.85 (mezcla)"], "Nothing": []}
    expected = {"LITRO E.85 (MEZCLA)": "Etanol", "EX85 MEZCLA": None}
    assert (
        apply(spark, lambda text: detect_fuel_type(text, keywords), expected)
        == expected
    )


def test_shifts_and_times_ignore_daylight_saving(spark):
    def to_timestamp_on_dst_date(text):
        return concat(lit("2025-03-09 "), text).cast("timestamp_ntz")

    shifts = {
        "02:30:00": "Nocturno",
        "05:59:59": "Nocturno",
        "06:00:00": "Matutino",
        "13:59:59": "Matutino",
        "14:00:00": "Vespertino",
        "21:59:59": "Vespertino",
        "22:00:00": "Nocturno",
    }
    assert (
        apply(
            spark, lambda text: classify_shift(to_timestamp_on_dst_date(text)), shifts
        )
        == shifts
    )
    times = apply(
        spark, lambda text: time_of_day(to_timestamp_on_dst_date(text)), shifts
    )
    assert list(times.values()) == list(times)


@few_examples
@given(
    st.lists(
        st.tuples(
            st.decimals(-MAX_MEASURE, MAX_MEASURE, places=6),
            st.decimals("0.01", 10**6, places=6),
        ),
        min_size=50,
    )
)
def test_rounded_ratio_rounds_once_with_ties_away_from_zero(spark, generated_pairs):
    tie_cases = [("1.005", 1), ("-1.005", 1), (1, 8), ("124999999.999999", 10**9)]
    pairs = generated_pairs + [
        (dec(numerator), dec(denominator)) for numerator, denominator in tie_cases
    ]
    df = spark.createDataFrame(pairs, "top decimal(28,6), bottom decimal(18,6)")
    ratios_df = df.select("*", rounded_ratio(df.top, df.bottom, 2))
    for numerator, denominator, ratio in ratios_df.collect():
        hundredths = int(
            abs(Fraction(numerator) / Fraction(denominator)) * 100 + Fraction(1, 2)
        )
        assert ratio == (Decimal(hundredths) / 100).copy_sign(numerator)


def test_fact_totals_are_exact_beyond_64_bits(spark):
    amounts = [MAX_MEASURE] * 40 + [dec("-0.000001"), dec("-7.9"), None]
    df = spark.createDataFrame(
        [(amount,) for amount in amounts], "amount decimal(18,6)"
    )
    sum_exprs = [
        fact_total("amount", condition) for condition in ("true", "amount < 0", "false")
    ]
    assert tuple(df.agg(*sum_exprs).first()) == (sum(amounts[:-1]), dec("-7.900001"), 0)


def test_periods_expand_to_whole_weeks():
    period = Period(day("2025-01-01"), day("2025-02-04"))
    assert period.whole_weeks() == Period(day("2024-12-30"), day("2025-02-09"))
    assert ALL_TIME.whole_weeks() == ALL_TIME
    assert EMPTY_PERIOD.whole_weeks().is_empty
    assert Period(day("2025-01-02"), day("2025-01-01")).whole_weeks().is_empty
