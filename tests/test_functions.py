import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col

from lendmart.functions import dates, numbers, text
from lendmart.functions.aggregates import correlation, mean
from lendmart.functions.sql import quote_identifier, literal

HIGH_PRECISION_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Return a helper that checks a column function against (*inputs, expected) cases, with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_cases(function, schema, cases):
        input_df = session.createDataFrame([case[:-1] for case in cases], schema)
        results = input_df.select(function(*map(col, input_df.columns))).collect()
        assert [(*case[:-1], row[0]) for case, row in zip(cases, results)] == cases

    return assert_cases


def test_to_decimal_parses_strictly(check):
    valid = {
        " 7 ": "7",
        "1e3": "1000",
        "5.": "5",
        "-.5": "-0.5",
        "+1E-2": "0.01",
        "0.00000000005": "1e-10",
    }
    valid |= {
        "-0.00000000005": "-1e-10",
        "0e99": "0",
        "1e-999999999": "0",
        "1e27": "1e27",
        "1e+00000002": "100",
    }
    invalid = [
        "",
        " ",
        "np",
        "NaN",
        "Infinity",
        "12d",
        "1,234",
        "−1",
        "\t7",
        "7\n",
        "１２",
        ".",
        "1e",
        "1e29",
        None,
    ]
    invalid += [
        "1e999999999999",
        "9" * 28 + ".99999999995",
        "-",
        "..",
        "1.2.3",
        "--1",
        "1-",
        "-.",
    ]
    cases = [(source, Decimal(value)) for source, value in valid.items()] + [
        (source, None) for source in invalid
    ]
    check(numbers.to_decimal, "text string", cases)


def test_to_int_rounds_half_away_from_zero(check):
    cases = [
        ("2.5", 3),
        ("-2.5", -3),
        ("03", 3),
        ("2e3", 2000),
        ("2147483647", 2**31 - 1),
        ("2147483648", None),
    ]
    check(
        numbers.to_int,
        "text string",
        [*cases, ("", None), (" 12 ", 12), ("12\t", None), ("Q1", None)],
    )


def test_to_double_returns_null_for_non_finite_or_invalid_input(check):
    cases = [
        ("1.5", 1.5),
        ("1e999", None),
        ("-1e999", None),
        ("1d", None),
        ("NaN", None),
        ("0x1p3", None),
    ]
    check(numbers.to_double, "text string", cases)


def test_rounded_quotient_avoids_double_rounding(check):
    rng = random.Random(1)
    pairs = [
        (rng.randint(-30, 30), Decimal(rng.randint(1, 10**9)).scaleb(-6))
        for _ in range(300)
    ]
    pairs += [
        (1, Decimal("20000000000")),
        (-1, Decimal("20000000000")),
        (1, Decimal("20000000000.000001")),
    ]
    cases = [
        (
            n,
            d,
            HIGH_PRECISION_CONTEXT.quantize(
                HIGH_PRECISION_CONTEXT.divide(n, d), Decimal("1e-10")
            ),
        )
        for n, d in pairs
    ]
    check(
        lambda n, d: numbers.rounded_quotient(n, d, scale=10),
        "n bigint, d decimal(28,6)",
        cases,
    )


def test_exact_product_preserves_precision(check):
    rng = random.Random(2)
    totals = [
        Decimal(rng.randint(-(10**digits), 10**digits)).scaleb(-2)
        for digits in range(1, 27)
    ]
    cases = [
        (total, rate, HIGH_PRECISION_CONTEXT.multiply(total, rate))
        for total in totals
        for rate in [Decimal("1.3333333337")]
    ]
    check(
        numbers.exact_product,
        "total decimal(28,2), rate decimal(18,10)",
        [*cases, (None, Decimal(1), None)],
    )


def test_percentage_differs_is_false_at_tolerance_boundary(check):
    inputs = [
        ("5.1", "70", "66.5"),
        ("5.1000000001", "70", "66.5"),
        ("4.9", "0.7", "0.665"),
        ("7", "1e27", "9e26"),
    ]
    cases = [
        (
            *map(Decimal, (r, b, e)),
            abs(100 * (1 - Fraction(e) / Fraction(b)) - Fraction(r)) > Fraction("0.1"),
        )
        for r, b, e in inputs
    ]
    assert [case[-1] for case in cases] == [False, True, False, True]
    check(
        lambda rate, base, remainder: numbers.percentage_differs(
            rate, base, remainder, base, by=Decimal("0.1")
        ),
        "rate decimal(38,10), base decimal(38,10), rest decimal(38,10)",
        cases,
    )


def test_periods_are_parsed_by_frequency(check):
    cases = [
        ("A", "2019", [2019, None]),
        ("M", "2019-03", [2019, 3]),
        ("M", "2019-13-01", [2019, 13]),
        ("M", "2019", [2019, None]),
        ("Q", "2019-Q1", [None, None]),
        ("A", "2019-20", [None, None]),
        ("m", "2019-03", [None, None]),
    ]
    check(
        lambda f, p: array(dates.period_year(f, p), dates.period_month(f, p)),
        "f string, p string",
        cases,
    )


def test_strict_month_index_requires_valid_year_and_month(check):
    valid = [("2015-03", 2015 * 12 + 2), ("0001-01", 12), ("9999-12", 9999 * 12 + 11)]
    invalid = [
        "2015-13",
        "2015-00",
        "0000-01",
        "2015-3",
        "2015/03",
        " 2015-03",
        "2015-03\n",
        "201-503",
        "-015-03",
    ]
    invalid += ["2015-0-", "2015--3", "+015-03", "2015-03-01", "２015-03", "", None]
    check(
        dates.strict_month_index,
        "period string",
        valid + [(period, None) for period in invalid],
    )


def test_month_from_parts_rolls_over_into_adjacent_years(check):
    cases = [
        (2015, 13, date(2016, 1, 1)),
        (2015, 0, date(2014, 12, 1)),
        (1, 1, date(1, 1, 1)),
        (1, 0, None),
    ]
    check(
        dates.month_from_parts,
        "y int, m int",
        [*cases, (9999, 13, None), (2**31 - 1, 1, None), (None, 1, None)],
    )


def test_parse_cell_date(check):
    cases = [
        ("number", "41641.75", date(2014, 1, 2)),
        ("number", "-0.5", date(1899, 12, 29)),
        ("number", "20140102", None),
        ("text", "41641", None),
        ("text", "02-JAN-2014", date(2014, 1, 2)),
        ("text", "2 sep 2014", date(2014, 9, 2)),
        ("text", "03/02/2014", date(2014, 2, 3)),
        ("text", "2/13/2014", date(2014, 2, 13)),
        ("text", "2-13-2014", None),
        ("text", "31/02/2014", None),
        ("text", "2 January 2014", None),
        ("date", "2014-01-02T23:59:59", date(2014, 1, 2)),
        ("text", "2014-01-02 was a holiday", None),
        ("text", "1678-01-01", date(1678, 1, 1)),
        ("text", "1677-12-31", None),
        ("text", "2261-12-31", date(2261, 12, 31)),
        ("text", "2262-01-01", None),
        ("bool", "true", None),
    ]
    check(dates.parse_cell_date, "kind string, text string", cases)


def test_column_names_are_sanitized_and_deduplicated(check):
    cases = [
        (
            ["MEASURE", "Measure", " Time Period ", "2016 ASGS", "%", ""],
            ["measure", "measure_2", "time_period", "col_2016_asgs", "col", "col_2"],
        ),
        (["a", "a", "a_2"], ["a", "a_2", "a_2_2"]),
        (["a_2", "a", "a", "Région"], ["a_2", "a", "a_3", "r_gion"]),
    ]
    check(text.column_names, "headings array<string>", cases)


def test_strip_removes_all_leading_and_trailing_whitespace(check):
    check(
        text.strip,
        "text string",
        [("\t a b\xa0\r\n", "a b"), (" ", ""), ("é", "é"), (None, None)],
    )


def test_sql_identifiers_and_literals_are_escaped(spark):
    unescaped = "it's a `b`.\\n"
    assert spark.sql(
        f"SELECT {literal(unescaped)} AS {quote_identifier(unescaped)}"
    ).first().asDict() == {unescaped: unescaped}


def test_aggregates_handle_large_decimals_and_zero_variance(spark):
    large_value = Decimal("9e27")
    df = spark.createDataFrame(
        [(large_value, 0.1, float(n)) for n in range(30)],
        "big decimal(38,10), flat double, x double",
    )
    assert tuple(df.agg(mean(df.big), correlation(df.flat, df.x)).first()) == (
        pytest.approx(9e27),
        None,
    )
