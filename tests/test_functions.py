from datetime import date

from pyspark.sql import functions as F

from copaylake.functions import money, spelling, times
from tests.support.feeds import at, collect_sorted_rows, table


def test_parse_timestamp_normalizes_supported_formats(spark):
    valid_strings = [
        "2025-03-04T15:06:07Z",
        "2025-03-04 15:06:07",
        "2025-03-04T15:06:07.000",
        "2025-03-04T10:06:07-05:00",
        "2025-03-05 00:06:07+0900",
    ]
    parsed_df = table(spark, "text string", [(text,) for text in valid_strings]).select(
        times.parse_timestamp(F.col("text"))
    )
    assert collect_sorted_rows(parsed_df) == [(at("2025-03-04T15:06:07"),)] * len(
        valid_strings
    )


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    # Synthetic, intentionally malformed values.
    invalid_strings = [
        None,
        "",
        "now",
        "2025",
        "12:00:00",
        "2025-02-29T00:00:00Z",
        "2025-03-04T24:00:00",
        "0000-00-00 00:00:00",
    ]
    parsed_df = table(
        spark, "text string", [(text,) for text in invalid_strings]
    ).select(times.parse_timestamp(F.col("text")))
    assert collect_sorted_rows(parsed_df) == [(None,)] * len(invalid_strings)


def test_date_parts_use_utc_before_and_after_epoch(spark):
    timestamps_df = table(
        spark,
        "time timestamp",
        [(at("1969-12-31T23:59:59.999999"),), (at("2025-01-31T23:30"),)],
    )
    date_parts_df = timestamps_df.select(
        times.utc_date("time"), times.utc_month("time"), times.utc_hour("time")
    )
    assert collect_sorted_rows(date_parts_df) == [
        (date(1969, 12, 31), date(1969, 12, 1), 23),
        (date(2025, 1, 31), date(2025, 1, 1), 23),
    ]


def test_money_aggregates_are_exact(spark):
    amounts_df = table(
        spark, "amount double", [(0.1,), (0.2,), (None,)] * 1000
    ).repartition(7)
    assert collect_sorted_rows(
        amounts_df.agg(money.sum_amounts("amount"), money.mean("amount"))
    ) == [(300.0, 0.15)]


def test_null_amounts_have_zero_sum_and_null_mean(spark):
    amounts_df = table(spark, "amount double", [(None,)])
    assert collect_sorted_rows(
        amounts_df.agg(money.sum_amounts("amount"), money.mean("amount"))
    ) == [(0.0, None)]


def test_fractional_cents_are_summed_before_rounding(spark):
    amounts_df = table(spark, "amount double", [(0.004,)] * 3)
    assert collect_sorted_rows(
        amounts_df.agg(money.sum_amounts("amount"), F.round(money.mean("amount"), 9))
    ) == [(0.01, 0.004)]


def test_normalizes_unambiguous_ndcs_to_5_4_2_format(spark):
    # Synthetic NDCs.
    equivalent_codes = [
        "01234-0567-08",
        "01234056708",
        "1234-0567-08",
        "01234-567-08",
        " 01234-0567-8 ",
    ]
    unrecognized_codes = [
        "1234056708",
        "1234-567-8",
        "ABCDE056708",
        "01234-0567-089",
        None,
    ]
    codes_df = table(
        spark,
        "code string",
        [(code,) for code in [*equivalent_codes, *unrecognized_codes, " "]],
    )
    assert dict(
        collect_sorted_rows(codes_df.select("code", spelling.normalize_ndc("code")))
    ) == {
        **dict.fromkeys(equivalent_codes, "01234-0567-08"),
        **{code: code for code in unrecognized_codes},
        " ": None,
    }
