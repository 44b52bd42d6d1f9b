"""Tests for parsing durations, counters, publish times, text and JSON."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from channelmill import schemas
from channelmill.functions import durations, numbers, text, times
from channelmill.functions.json_text import with_parsed_json
from tests.comparing import collect_rows
from tests.samples import table

VALUE_COLUMN = "value"


def evaluate_expressions(spark, inputs, *expressions) -> dict:
    """Map each input string to its expression result, or to a tuple of results for multiple expressions."""
    rows = collect_rows(
        table(spark, "value string", [(value,) for value in inputs]).select(
            VALUE_COLUMN, *expressions
        )
    )
    return {row[0]: row[1] if len(expressions) == 1 else row[1:] for row in rows}


def test_duration_parsing_does_not_normalize_units_and_ignores_trailing_text(spark):
    expected = {
        "PT1H2M3S": ("01:02:03", 3723),
        "PT2H": ("02:00:00", 7200),
        "PT45S": ("00:00:45", 45),
        "PT1H5S": ("01:00:05", 3605),
        "PT": ("00:00:00", 0),
        "PT90M": ("00:90:00", 5400),
        "PT100H": ("100:00:00", 360000),
        "PT0010S": ("00:00:10", 10),
        "PT1.5S": ("00:00:00", 0),
        "PT1M1.5S": ("00:01:00", 60),
        "PT5S3M": ("00:00:05", 5),
        f"PT{'9' * 20}H": (f"{'9' * 20}:00:00", None),
    } | dict.fromkeys(["P0D", "P1DT2H", "xPT5S", "pt5s", "", None], (None, None))
    value = F.col(VALUE_COLUMN)
    assert (
        evaluate_expressions(
            spark,
            expected,
            durations.format_duration(value),
            durations.duration_seconds(value),
        )
        == expected
    )


def test_counter_accepts_only_one_to_eighteen_ascii_digits(spark):
    expected = {
        "0": (0, False),
        "007": (7, False),
        "9" * 18: (10**18 - 1, False),
        None: (None, False),
    }
    expected |= dict.fromkeys(
        ["", "-1", "+1", " 1", "1\n", "1,204", "1.0", "٣", "1" * 19], (None, True)
    )
    value = F.col(VALUE_COLUMN)
    assert (
        evaluate_expressions(
            spark, expected, numbers.counter(value), numbers.is_invalid_counter(value)
        )
        == expected
    )


def test_mean_minutes_rounds_half_away_from_zero(spark):
    cases = [
        (51, 10, 0.09),
        (-51, 10, -0.09),
        (50, 10, 0.08),
        (0, 3, 0.0),
        (4800, 4, 20.0),
        (None, 0, None),
    ]
    totals_df = table(spark, "seconds bigint, videos bigint, expected double", cases)
    assert (
        collect_rows(
            totals_df.select(
                "seconds",
                "videos",
                numbers.mean_minutes(totals_df.seconds, totals_df.videos),
            )
        )
        == cases
    )


def test_parses_only_valid_utc_timestamps(spark):
    expected = {
        "2023-01-01T00:00:00Z": (datetime(2023, 1, 1), True),
        "2022-12-31T23:59:59.999999Z": (
            datetime(2022, 12, 31, 23, 59, 59, 999999),
            False,
        ),
        "2024-02-29T10:00:00.5Z": (datetime(2024, 2, 29, 10, 0, 0, 500000), False),
    }
    invalid_timestamps = [
        "",
        "2023-02-29T10:00:00Z",
        "0000-00-00T00:00:00Z",
        "2023-01-01T24:00:00Z",
        "2023-01-01T00:00:00",
    ]
    expected |= dict.fromkeys(invalid_timestamps, (None, False))
    assert (
        evaluate_expressions(
            spark,
            expected,
            times.parse_publish_time(VALUE_COLUMN),
            times.published_in(VALUE_COLUMN, 2023),
        )
        == expected
    )


def test_time_arithmetic_ignores_session_time_zone_dst(spark):
    timestamp = times.parse_publish_time(VALUE_COLUMN)
    midnight = times.timestamp_lit(
        datetime(2023, 3, 12, 1, tzinfo=timezone(timedelta(hours=1)))
    )
    expected = {
        "2023-03-12T02:15:00Z": (datetime(2023, 3, 12, 2), 2.25 / 24),
        "2023-03-13T00:00:00Z": (datetime(2023, 3, 13), 1.0),
    }
    assert (
        evaluate_expressions(
            spark,
            expected,
            times.floor_time(timestamp, times.HOUR),
            times.days_between(midnight, timestamp),
        )
        == expected
    )


def test_floor_time_rounds_pre_epoch_timestamps_down(spark):
    expected = {"1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23)}
    assert (
        evaluate_expressions(
            spark,
            expected,
            times.floor_time(times.parse_publish_time(VALUE_COLUMN), times.HOUR),
        )
        == expected
    )


def test_tokenization_preserves_unicode_marks_and_digits(spark):
    expected = {
        "Don't BAKE_2 cafe\u0301!": ("don", "t", "bake", "2", "cafe\u0301"),
        "हिन्दी": ("हिन्दी",),
        None: (),
    }
    assert (
        evaluate_expressions(spark, expected, text.words(F.col(VALUE_COLUMN)))
        == expected
    )


def test_hashtags_match_only_at_start_or_after_whitespace(spark):
    expected = {
        "#A #a\t#b_1,#c x#d ##e\n#É\N{NO-BREAK SPACE}#f": ("a", "b_1", "é"),
        "#": (),
        None: (),
    }
    assert (
        evaluate_expressions(
            spark, expected, text.extract_hashtags(F.col(VALUE_COLUMN))
        )
        == expected
    )


def test_extracts_full_channel_ids_from_links(spark):
    expected = {
        "/channel/UC-a_1?x /channel/UC-a_1 /Channel/UCb /channel/channel/UCc": (
            "UC-a_1",
            "channel",
            "UCc",
        )
    }
    assert (
        evaluate_expressions(
            spark, expected, text.extract_linked_channel_ids(F.col(VALUE_COLUMN))
        )
        == expected
    )


def test_json_must_be_exactly_one_object(spark):
    # The malformed inputs are synthetic.
    malformed_inputs = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}{"n": 2}',
        '{"n": 1},{"n": 2}',
        '[{"n": 1}]',
        "{'n': 1}",
        "",
        None,
    ]
    input_df = table(
        spark,
        "text string",
        [(value,) for value in [' {"n": 1}\n', '{"n": [], "m": 2}', *malformed_inputs]],
    )
    schema = schemas.make_struct(n=schemas.INT, m=schemas.TEXT)
    strict_df, lenient_df = (
        with_parsed_json(input_df, "text", schema, allow_mistyped)
        .select("parsed")
        .dropna()
        for allow_mistyped in (False, True)
    )
    assert collect_rows(strict_df) == [((1, None),)]
    assert collect_rows(lenient_df) == [((1, None),), ((None, "2"),)]


def test_json_parsing_rejects_input_that_closes_the_wrapper(spark):
    inputs = [
        '{"a": "b"}],"x":[1',
        '{"a": "b"},{}],"x":[1',
        '{"a": "b"},{}],"ended":true}',
        '{"a": "b"}',
    ]
    for allow_mistyped in (False, True):
        input_df = table(spark, "value string", [(value,) for value in inputs])
        parsed_df = with_parsed_json(
            input_df, VALUE_COLUMN, schemas.make_struct(a=schemas.TEXT), allow_mistyped
        )
        assert collect_rows(parsed_df.filter("parsed IS NOT NULL")) == [
            (inputs[-1], ("b",))
        ]


def test_token_lowercasing_is_independent_of_following_text(spark):
    assert evaluate_expressions(
        spark, ["ΟΔΟΣ.ΝΕΑ ΟΔΟΣ"], text.words(F.col(VALUE_COLUMN))
    ) == {"ΟΔΟΣ.ΝΕΑ ΟΔΟΣ": ("οδος", "νεα", "οδος")}
