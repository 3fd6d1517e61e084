from beatlens.functions import text
from beatlens.functions.columns import is_one_of
from tests.support import make_df, utc, values


def assert_function_outputs(function, cases: dict, data_type: str = "string") -> None:
    actual = values(make_df(f"value {data_type}", list(cases)), function("value"))
    assert dict(zip(cases, actual)) == cases


def test_parse_timestamp_defaults_to_utc_without_offset():
    assert_function_outputs(
        text.parse_timestamp,
        {
            "2021-07-04T18:05:00": utc("2021-07-04T18:05"),
            "2021-07-04T18:05:00Z": utc("2021-07-04T18:05"),
            "2021-07-04T00:05:00+01:00": utc("2021-07-03T23:05"),
            "2021-02-30T10:00:00": None,
            "2021-07-04T25:00:00": None,
            "2021-07-04": None,
            "04/07/2021 18:05": None,
            "2021-07-04T18:05:00\n": None,
            None: None,
        },
    )


def test_parse_decimal_accepts_only_plain_decimals():
    cases = {
        "52.5": 52.5,
        "-0.25": -0.25,
        "+3": 3.0,
        "1e3": None,
        "NaN": None,
        "52,5": None,
    }
    assert_function_outputs(text.parse_decimal, cases | {"1d": None, "": None})


def test_parse_count_truncates_decimals_and_nulls_invalid_values():
    cases = {" 12 ": 12, "12.6": 12, "-3.9": -3, "1,234": None, "12*": None, "-": None}
    assert_function_outputs(text.parse_count, cases | {"1234567890": None, None: None})


def test_missing_value_markers_become_null():
    assert_function_outputs(
        text.null_if_missing, {" NA ": None, "  ": None, "na": "na", "\tx ": "\tx"}
    )


def test_only_the_first_match_is_removed():
    assert_function_outputs(
        lambda value: text.remove_first(value, "a|b"),
        {"xbab": "xab", "x\nab": "x\nb", "": ""},
    )


def test_squish_and_leading_letters():
    assert_function_outputs(text.squish, {" a \t\n b ": "a b"})
    assert_function_outputs(
        text.leading_letters,
        {"Mixed/Multiple - x": "Mixed", "Éire x": "Éire", "1a": ""},
    )


def test_ordinals():
    cases = {1: "1st", 2: "2nd", 3: "3rd", 4: "4th", 11: "11th", 13: "13th", 22: "22nd"}
    assert_function_outputs(text.ordinal, cases | {112: "112th"}, "int")


def test_format_word_list():
    df = make_df("words array<string>", [[], ["a"], ["a", "b"], ["a", "b", "c"]])
    assert values(df, text.format_word_list("words")) == [
        "",
        "a",
        "a and b",
        "a, b and c",
    ]


def test_is_one_of_matches_sql_special_characters_literally():
    # Synthetic labels that would break or alter a SQL expression without proper escaping.
    labels = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "') OR ('1'='1",
        "a\nb",
        "\\u0041",
        "😀",
        "",
    ]
    actual = values(
        make_df("label string", [*labels, "A", None]), is_one_of("label", labels)
    )
    assert actual == [True] * len(labels) + [False, None]
