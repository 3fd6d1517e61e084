from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from beatlens.operators import cleaning, validation
from beatlens.operators.validation import Between, OneOf, ValidationError
from tests.support import make_df, rows, values


@pytest.fixture(params=["dictionary", "table"])
def labels(request):
    """Return a factory that builds a label mapping as either a dict or a lookup DataFrame."""
    if request.param == "dictionary":
        return dict
    return lambda mapping: make_df("old string, new string", mapping.items())


def test_normalize_columns():
    raw_df = make_df(
        "Type string, `Self-defined ethnicity` string, Junk int", [("ÄRREST", "X", 1)]
    )
    normalized_df = cleaning.normalize_columns(
        raw_df, lower=["kind"], drop=["junk"], rename={"type": "kind"}
    )
    assert normalized_df.columns == ["kind", "self_defined_ethnicity"]
    assert rows(normalized_df) == [("ärrest", "X")]


def test_classify_by_pattern_uses_first_match():
    paths_df = make_df(
        "path string", ["a/btp-metro", "a/metro", "a/METRO", "2021/x", None]
    )
    rules = {"btp": "transport", "metro": "city", r"^\d+/": "dated"}
    labelled_df = cleaning.classify_by_pattern(paths_df, "path", rules, "force")
    assert values(labelled_df, "force") == ["transport", "city", None, "dated", None]


def test_recode_maps_once_and_preserves_unmapped_values(labels):
    df = make_df("id int, label string", enumerate(["a", "b", "c", "z", None, "a"]))
    recoded_df = cleaning.recode(
        df, "label", labels({"a": "b", "b": "x", "c": "x"}), "unknown"
    )
    assert recoded_df.columns == df.columns
    assert values(recoded_df, "label", "id") == ["b", "x", "x", "z", "unknown", "b"]


def test_override_category_applies_rules_in_order():
    searches_df = make_df(
        "object string, power int", [("drugs", 60), ("drugs", 1), ("drugs", None)]
    )
    rules = [(F.col("power") == 60, "weapons"), (F.col("power") > 0, "other")]
    result_df = cleaning.override_category(searches_df, "object", rules)
    assert values(result_df, "object") == ["weapons", "other", "drugs"]


@pytest.mark.parametrize(("closed", "expected"), [("right", "aabc"), ("left", "abcc")])
def test_bin_boundaries(closed, expected):
    numbers_df = make_df("number double", [-9, 0, 1, 9, None, float("nan")])
    binned_df = cleaning.bin_values(numbers_df, "number", [0, 1], "abc", "band", closed)
    assert values(binned_df, "band") == [*expected, None, None]


def test_split_hierarchy():
    df = make_df("label string", ["Mixed/Multiple - White - Asian", "Unsplit", None])
    assert rows(
        cleaning.split_hierarchy(df, "label", ("group", "detail", "short"))
    ) == [
        ("Mixed/Multiple - White - Asian", "Mixed/Multiple", "White - Asian", "Mixed"),
        ("Unsplit", "Unsplit", None, "Unsplit"),
        (None, None, None, None),
    ]


def test_select_cohort_keeps_nulls_only_for_exclude_filters():
    people_df = make_df("sex string, age int", [("male", 9), ("other", 20), (None, 30)])

    def get_cohort_ages(**filters):
        return values(cleaning.select_cohort(people_df, **filters), "age", "age")

    assert get_cohort_ages(exclude={"sex": ["other"]}) == [9, 30]
    assert get_cohort_ages(
        include={"sex": ["male", "other"]}, between={"age": (10, 20)}
    ) == [20]
    assert get_cohort_ages(matching={"sex": "^ma"}) == [9]
    assert get_cohort_ages(not_null=["sex"]) == [9, 20]


def test_canonicalize_names(labels):
    names = [
        "City Oak North Station",
        "Gates 1",
        None,
        " Elm \t Park ",
        "Ash Station",
        "Yew North",
    ]
    canonical_df = cleaning.canonicalize_names(
        make_df("id int, name string", enumerate(names)),
        "name",
        "place",
        drop="^Gates ",
        strip=["^City ", " North$", " Station$"],
        aliases=labels({"Ash": "Yew", "Yew": "Never"}),
        overrides=labels({"Yew North": "Yew High St"}),
    )
    assert values(canonical_df, "place", "id") == [
        "Oak North",
        "Elm Park",
        "Yew",
        "Yew High St",
    ]


def test_unpivots_month_columns_to_dated_rows():
    wide_df = make_df(
        "ward string, x202112 int, x202201 int, x20221 int, x202213 int",
        [("w", 1, None)],
    )
    month_columns = cleaning.period_columns(wide_df, "x%Y%m")
    assert rows(
        cleaning.unpivot_periods(wide_df, ["ward"], month_columns, "month", "crimes")
    ) == [
        ("w", date(2021, 12, 1), 1),
        ("w", date(2022, 1, 1), None),
    ]


COLUMN_TYPES = {"kind": "string", "latitude": "double"}


@pytest.fixture
def records():
    cases = [
        ("a", 90.0),
        ("a", None),
        ("A", 91.0),
        ("A", 0.0),
        ("", float("nan")),
        (None, 0.0),
    ]
    return make_df("kind string, latitude double", cases)


@pytest.fixture
def rules(labels):
    return [
        OneOf("kind", labels({"a": "x"}), nullable=False),
        Between("latitude", -90, 90),
    ]


def test_validation_report(records, rules):
    assert rows(validation.validate(records, COLUMN_TYPES, rules)) == [
        ("kind", 6, 4, 2, False),
        ("latitude", 6, 2, 2, False),
    ]
    assert rows(
        validation.validate(records.limit(0), COLUMN_TYPES, rules, strict=True)
    ) == [
        ("kind", 0, 0, 0, True),
        ("latitude", 0, 0, 0, True),
    ]
    with pytest.raises(ValidationError, match="'latitude': 2"):
        validation.validate(records, COLUMN_TYPES, rules, strict=True)


def test_filters_invalid_rows_and_reports_failed_rules(records, rules):
    assert rows(validation.filter_valid(records, rules)) == [("a", 90.0), ("a", None)]
    failures = rows(validation.with_failed_rules(records, rules), "failed_rules")
    assert failures == [(["kind"],)] * 2 + [(["kind", "latitude"],)] * 2 + [(None,)] * 2


@pytest.mark.parametrize(
    "schema",
    [
        "kind string",
        "kind string, latitude string",
        "kind string, latitude double, extra int",
    ],
)
def test_rejects_mismatched_schemas(schema):
    with pytest.raises(ValidationError):
        validation.check_schema(make_df(schema, []), COLUMN_TYPES)


def test_duplicate_lookup_keys_do_not_cause_join_fan_out():
    events_df = make_df("kind string", ["a", "b"])
    duplicate_rows = [("a", "x"), ("a", "x")]
    result_df = cleaning.look_up(
        events_df, "kind", make_df("old string, new string", duplicate_rows), "label"
    )
    assert rows(result_df) == [("a", "x"), ("b", None)]
    conflicting_df = make_df("old string, new string", [*duplicate_rows, ("a", "y")])
    with pytest.raises(PySparkException, match="several labels are given for a"):
        cleaning.look_up(events_df, "kind", conflicting_df, "label").collect()
