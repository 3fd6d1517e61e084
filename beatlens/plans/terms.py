"""Domain constants and label mappings used to describe searches in reports."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame

from beatlens.functions.text import leading_letters
from beatlens.operators.validation import ValidationError

CITYWIDE = "Citywide"
ALL = "all"
FIRST_MONTH = date(2018, 1, 1)

# The city's police forces, keyed by file path substring, in order of precedence.
TRANSPORT_POLICE = "Transport Police"
FORCES = {
    "btp": TRANSPORT_POLICE,
    "old-city": "Old City Police",
    "metropolitan": "Metro Police",
}

# Section 1 searches need reasonable suspicion; section 60 searches need only an authorisation.
SECTION_1 = "weapons s1"
SECTION_60 = "weapons s60"
WEAPONS_POWERS = (SECTION_1, SECTION_60)
SINGLE_CATEGORY_OBJECTS = ("drugs", "firearms", "stolen goods")
MAIN_OBJECTS = (*SINGLE_CATEGORY_OBJECTS, "weapons")
CATEGORIES = (*SINGLE_CATEGORY_OBJECTS, *WEAPONS_POWERS)
UNKNOWN = "unknown"
RESIDUAL_OBJECTS = ("other", UNKNOWN)

# The demographic groups whose search rates are compared, each with its baseline level first.
STRATA = {
    "sex": ("female", "male"),
    "age_range": ("over 34", "10-17", "18-24", "25-34"),
    "ethnic_group": ("White", "Asian", "Black", "Mixed"),
}
BASELINE_ETHNIC_GROUP, *MINORITY_GROUPS = STRATA["ethnic_group"]


class Vocabulary:
    """Per-field mappings from valid raw labels to clean labels, loaded from ``label_map``.

    The table is configuration and does not grow with the records, so it is inlined into query
    plans as literals. Rows are deduplicated; conflicting mappings raise ``ValidationError``.
    """

    def __init__(self, label_map: DataFrame):
        self._rows = set(
            label_map.withColumn("first_word", leading_letters("raw_label")).collect()
        )
        mapping_counts = Counter((row.field_name, row.raw_label) for row in self._rows)
        if ambiguous := [label for label, count in mapping_counts.items() if count > 1]:
            raise ValidationError(
                f"label_map gives several clean labels for {ambiguous}"
            )

    def __getitem__(self, field: str) -> dict[str, str]:
        """Map the field's raw labels to their clean labels."""
        return self._labels(field, "clean_label")

    def first_words(self, field: str) -> dict[str, str]:
        """Map the field's raw labels to their first words, to avoid running a regex per event."""
        return self._labels(field, "first_word")

    def _labels(self, field: str, value_column: str) -> dict[str, str]:
        pairs = (
            (row.raw_label, row[value_column])
            for row in self._rows
            if row.field_name == field
        )
        return dict(sorted(pairs))
