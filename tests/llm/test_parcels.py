import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from beatlens.llm.occurrences import FIRST, LATER, OCCURRENCE_LAYOUT, find_repeats
from beatlens.llm.parcels import (
    PARCEL_SCHEMA,
    ShuffleRoute,
    pack_records,
    unpack_records,
)
from beatlens.llm.words import LOWER_CASE, chunk_bounds, split_words
from tests.llm.corpus import lower, words

LAYOUT = {"wide": np.int64, "narrow": np.uint8}


@settings(deadline=None)
@given(st.lists(st.none() | st.text(alphabet="aB é\t\n\x0b\x1c\u00a0😀"), max_size=6))
def test_split_words_matches_reference_regex(texts):
    tokenized = split_words(pa.array(texts, pa.string()), LOWER_CASE)
    decoded_words = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.codes).to_pylist()
    ]
    assert decoded_words == [word for text in texts for word in words(lower(text))]
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]


def test_chunk_bounds_cover_all_texts_without_splitting_them():
    texts = pa.array(["abc", None, "defgh", "x" * 50, "", "y"])
    assert list(chunk_bounds(texts, limit=8)) == [(0, 3), (3, 4), (4, 6)]
    assert list(chunk_bounds(texts[:0])) == []


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 255)), min_size=2
    )
)
def test_pack_and_unpack_records_round_trip(rows):
    records = {name: np.array(column) for name, column in zip(LAYOUT, zip(*rows))}
    unpacked = unpack_records(pack_records(records, LAYOUT, [0, 1, len(rows)]), LAYOUT)
    assert list(zip(*(column.tolist() for column in unpacked.values()))) == rows


def test_multistage_shuffle_routes_records_to_buckets_with_bounded_fan_out(
    spark, crowded
):
    route = ShuffleRoute(spark, {"value": np.int64}, buckets=27)
    values = np.arange(2700)
    batches = route.send({"value": values}, values % 27)
    assert len(batches) == 3

    def collect_sorted_values(records):
        return pa.table({"values": [np.sort(records["value"])]})

    buckets_df = route.process(
        spark.createDataFrame(batches, PARCEL_SCHEMA),
        collect_sorted_values,
        "values array<long>",
    )
    expected = [values[bucket::27].tolist() for bucket in range(27)]
    assert sorted(row[0] for row in buckets_df.collect()) == expected


def test_find_repeats_requires_full_key_match_and_distinct_locations():
    rows = [(1, 0, 5), (1, 9, 4), (1, 0, 3), (2, 0, 8), (2, 0, 8)]
    records = {
        name: np.zeros(len(rows), dtype) for name, dtype in OCCURRENCE_LAYOUT.items()
    }
    records["key"][:], records["check"][:], records["doc"][:] = zip(*rows)
    repeats = find_repeats(records)
    assert dict(zip(repeats["doc"].tolist(), repeats["state"].tolist())) == {
        3: FIRST,
        5: LATER,
    }
