"""Tests that packed ID sets behave like regular sets, including across word boundaries and for negative IDs."""

import pyarrow as pa
import pytest

from tests.tables import collect_sorted_rows
from tickloom.operators.id_sets import (
    count_ids,
    is_in_packed_set,
    pack_ids,
    with_adjacent_ids,
)

IDS = [-129, -64, -1, 5, 6, 63, 128, 190]


def collect_member_ids(packed_df):
    candidates_df = packed_df.sparkSession.range(-300, 300)
    return {
        row.id
        for row in candidates_df.join(
            packed_df, is_in_packed_set("id"), "semi"
        ).collect()
    }


def test_counts_are_exact_at_bigint_min_and_max(spark):
    ids_df = spark.createDataFrame(
        pa.table({"Id": [*IDS, *IDS[:3], -(2**63), 2**63 - 1]})
    )
    assert collect_sorted_rows(count_ids(ids_df, "Id")) == [(13, 10)]


@pytest.mark.parametrize("step", [-1, 1])
def test_with_adjacent_ids_adds_only_ids_offset_by_step(spark, step):
    packed_df = pack_ids(spark.createDataFrame(pa.table({"Id": IDS})), "Id")
    assert collect_member_ids(packed_df) == set(IDS)
    assert collect_member_ids(with_adjacent_ids(packed_df, step)) == {
        *IDS,
        *(member_id + step for member_id in IDS),
    }
