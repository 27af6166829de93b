"""Tests that JSON values are cast to their inferred types without being buffered in memory."""

from orderloom.sources.inference import explode_typed_values
from tests.support import rows


def test_values_are_cast_to_inferred_types_without_sorting(
    spark, like_a_cluster, plan_of
):
    lines = [(1, '{"a": 1, "b": {"c": [2]}}'), (2, '{"a": 1.5, "b": 3}')]
    typed_df = explode_typed_values(
        spark.createDataFrame(lines, ["line_id", "payload"]), "payload"
    )
    assert "Sort" not in plan_of(typed_df)
    assert rows(typed_df, "line_id", "field_path", "string_value", "double_value") == [
        (1, "a", None, 1.0),
        (1, "b", '{"c": [2]}', None),
        (2, "a", None, 1.5),
        (2, "b", "3", None),
    ]
