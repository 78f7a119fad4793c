import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T
from dinerflow.plans.tables import new_work_dir
from dinerflow.sources.changing_feed import read_changing_feed
from dinerflow.sources.feed import flattened_raw, read_feed


def feed_files(spark, name, lines):
    path = new_work_dir(spark, name)
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    return path


def test_fields_are_found_in_any_case_and_quoted_numbers_are_read(spark):
    # Made-up records: the second differs from the first only in how it is written.
    plain = {"record_id": 1, "results_found": 2, "restaurants": [
        {"restaurant": {"R": {"res_id": 5}, "name": 'A "b" \\ é', "switch_to_order_menu": 0, "price_range": 3, "currency": None,
                        "location": {"country_id": 1, "city": "X"}, "user_rating": {"aggregate_rating": "4.0", "votes": "007"}}},
        None, {"restaurant": None}]}
    text = json.dumps(plain)
    other = text.replace('"switch_to_order_menu": 0', '"Switch_To_Order_Menu": "0"').replace('"currency": null, ', "").replace(
        '"res_id": 5', '"RES_ID": "5"').replace('"record_id": 1', '"Record_Id": "1"').replace('"location"', '"Location"')
    assert other != text
    usual = read_feed(spark, feed_files(spark, "plain", [text]))
    for lines in ([text], [other]):
        path = feed_files(spark, "changed", [*lines, "", text[:40]])
        records = read_changing_feed(spark, path)
        whole = records.where("malformed IS NULL")
        assert whole.drop("file_path").collect() == usual.select(*records.columns).drop("file_path").collect()
        assert flattened_raw(whole).collect() == flattened_raw(usual).collect()
        assert [r.malformed for r in records.where("malformed IS NOT NULL").collect()] == [text[:40]]


def test_a_value_that_does_not_fit_stops_the_read(spark):
    path = feed_files(spark, "misfit", ['{"record_id": "one"}'])
    with pytest.raises(PySparkException, match="no bigint in a feed record: one"):
        read_changing_feed(spark, path, T.StructType([T.StructField("record_id", T.LongType())])).collect()
