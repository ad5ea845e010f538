"""Tables from queries and from exports with other columns."""
from pyspark.sql import types as T

from estrella.plans.feeds import load_feeds, query_result_table, write_feed
from estrella.sources.sinks import TableStore


def test_query_result_replaces_a_table_with_other_columns(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    src = {"cosas": spark.createDataFrame([(2, "b"), (None, "x"), (1, None), (1, "a"), (1, "á")], "n int, t string")}
    query_result_table(store, src, "SELECT count(*) AS total FROM cosas", "resumen")
    got = query_result_table(store, src, "SELECT t, n FROM cosas ORDER BY n NULLS LAST, t NULLS LAST", "resumen")
    assert got.dtypes == [("key_resumen", "bigint"), ("t", "string"), ("n", "int")]
    assert sorted(map(tuple, got.collect())) == [(0, "a", 1), (1, "á", 1), (2, None, 1), (3, "b", 2), (4, "x", None)]
    assert store.read("resumen").columns == got.columns


def test_keys_follow_the_order_over_many_partitions(spark, scratch_dir):
    src = {"numeros": spark.range(5000).selectExpr("id * 7919 % 5000 AS n")}
    got = query_result_table(TableStore(spark, scratch_dir), src, "SELECT n FROM numeros ORDER BY n DESC", "t").collect()
    assert all(r["key_t"] == 4999 - r["n"] for r in got) and len(got) == 5000


def test_feeds_are_matched_by_name_and_keep_their_digits(spark, scratch_dir):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("peso", T.DecimalType(20, 2)),
                           T.StructField("nota", T.StringType())])
    big = 9007199254740993  # not exact as a double
    write_feed(spark.createDataFrame([("1.50", str(big), "x"), ("ninguno", "2", "y")], "peso string, id string, canal string"),
               f"{scratch_dir}/one")
    write_feed(spark.createDataFrame([("hola, \"tú\"", "n/a"), (None, "4")], "nota string, id string"), f"{scratch_dir}/two")
    got = load_feeds(TableStore(spark, f"{scratch_dir}/t"), [f"{scratch_dir}/one", f"{scratch_dir}/two"], "cosas", schema)
    assert got.schema == schema
    rows = {(r["id"], None if r["peso"] is None else str(r["peso"]), r["nota"]) for r in got.collect()}
    assert rows == {(big, "1.50", None), (2, None, None), (None, None, 'hola, "tú"'), (4, None, None)}
    assert load_feeds(TableStore(spark, f"{scratch_dir}/t"), [], "cosas", schema).count() == 0
