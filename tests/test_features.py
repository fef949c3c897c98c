"""Splits, caps, weights and scaling laws on the smoke tables and on built rows."""

from stopwise.operators import features as FT


def test_split_ignores_partitioning(spark):
    rows = [(f"t{i}", i % 7, i % 3 == 0 and 1 or 0) for i in range(500)]
    df = spark.createDataFrame(rows, "trip_id string, stop_sequence int, delay_target int")
    a = {(r[0], r[1]): r[3] for r in FT.stratified_split(df.repartition(1)).collect()}
    b = {(r[0], r[1]): r[3] for r in FT.stratified_split(df.repartition(13)).collect()}
    assert a == b


def test_cap_keeps_positive_share(spark):
    # invented labels: 30% positive
    rows = [(f"t{i}", 1, 1 if i % 10 < 3 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "trip_id string, stop_sequence int, delay_target int")
    capped = FT.stratified_cap(df, cap=101)
    got = {r[0]: r[1] for r in capped.groupBy("delay_target").count().collect()}
    assert got == {1: 30, 0: 71}
    assert FT.stratified_cap(df, cap=5000).count() == 1000


def test_class_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "delay_target int")
    w = {r[0]: (r[1], r[2]) for r in FT.class_weights(df).collect()}
    assert w == {0: (3, 1.0), 1: (1, 3.0)}
    only = spark.createDataFrame([(0,), (0,)], "delay_target int")
    assert {r[0]: r[2] for r in FT.class_weights(only).collect()} == {0: 1.0, 1: 1.0}


def test_align_fills_absent_columns(spark):
    df = spark.createDataFrame([("t", 1, 2.0, None)], "trip_id string, stop_sequence int, is_bus double, total_stops double")
    got = FT.align_features(df, ["total_stops", "missing", "is_bus"]).first()["features"]
    assert got == [0.0, 0.0, 2.0]
