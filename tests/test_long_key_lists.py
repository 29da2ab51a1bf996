"""Test filtering by a key set that is too large to broadcast."""

from pyspark.sql import functions as F

from tests.costs import measured
from tripstrata.operators.merge import listed


def test_non_matching_rows_are_not_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys_df = session.range(0, 1_100_000, numPartitions=2).selectExpr(
        "nullif(id, 0) * 1000 AS key"
    )
    df = session.range(0, 500_000, numPartitions=2).selectExpr(
        "nullif(id div 2, 0) AS key"
    )
    selection = listed(keys_df)
    agg_exprs = [F.count("*"), F.sum("key")]

    with measured(session) as metrics:
        unmatched_totals = selection.others(df).agg(*agg_exprs).first()
    matched_sum = 2 * sum(range(0, 250_000, 1000))
    assert unmatched_totals == (499_500, 2 * sum(range(250_000)) - matched_sum)
    assert metrics["shuffled_rows"] - 1_100_000 < 10_000
    for key_type in ("bigint", "int"):
        assert selection.chosen(df.select(F.col("key").cast(key_type))).agg(
            *agg_exprs
        ).first() == (500, matched_sum)
