"""Tests that job results are unaffected by executor loss during a run."""

import threading
from contextlib import contextmanager

from pyspark.sql import functions as F

from shelfcast.operators.lookups import Lookup
from tests.support import NO_BROADCAST_CONF, assert_same_table, session_settings


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does for a lost executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@contextmanager
def losing_executors(spark, every_seconds, times):
    stop_event = threading.Event()

    def inject_failures():
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                simulate_executor_loss(spark)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_salt_is_deterministic_when_rows_are_recomputed(spark):
    df = spark.range(30_000).select(
        F.col("id").alias("line_no"), (F.col("id") % 2).alias("key")
    )
    lookup = Lookup(["key"], spark.range(2).select(F.col("id").alias("key"), "id"))
    settings = {
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        first_df, second_df = (
            lookup.apply(input_df).withColumn("task", F.spark_partition_id())
            for input_df in (df, df.repartition(3))
        )
        assert_same_table(first_df, second_df)
