"""Stream startup settings do not interfere with concurrent jobs in the same Spark session."""

import time
from concurrent.futures import ThreadPoolExecutor

from tillroll.session import stream_defaults

NUM_WRITES = 20


def test_partitioned_writes_succeed_while_streams_start(spark, tmp_path):
    df = spark.range(0, 6, numPartitions=1).selectExpr("id", "id % 2 AS side")

    def write_partitioned() -> None:
        for index in range(NUM_WRITES):
            df.write.partitionBy("side").parquet(f"{tmp_path}/number={index}")

    with ThreadPoolExecutor(1) as executor:
        write_future = executor.submit(write_partitioned)
        while not write_future.done():
            with stream_defaults(spark):
                time.sleep(0.01)
            time.sleep(0.01)
    write_future.result()
    assert spark.read.parquet(str(tmp_path)).count() == 6 * NUM_WRITES
