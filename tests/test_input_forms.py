"""Input that is valid but less usual: folder tables, quoted names, fractions of seconds, line breaks."""

from pyspark.sql import functions as F

from snapseries.operators import quality
from snapseries.sources import payloads
from snapseries.streaming import daily_max


def test_a_stream_reads_a_folder_of_part_files_like_one_file(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{root}/top_snapshots.parquet").repartition(3).write.parquet(f"{tmp_path}/top_snapshots.parquet")
    one = daily_max.stream_entity_daily_max(spark, root).collect()
    parts = daily_max.stream_entity_daily_max(spark, str(tmp_path)).collect()
    assert one and sorted(map(str, one)) == sorted(map(str, parts))


def test_times_may_have_fractions(spark):
    rows = spark.createDataFrame([("2024-03-01T00:00:00Z",), ("2024-03-01T00:00:00.000Z",), ("2024-03-01T00:00:00.5Z",)], "t string")
    times = [r[0] for r in rows.select(payloads._iso(F.col("t")).cast("double")).collect()]
    assert times == [1709251200.0, 1709251200.0, 1709251200.5]


def test_a_name_that_ends_in_a_line_break_is_not_valid(spark):
    rows = spark.createDataFrame([("o/r",), ("o/r\n",)], "repo string")
    assert [r[0] for r in rows.select(F.col("repo").rlike(quality._REPO_NAME)).collect()] == [True, False]
