"""Writers replace earlier output and round-trip through their readers."""

import os

from pyspark.sql import functions as F

from pageworth.sources.sinks import write_report
from pageworth.sources.text import parse_sample_lines, read_lines


def test_tsv_and_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 1.5, None), (2, "b", None, 3.0)],
                               "page_type int, page_id string, cpm double, sd double")
    tsv = str(tmp_path / "report_tsv")
    write_report(df, tsv, "tsv")
    write_report(df, tsv, "tsv")  # a rerun replaces the first copy
    back = spark.read.schema(df.schema).option("sep", "\t").option("nullValue", "\\N").csv(tsv)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    csv = str(tmp_path / "report_csv")
    write_report(df, csv, "csv")
    back = spark.read.schema(df.schema).option("header", "true").csv(csv)
    assert back.count() == 2
    assert os.path.exists(os.path.join(csv, "_SUCCESS"))


def test_sample_lines_from_text_files(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("1\t5\t2.0\t2\t\\N\t[1, 3]\n1\t5\t2.0\t2\t\\N\t[1,3]\n")
    parsed = parse_sample_lines(read_lines(spark, str(path), fmt="text"))
    assert [r.cpms for r in parsed.collect()] == [[1.0, 3.0], [1.0, 3.0]]
    assert parsed.where(F.col("sd").isNull()).count() == 2


def test_page_stats_csv_round_trip(spark, data_dir, tmp_path):
    from pageworth.sources.logs import read_page_stats
    from pageworth.sources.sinks import write_delimited
    stats = read_page_stats(spark, os.path.join(data_dir, "odd", "page_stats.parquet"))
    out = str(tmp_path / "stats_csv")
    write_delimited(stats, out, ",", header=True)
    back = read_page_stats(spark, out, fmt="csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, stats.collect()), key=str)
