"""The writing jobs produce complete, re-runnable output."""

import os

from pageworth.plans import jobs, queries
from sql_compare import diff
from pageworth.sources import schemas


def test_report_job_writes_one_copy(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "report")
    first = jobs.run_page_value_report(spark, tables, out, min_visits=5).count()
    again = jobs.run_page_value_report(spark, tables, out, min_visits=5)  # a rerun replaces the output
    expected = queries.page_value_report(spark, tables, min_visits=5)
    # doubles summed by Spark may differ in the last bits between runs
    extra, missing = diff([tuple(r) for r in again.collect()], [tuple(r) for r in expected.collect()], rel=1e-12)
    assert not extra and not missing
    assert first == again.count() > 0


def test_export_jobs(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    jobs.run_precision_screen(spark, tables, str(tmp_path / "screen"))
    back = spark.read.option("header", "true").csv(str(tmp_path / "screen"))
    assert back.columns == ["page_type", "page_id", "cpm_avg", "n", "sd", "pvalue"]
    assert back.count() == queries.precision_screen(spark, tables).count()
    jobs.run_sample_list_sizes(spark, tables, str(tmp_path / "sizes"))
    sizes = spark.read.option("sep", "\t").csv(str(tmp_path / "sizes"))
    assert sizes.count() == spark.read.schema(schemas.TEXT_LINES).parquet(os.path.join(tables, "list_lines.parquet")).count()
    jobs.run_bootstrap_sample_file(spark, tables, str(tmp_path / "samples"))
    samples = spark.read.option("sep", "\t").csv(str(tmp_path / "samples"))
    assert len(samples.columns) == 8
    jobs.run_quarantine(spark, tables, str(tmp_path / "quarantine"))
    assert spark.read.parquet(str(tmp_path / "quarantine" / "access")).count() == queries.access_quarantine(spark, tables).count()


def test_written_forms_read_back_equal(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    pairs = [(jobs.sample_list_sizes_export, queries.sample_list_sizes),
             (jobs.precision_screen_export, queries.precision_screen),
             (jobs.access_quarantine_table, queries.access_quarantine),
             (jobs.click_quarantine_table, queries.click_quarantine),
             (jobs.bootstrap_sample_file_export, queries.bootstrap_sample_file)]
    for written, plain in pairs:
        got, want = written(spark, tables), plain(spark, tables)
        assert got.columns == want.columns
        extra, missing = diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
        assert not extra and not missing, written.__name__
