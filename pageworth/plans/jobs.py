"""Jobs that write their results: the report, the exported files, the quarantine tables.

Each job computes one of the named queries and writes it with
``sources.sinks``: a whole-table overwrite, so a rerun after a stopped run
leaves exactly one complete copy.  Run them from the command line::

    python -m pageworth.plans.jobs report  --tables DIR --out PATH [--min-visits N] [--format parquet|tsv|csv]
                                           [--start DAY --end DAY [--visits-end DAY]]
    python -m pageworth.plans.jobs reliable --tables DIR --out PATH [--min-visits N]   # report, then its precise pages (CSV)
    python -m pageworth.plans.jobs samples --tables DIR --out PATH    # bootstrap of exported sample lines (TSV)
    python -m pageworth.plans.jobs sizes   --tables DIR --out PATH    # keyed list sizes (TSV)
    python -m pageworth.plans.jobs screen  --tables DIR --out PATH    # precision screen (CSV with header)
                                           [--stats FILE.csv] [--mean-col NAME]
    python -m pageworth.plans.jobs quarantine --tables DIR --out PATH # rejected access and click rows
"""

from __future__ import annotations

import argparse
import zlib

from pyspark.sql import DataFrame, SparkSession

from pageworth.config import DEFAULT, PageValueConfig
from pageworth.operators.precision import precision_pvalues, reliable_pages
from pageworth.plans import queries
from pageworth.plans.pipeline import PageValuePipeline
from pageworth.session import checkpoint_root, scratch_folder
from pageworth.sources.sinks import read_delimited, write_delimited, write_report, write_table


def run_page_value_report(spark: SparkSession, tables: str, out: str, fmt: str = "parquet",
                          min_visits: int = 1000, seed: int = 1234,
                          config: PageValueConfig | None = None) -> DataFrame:
    """Compute the page-value report and write it to ``out``; returns the written table.

    ``config`` sets the windows and other parameters; ``min_visits`` and
    ``seed`` override it.
    """
    config = (config or DEFAULT).but(min_visits=min_visits, seed=seed)
    report = PageValuePipeline(spark, tables, config).report
    write_report(report, out, fmt)
    if fmt == "parquet":
        return spark.read.parquet(out)
    return report


def run_bootstrap_sample_file(spark: SparkSession, tables: str, out: str) -> None:
    """Bootstrap every exported sample line and write the eight fields as TSV."""
    write_delimited(queries.bootstrap_sample_file(spark, tables), out, "\t")


def run_sample_list_sizes(spark: SparkSession, tables: str, out: str, tag: str = "sizes") -> None:
    """Write key, list size and tag of every keyed list line as TSV."""
    write_delimited(queries.sample_list_sizes(spark, tables, tag=tag), out, "\t")


def run_precision_screen(spark: SparkSession, tables: str, out: str, mean_col: str = "cpm_avg",
                         level: float = 0.05, stats_csv: str | None = None) -> None:
    """Keep the precise pages of the page statistics, from the tables or a CSV file, and write them as CSV with a header."""
    write_delimited(queries.precision_screen(spark, tables, mean_col, level, stats_csv), out, ",", header=True)


def run_reliable_page_report(spark: SparkSession, tables: str, out: str, min_visits: int = 1000,
                             level: float = 0.05) -> None:
    """The whole analysis: write the page-value report to ``out``/report, screen that file, write ``out``/reliable.

    Both are comma-separated text with a header; the second holds the pages
    whose mean is precise enough, with their intervals and p-values.
    """
    run_page_value_report(spark, tables, f"{out}/report", "csv", min_visits)
    report = read_delimited(spark, f"{out}/report", REPORT_SCHEMA, ",", header=True)
    write_delimited(reliable_pages(precision_pvalues(report, mean_col="cpm"), level), f"{out}/reliable", ",", header=True)


def run_quarantine(spark: SparkSession, tables: str, out: str) -> None:
    """Write the rejected access rows and click rows to two quarantine tables under ``out``."""
    write_table(queries.access_quarantine(spark, tables), f"{out.rstrip('/')}/access", partition_by=["day"])
    write_table(queries.click_quarantine(spark, tables), f"{out.rstrip('/')}/clicks", partition_by=["kind", "day"])


# --- the same jobs writing to a fresh folder under the checkpoint root, read back ---------

def _read_back_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


REPORT_SCHEMA = ("page_type int, page_id string, cpm double, n bigint, sd double, "
                 "bootstrap_mean double, left_border double, right_border double")


def page_value_report_table(spark: SparkSession, tables: str) -> DataFrame:
    """Per supported page, mean value with a bootstrap median and 95 percent interval; written as a table, read back."""
    # one folder for each set of tables, so that a later report replaces the earlier one
    out = f"{checkpoint_root(spark)}/page-value-report-{zlib.crc32(tables.encode()):08x}"
    run_page_value_report(spark, tables, out)
    return spark.read.schema(REPORT_SCHEMA).parquet(out)


def bootstrap_sample_file_export(spark: SparkSession, tables: str) -> DataFrame:
    """Each exported sample line with a bootstrap median and interval of its list; written as TSV, read back."""
    out = scratch_folder(spark, "bootstrap-sample-file")
    run_bootstrap_sample_file(spark, tables, out)
    return read_delimited(spark, out, REPORT_SCHEMA, "\t")


def sample_list_sizes_export(spark: SparkSession, tables: str) -> DataFrame:
    """Length of each keyed number list with a constant tag; written as TSV, read back."""
    out = scratch_folder(spark, "sample-list-sizes")
    run_sample_list_sizes(spark, tables, out)
    return read_delimited(spark, out, "key string, size int, tag string", "\t")


def precision_screen_export(spark: SparkSession, tables: str) -> DataFrame:
    """Pages of the statistics file whose mean is precise enough; written as CSV with a header, read back."""
    out = scratch_folder(spark, "precision-screen")
    run_precision_screen(spark, tables, out)
    schema = "page_type int, page_id string, cpm_avg double, n bigint, sd double, pvalue double"
    return read_delimited(spark, out, schema, ",", header=True)


def reliable_page_report_export(spark: SparkSession, tables: str) -> DataFrame:
    """Report pages whose mean is precise enough, with their intervals; passed through text files, read back."""
    out = scratch_folder(spark, "reliable-page-report")
    run_reliable_page_report(spark, tables, out)
    return read_delimited(spark, f"{out}/reliable", REPORT_SCHEMA + ", pvalue double", ",", header=True)


def access_quarantine_table(spark: SparkSession, tables: str) -> DataFrame:
    """Access rows the job rejects, with the first reason; written to a quarantine table by day, read back."""
    out = scratch_folder(spark, "access-quarantine")
    rejected = queries.access_quarantine(spark, tables)
    write_table(rejected, out, partition_by=["day"])
    return _read_back_table(spark, out, rejected)


def click_quarantine_table(spark: SparkSession, tables: str) -> DataFrame:
    """Click rows the job rejects, with the first reason; written to a quarantine table by kind and day, read back."""
    out = scratch_folder(spark, "click-quarantine")
    rejected = queries.click_quarantine(spark, tables)
    write_table(rejected, out, partition_by=["kind", "day"])
    return _read_back_table(spark, out, rejected)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pageworth")
    parser.add_argument("job", choices=["report", "reliable", "samples", "sizes", "screen", "quarantine"])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet for each log")
    parser.add_argument("--out", required=True)
    parser.add_argument("--format", default="parquet", choices=["parquet", "tsv", "csv"])
    parser.add_argument("--min-visits", type=int, default=1000)
    parser.add_argument("--seed", type=int, default=1234)
    parser.add_argument("--start", default=DEFAULT.start, help="first event day (report)")
    parser.add_argument("--end", default=DEFAULT.end, help="last event day (report)")
    parser.add_argument("--visits-end", default=None, help="last visit day (report); a day before --end by default")
    parser.add_argument("--stats", default=None, help="CSV file of page statistics with a header (screen)")
    parser.add_argument("--mean-col", default="cpm_avg", help="name of its mean column (screen)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pageworth-{args.job}").getOrCreate()
    if args.job == "report":
        config = DEFAULT.with_window(args.start, args.end, args.visits_end)
        run_page_value_report(spark, args.tables, args.out, args.format, args.min_visits, args.seed, config)
    elif args.job == "reliable":
        run_reliable_page_report(spark, args.tables, args.out, args.min_visits)
    elif args.job == "samples":
        run_bootstrap_sample_file(spark, args.tables, args.out)
    elif args.job == "sizes":
        run_sample_list_sizes(spark, args.tables, args.out)
    elif args.job == "screen":
        run_precision_screen(spark, args.tables, args.out, args.mean_col, stats_csv=args.stats)
    else:
        run_quarantine(spark, args.tables, args.out)


if __name__ == "__main__":
    main()
