"""Serving many dashboard requests at once.

Every valid request is answered with its own period and parameters, but the
work is not a loop over requests: the encounters are added up once per half-day
and group, each period is filled with a few blocks of those sums, and one
equi-join plus one aggregation yields an export for every request of the
section. The headline figures of each request are found the same way.
Everything is written partitioned by ``request_id``, so each request's files
stay apart, and a manifest records the requests that are done (and the run
folder holding them), so a rerun after a stop skips them.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.periods import period_blocks
from wardlens.plans.display import TILE_TEXT
from wardlens.plans.period_reports import REQUEST_EXPORTS, REQUEST_FIGURES, section_block_sums
from wardlens.plans.requests import validate_report_requests
from wardlens.plans.sections import SECTION_EXPORTS, SECTION_FIGURES, TEXT_PERCENT_EXPORTS, Export, percent_text
from wardlens.schema import DEFAULT_BED_CAPACITY, DEFAULT_TARGET_PCT, DEFAULT_TOP_N
from wardlens.sources import runs
from wardlens.sources.csv_files import WRITE_OPTIONS
from wardlens.sources.runs import new_run_folder

# The tiles of each section by report, with the column that holds their number.
REQUEST_TILES: dict[str, dict[str, dict[str, str]]] = {
    "Patients Trend": {
        "patient_kpis": {"total_patients": "total_patients", "avg_patients_per_day": "avg_patients_per_day", "avg_age": "avg_age"},
    },
    "Operating Performance": {
        "operating_kpis": {
            "avg_length_of_stay": "avg_length_of_stay",
            "readmission_rate": "readmission_rate_pct",
            "avg_treatment_cost": "avg_treatment_cost",
        },
        "bed_occupancy": {"bed_occupancy": "occupancy_pct"},
    },
    "Patient Satisfaction": {
        "satisfaction_kpis": {"satisfaction_rate": "satisfaction_rate_pct", "avg_waiting_time": "avg_waiting_minutes"},
        "top_satisfaction_department": {"top_department": "department", "top_department_rate": "satisfaction_rate_pct"},
    },
    "Financial Performance": {
        "financial_kpis": {
            "total_revenue": "total_revenue_billions",
            "revenue_per_inpatient_day": "revenue_per_inpatient_day",
            "revenue_per_outpatient_visit": "revenue_per_outpatient_visit",
        },
    },
}


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table into a new folder and read it back, so that no later job computes it again."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def served_request_figures(requests: DataFrame, encounters: DataFrame, out_dir: str) -> DataFrame:
    """The headline figures of every valid request's section, as number and as display text.

    One row per request and tile, over the request's own period and bed
    capacity. A figure that can't be given keeps its row with nulls. The valid
    requests and the sums they are answered from are stored in ``out_dir``.
    """
    valid = validate_report_requests(requests, encounters).where("is_valid").select("request_id")
    all_params = stored(request_parameters(requests).join(valid, "request_id", "left_semi"), f"{out_dir}/requests")
    sums = stored(section_block_sums(encounters, REQUEST_TILES), f"{out_dir}/sums")
    parts = []
    for section, reports in REQUEST_TILES.items():
        params = all_params.where(F.col("section") == section)
        blocks = period_blocks(params)
        for report, tiles in reports.items():
            rows = params.select("request_id").join(REQUEST_FIGURES[report](sums, blocks, params), "request_id", "left")
            shown = [
                F.struct(
                    F.lit(tile).alias("figure"),
                    (F.lit(None) if column == "department" else F.col(column)).cast("double").alias("value"),
                    TILE_TEXT[tile](F.col(column)).alias("value_text"),
                )
                for tile, column in tiles.items()
            ]
            parts.append(rows.select("request_id", F.inline(F.array(*shown))))
    return reduce(DataFrame.unionAll, parts)


def request_parameters(requests: DataFrame) -> DataFrame:
    """Each request's parameters with defaults filled in."""
    return requests.select(
        "request_id",
        "section",
        "start_date",
        "end_date",
        F.coalesce(F.col("bed_capacity"), F.lit(DEFAULT_BED_CAPACITY)).cast("int").alias("bed_capacity"),
        F.coalesce(F.col("target_pct"), F.lit(DEFAULT_TARGET_PCT)).cast("double").alias("target_pct"),
        F.coalesce(F.col("top_n"), F.lit(DEFAULT_TOP_N)).cast("int").alias("top_n"),
    )


def section_exports_for_requests(sums: DataFrame, blocks: DataFrame, params: DataFrame, section: str) -> dict[str, DataFrame]:
    """Each export of ``section`` for every request in ``params``, keyed by export name.

    ``sums`` comes from ``section_block_sums``; ``blocks`` fill each request's period (see ``period_blocks``).
    """
    out = {}
    for export in SECTION_EXPORTS[section]:
        df = REQUEST_EXPORTS[export.name](sums, blocks, params)
        out[export.name] = percent_text(df) if export.name in TEXT_PERCENT_EXPORTS else df
    return out


def write_per_request(df: DataFrame, params: DataFrame, path: str, order_by: Sequence[Column] = ()) -> None:
    """Write one headed CSV file per request under ``path``, its rows in the given order.

    Spark's CSV writer makes no file for a partition value without rows, so
    the header is a line of its own for every request in ``params``, sorted
    before the request's rows.
    """
    columns = [c for c in df.columns if c != "request_id"]
    headers = params.select("request_id", F.lit(False).alias("is_row"))
    lines = df.withColumn("is_row", F.lit(True)).unionByName(headers, allowMissingColumns=True)
    line = F.when(F.col("is_row"), F.to_csv(F.struct(*columns), WRITE_OPTIONS)).otherwise(F.lit(",".join(columns)))
    (
        lines.repartition("request_id")
        .sortWithinPartitions("request_id", "is_row", *order_by)
        .select("request_id", line.alias("line"))
        .write.mode("errorifexists")
        .partitionBy("request_id")
        .text(path)
    )


MANIFEST_SCHEMA = "request_id bigint, export_name string, row_count bigint, run string"


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every (request, export) written so far, with the run folder that holds it."""
    path = f"{out_dir.rstrip('/')}/_manifest"
    if not runs.exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def serve_report_requests(requests: DataFrame, encounters: DataFrame, out_dir: str) -> DataFrame:
    """Write every valid request's section figures and exports; return (request_id, export_name, row_count).

    Requests are validated first; invalid ones write nothing. Each run writes
    into a new folder ``<out_dir>/run-.../<export name>/request_id=<id>/``, with
    the headline figures in ``<out_dir>/run-.../figures/<report>/request_id=<id>/``.
    An export without rows is a file with only its header. The encounters are
    read twice: to check the requests, and to store the sums from which all
    requests are answered. Once a section's exports are written, appends them to the manifest
    ``<out_dir>/_manifest``. Requests already in the manifest are not redone;
    a request stopped half-way is redone in the next run's folder. Nothing
    is ever deleted or replaced: the manifest says which folder to read.
    """
    spark = encounters.sparkSession
    manifest_path = f"{out_dir.rstrip('/')}/_manifest"
    run = new_run_folder(out_dir)
    valid = stored(validate_report_requests(requests, encounters).where("is_valid").select("request_id"), f"{run}/valid")
    done = read_manifest(spark, out_dir).groupBy("request_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 5)
    todo = request_parameters(requests).join(valid, "request_id", "left_semi").join(done, "request_id", "left_anti")
    todo = todo.persist()
    try:
        asked = [r.section for r in todo.where(F.col("section").isin(list(SECTION_EXPORTS))).select("section").distinct().collect()]
        if asked:
            sums = stored(section_block_sums(encounters, asked), f"{run}/sums")
        for section in asked:
            params = todo.where(F.col("section") == section)
            blocks = period_blocks(params)

            def write(export: Export, df: DataFrame, params: DataFrame = params) -> DataFrame:
                name = export.name
                df = df.persist()
                try:
                    write_per_request(df, params, f"{run}/{name}", export.sort_columns())
                    n = df.groupBy("request_id").agg(F.count(F.lit(1)).alias("row_count"))
                    count = (
                        params.select("request_id")
                        .join(n, "request_id", "left")
                        .select(
                            "request_id",
                            F.lit(name).alias("export_name"),
                            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                            F.lit(run).alias("run"),
                        )
                        .persist()
                    )
                    count.count()
                    return count
                finally:
                    df.unpersist()

            # A section's figures and exports are independent jobs; submitted together
            # they share the cluster. The manifest is appended only once all are written.
            exports = section_exports_for_requests(sums, blocks, params, section)
            figures = [name for name, _ in SECTION_FIGURES[section]]
            with ThreadPoolExecutor(max_workers=len(exports) + len(figures)) as pool:
                shown = [
                    pool.submit(write_per_request, REQUEST_FIGURES[f](sums, blocks, params), params, f"{run}/figures/{f}")
                    for f in figures
                ]
                counts = list(pool.map(write, SECTION_EXPORTS[section], exports.values()))
                for f in shown:
                    f.result()
            written = counts[0]
            for c in counts[1:]:
                written = written.unionByName(c)
            written.write.mode("append").parquet(manifest_path)
            for c in counts:
                c.unpersist()
    finally:
        todo.unpersist()
    served = read_manifest(spark, out_dir).join(valid, "request_id", "left_semi")
    return served.dropDuplicates(["request_id", "export_name"]).select("request_id", "export_name", "row_count")
