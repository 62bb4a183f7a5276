"""The crash report job: run the ten analyses on one read of the crash tables
and write each result to its own folder.

Locations come from a per-environment map (see ``crashlens.sources.Locations``).
Every input path is resolved before anything runs, so an unknown environment
or table fails the job up front. Each table is read once: what the analyses
need of units, persons and speeding charges is kept on the executors, so all
of them see the same rows even if the source changes meanwhile. The analyses
run as a few concurrent Spark jobs. Results are written in full with
overwrite, so a rerun replaces the previous results, and any failing analysis
fails the job.

Run with ``spark-submit --py-files crashlens.zip crashlens/plans/report.py --locations map.json --env prod``
or call ``run_crash_report``.
"""

from __future__ import annotations

import argparse
import json
from functools import partial
from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators import desc_then_label
from crashlens.parallel import run_all
from crashlens.plans import analyses as A
from crashlens.sources.tables import Locations

REPORT_TABLES = ("crash_units", "crash_persons", "unit_charges", "unit_endorsements", "unit_restrictions", "crash_damages")

# Columns of the two shared tables that the analyses read.
UNIT_COLUMNS = [
    "CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_HNR_FL",
    "TOT_INJRY_CNT", "DEATH_CNT", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "VEH_DMAG_SCL_1_ID",
    "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID",
]
PERSON_COLUMNS = [
    "CRASH_ID", "UNIT_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_GNDR_ID", "PRSN_AIRBAG_ID",
    "PRSN_ETHNICITY_ID", "DEATH_CNT", "DRVR_LIC_TYPE_ID", "DRVR_ZIP",
]

AnalysisFn = Callable[[Mapping[str, DataFrame]], DataFrame]

# The ten analyses in their standard order, each reading from the shared tables.
ANALYSES: dict[str, AnalysisFn] = {
    "male_fatality_crash_count": lambda t: A.male_fatality_crash_count(t["crash_persons"]),
    "two_wheeler_count": lambda t: A.two_wheeler_count(t["crash_units"]),
    "top_makes_fatal_no_airbag": lambda t: A.top_makes_fatal_no_airbag(t["crash_persons"], t["crash_units"]),
    "licensed_hit_and_run_count": lambda t: A.licensed_hit_and_run_count(t["crash_persons"], t["crash_units"]),
    "top_state_non_female": lambda t: A.top_state_non_female(t["crash_persons"], t["crash_units"]),
    "makes_by_casualty_rank": lambda t: A.makes_by_casualty_rank(t["crash_units"]),
    "top_ethnicity_by_body_style": lambda t: A.top_ethnicity_by_body_style(t["crash_units"], t["crash_persons"]),
    "top_alcohol_zip_codes": lambda t: A.top_alcohol_zip_codes(t["crash_units"], t["crash_persons"]),
    "insured_severe_no_property_count": lambda t: A.insured_severe_no_property_count(t["crash_units"], t["crash_damages"]),
    "top_speeding_makes": lambda t: A.top_speeding_makes(
        t["unit_charges"], t["unit_endorsements"], t["unit_restrictions"], t["crash_units"]
    ),
}

# How results of several rows are ordered when written: by a measure, greatest first, then by a label.
RESULT_ORDER = {
    "top_makes_fatal_no_airbag": ("VEH_MAKE_COUNT", "VEH_MAKE_ID"),
    "makes_by_casualty_rank": ("total_injuries", "VEH_MAKE_ID"),
    "top_ethnicity_by_body_style": (None, "VEH_BODY_STYL_ID"),
    "top_alcohol_zip_codes": ("count", "DRVR_ZIP"),
    "top_speeding_makes": ("count", "VEH_MAKE_ID"),
}


def result_order(name: str) -> list[Column]:
    if name not in RESULT_ORDER:
        return [F.lit(1)]
    measure, label = RESULT_ORDER[name]
    return desc_then_label(measure, label) if measure else [F.col(label)]


def keep_shared(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables, with what several analyses read of them kept on the executors after one scan each."""
    needed = {
        "crash_units": tables["crash_units"].select(*UNIT_COLUMNS),
        "crash_persons": tables["crash_persons"].select(*PERSON_COLUMNS),
        "unit_charges": A.speeding_charges(tables["unit_charges"]).select(*A.KEY, "CHARGE"),
    }
    return dict(tables) | {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in needed.items()}


def run_crash_report(
    spark: SparkSession,
    locations: Locations,
    result_format: str = "parquet",
    parallelism: int = 4,
) -> DataFrame:
    """Run all ten analyses, write each result to ``locations.output_path(name)``, return the manifest.

    Every input location is resolved before anything runs, and each table is
    scanned once (see ``keep_shared``). Up to ``parallelism`` analyses run as concurrent Spark jobs; any failure fails
    the job after the others finish. The manifest has one row per analysis
    with ``rows_written``, counted from the written result.
    """
    paths = {name: locations.input_path(name) for name in REPORT_TABLES}
    outputs = {name: locations.output_path(name) for name in ANALYSES}
    tables = keep_shared({name: locations.read(spark, name) for name in paths})
    kept = [df for df in tables.values() if df.is_cached]
    results = {name: analysis(tables) for name, analysis in ANALYSES.items()}

    def write(name: str) -> None:
        results[name].orderBy(*result_order(name)).write.mode("overwrite").format(result_format).option("header", "true").save(outputs[name])

    try:
        # Filled before the analyses start side by side, which would each scan what isn't there yet.
        run_all({str(i): df.count for i, df in enumerate(kept)}, parallelism)
        run_all({name: partial(write, name) for name in ANALYSES}, parallelism)
    finally:
        for df in kept:
            df.unpersist()
    manifest = None
    for name in ANALYSES:
        written = spark.read.format(result_format).schema(results[name].schema).option("header", "true").load(outputs[name])
        row = written.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("analysis"), "rows_written")
        manifest = row if manifest is None else manifest.unionByName(row)
    return manifest


class _OnDemand(dict):
    """The tables at ``locations``, each opened when an analysis first asks for it."""

    def __init__(self, spark: SparkSession, locations: Locations):
        self.spark, self.locations = spark, locations

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self.locations.read(self.spark, name)
        return self[name]


def run_analysis(spark: SparkSession, locations: Locations, name: str) -> DataFrame:
    """Run one of the ten analyses on the tables it needs, write its result in order and return it.

    ``position`` numbers the written rows from 1. For CSV files with line breaks in
    texts, set the reader option ``multiLine`` in ``locations``.
    """
    result = ANALYSES[name](_OnDemand(spark, locations))
    # A result has one row for a label or less, so a single task can number it.
    numbered = result.select(F.row_number().over(Window.orderBy(*result_order(name))).alias("position"), *result.columns)
    numbered.coalesce(1).write.mode("overwrite").parquet(locations.output_path(name))
    return spark.read.schema(numbered.schema).parquet(locations.output_path(name))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the ten crash analyses and write their results.")
    parser.add_argument("--locations", required=True, help="JSON file: environment -> input_dir, output_dir, ...")
    parser.add_argument("--env", required=True, help="environment to run in")
    parser.add_argument("--only", choices=sorted(ANALYSES), help="run this analysis alone")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="result format")
    args = parser.parse_args(argv)
    from crashlens.session import build_session

    with open(args.locations, encoding="utf-8") as handle:
        locations = Locations.resolve(json.load(handle), args.env)
    spark = build_session("crash-report")
    if args.only:
        run_analysis(spark, locations, args.only).orderBy("position").show(truncate=False)
    else:
        run_crash_report(spark, locations, result_format=args.format).show(truncate=False)


if __name__ == "__main__":
    main()


def _report_manifest_sql() -> str:
    """Reference SQL for the manifest: the row count of each analysis's own reference query."""
    queries = {
        "male_fatality_crash_count": A.MALE_FATALITY_CRASH_COUNT_SQL,
        "two_wheeler_count": A.TWO_WHEELER_COUNT_SQL,
        "top_makes_fatal_no_airbag": A.TOP_MAKES_FATAL_NO_AIRBAG_SQL,
        "licensed_hit_and_run_count": A.LICENSED_HIT_AND_RUN_COUNT_SQL,
        "top_state_non_female": A.TOP_STATE_NON_FEMALE_SQL,
        "makes_by_casualty_rank": A.MAKES_BY_CASUALTY_RANK_SQL,
        "top_ethnicity_by_body_style": A.TOP_ETHNICITY_BY_BODY_STYLE_SQL,
        "top_alcohol_zip_codes": A.TOP_ALCOHOL_ZIP_CODES_SQL,
        "insured_severe_no_property_count": A.INSURED_SEVERE_NO_PROPERTY_COUNT_SQL,
        "top_speeding_makes": A.TOP_SPEEDING_MAKES_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS analysis, COUNT(*) AS rows_written FROM ({sql})" for name, sql in queries.items()
    )


CRASH_REPORT_JOB_SQL = _report_manifest_sql()
