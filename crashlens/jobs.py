"""Runnable jobs: one function per job, taking a session and the folder that
holds the crash tables (``<data_dir>/<table>.parquet``).

These are the entry points a scheduler or ``spark-submit`` wrapper calls.
Each reads only the tables it needs (scans are lazy and column-pruned) and
returns the job's result DataFrame; jobs that also write tables put them
under ``crashlens.session.job_output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import analyses as A
from crashlens.plans import approx as Approx
from crashlens.plans import circumstances as Circumstances
from crashlens.plans import courts as Courts
from crashlens.plans import extracts as Extracts
from crashlens.plans import facts as Facts
from crashlens.plans import forecast as Forecast
from crashlens.plans import graph as Graph
from crashlens.plans import history as History
from crashlens.plans import maintained as Maintained
from crashlens.plans import places as Places
from crashlens.plans import quality as Q
from crashlens.plans import release as Release
from crashlens.plans import report as Report
from crashlens.plans import risk_factors as RiskFactors
from crashlens.plans import risk_model as Risk
from crashlens.plans import search as Search
from crashlens.plans import sequences as Sequences
from crashlens.plans import timeline as Time
from crashlens.schema import TABLE_NAMES
from crashlens.session import job_output_dir
from crashlens.sources import ingest as Ingest
from crashlens.sources.tables import Locations, read_table, read_tables, table_path
from crashlens.streaming import alerts as StreamAlerts
from crashlens.streaming import fatalities as StreamFatalities
from crashlens.streaming import reports as StreamReports
from crashlens.streaming import units as StreamUnits


def _read(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, t) for t in tables]


# --- the ten analyses --------------------------------------------------------------------------


def male_fatality_crash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes whose killed males' summed death count exceeds 2."""
    (persons,) = _read(spark, data_dir, "crash_persons")
    return A.male_fatality_crash_count(persons)


def two_wheeler_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows whose body style is a two-wheeler."""
    (units,) = _read(spark, data_dir, "crash_units")
    return A.two_wheeler_count(units)


def top_makes_fatal_no_airbag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 car makes paired with a killed driver whose airbag did not deploy."""
    persons, units = _read(spark, data_dir, "crash_persons", "crash_units")
    return A.top_makes_fatal_no_airbag(persons, units)


def licensed_hit_and_run_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of licensed drivers and hit-and-run unit rows of the same unit."""
    persons, units = _read(spark, data_dir, "crash_persons", "crash_units")
    return A.licensed_hit_and_run_count(persons, units)


def top_state_non_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence state with the most non-female person-unit pairs."""
    persons, units = _read(spark, data_dir, "crash_persons", "crash_units")
    return A.top_state_non_female(persons, units)


def makes_by_casualty_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes at places 3 to 5 by injuries plus deaths."""
    (units,) = _read(spark, data_dir, "crash_units")
    return A.makes_by_casualty_rank(units)


def top_ethnicity_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent person ethnicity per body style."""
    units, persons = _read(spark, data_dir, "crash_units", "crash_persons")
    return A.top_ethnicity_by_body_style(units, persons)


def top_alcohol_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 driver zips among persons of alcohol-involved cars."""
    units, persons = _read(spark, data_dir, "crash_units", "crash_persons")
    return A.top_alcohol_zip_codes(units, persons)


def insured_severe_no_property_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crashes with an insured, severely damaged unit and no property entry."""
    units, damages = _read(spark, data_dir, "crash_units", "crash_damages")
    return A.insured_severe_no_property_count(units, damages)


def top_speeding_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 makes (ties kept) by speeding ⋈ endorsement ⋈ restriction ⋈ eligible unit rows."""
    charges, endorsements, restrictions, units = _read(
        spark, data_dir, "unit_charges", "unit_endorsements", "unit_restrictions", "crash_units"
    )
    return A.top_speeding_makes(charges, endorsements, restrictions, units)


# --- intermediate results of the analyses --------------------------------------------------------


def male_fatality_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crashes counted by male_fatality_crash_count, with their totals."""
    (persons,) = _read(spark, data_dir, "crash_persons")
    return A.male_fatality_crashes(persons)


def multi_two_wheeler_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with more than one two-wheeler unit row."""
    (units,) = _read(spark, data_dir, "crash_units")
    return A.multi_two_wheeler_crashes(units)


def alcohol_car_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car unit rows with an alcohol contributing factor."""
    (units,) = _read(spark, data_dir, "crash_units")
    return A.alcohol_car_count(units)


def insured_severe_no_property_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-damage pairs behind insured_severe_no_property_count."""
    units, damages = _read(spark, data_dir, "crash_units", "crash_damages")
    return A.insured_severe_no_property_rows(units, damages)


def eligible_unit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows in a top-10 colour and a top-25 speeding state."""
    charges, units = _read(spark, data_dir, "unit_charges", "crash_units")
    return A.eligible_unit_count(charges, units)


def top_unit_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most frequent unit colours."""
    (units,) = _read(spark, data_dir, "crash_units")
    return A.top_unit_colors(units)


def top_speeding_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 licence states with the most speeding charge-unit pairs."""
    charges, units = _read(spark, data_dir, "unit_charges", "crash_units")
    return A.top_speeding_states(charges, units)


def licensed_speeding_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit key: speeding, endorsement and restriction rows and their product."""
    charges, endorsements, restrictions = _read(spark, data_dir, "unit_charges", "unit_endorsements", "unit_restrictions")
    return A.licensed_speeding_multiplicity(charges, endorsements, restrictions)


# --- data quality and clean-up -------------------------------------------------------------------


def charge_text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge rows per normalised charge text, with a speeding flag."""
    (charges,) = _read(spark, data_dir, "unit_charges")
    return Q.charge_text_counts(charges)


def driver_zip_clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows per cleaned five-digit zip."""
    (persons,) = _read(spark, data_dir, "crash_persons")
    return Q.driver_zip_clean_counts(persons)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, NULL, NA, padding and distinct counts for every column of the seven tables."""
    return Q.column_quality_profile(spark, read_tables(spark, data_dir))


def unit_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit keys on several rows, split into versions and exact copies."""
    (units,) = _read(spark, data_dir, "crash_units")
    return Q.unit_key_duplicates(units)


def orphan_person_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person keys whose unit is missing from crash_units."""
    persons, units = _read(spark, data_dir, "crash_persons", "crash_units")
    return Q.orphan_person_keys(persons, units)


def death_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes whose unit deaths differ from their killed person records."""
    units, persons = _read(spark, data_dir, "crash_units", "crash_persons")
    return Q.death_count_mismatches(units, persons)


def crashes_missing_property_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with no damaged-property row or an empty one."""
    units, damages = _read(spark, data_dir, "crash_units", "crash_damages")
    return Q.crashes_missing_property_entry(units, damages)


def report_severity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes whose amended report changed the severity."""
    (reports,) = _read(spark, data_dir, "crash_reports")
    return Q.report_severity_changes(reports)


def crash_units_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest received version of every unit key."""
    (units,) = _read(spark, data_dir, "crash_units")
    return Q.crash_units_current(units)


def crash_reports_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest report version of every crash."""
    (reports,) = _read(spark, data_dir, "crash_reports")
    return Q.crash_reports_current(reports)


def units_where_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows matching the default SQL filter (hit-and-run units with injuries)."""
    (units,) = _read(spark, data_dir, "crash_units")
    return Q.units_where_expression(units)


def top_values_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent values, ties kept, of the ranked label columns."""
    units, persons = _read(spark, data_dir, "crash_units", "crash_persons")
    return Q.top_values_by_column(units, persons)


# --- facts ---------------------------------------------------------------------------------------


def person_unit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the person-unit wide table and return it as written."""
    persons, units = _read(spark, data_dir, "crash_persons", "crash_units")
    target = f"{job_output_dir(spark, 'person_unit_facts', data_dir)}/table"
    facts = Facts.person_unit_facts(persons, units)
    facts.write.mode("overwrite").parquet(target)
    return spark.read.schema(facts.schema).parquet(target)


def unit_fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit key: rows in each unit-level table."""
    units, persons, charges, endorsements, restrictions = _read(
        spark, data_dir, "crash_units", "crash_persons", "unit_charges", "unit_endorsements", "unit_restrictions"
    )
    return Facts.unit_fact_summary(units, persons, charges, endorsements, restrictions)


def crash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crash: report presence, units, persons, deaths and damage rows."""
    reports, units, persons, damages = _read(spark, data_dir, "crash_reports", "crash_units", "crash_persons", "crash_damages")
    return Facts.crash_summary(reports, units, persons, damages)


# --- time ------------------------------------------------------------------------------------------


def crash_counts_by_hour_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and fatal crashes per one-hour window."""
    (reports,) = _read(spark, data_dir, "crash_reports")
    return Time.crash_counts_by_hour_window(reports)


def rolling_7day_killed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Killed persons per day and over the trailing week."""
    reports, persons = _read(spark, data_dir, "crash_reports", "crash_persons")
    return Time.rolling_7day_killed(reports, persons)


def report_delay_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median first-report delay and late share per county."""
    (reports,) = _read(spark, data_dir, "crash_reports")
    return Time.report_delay_by_county(reports)


def fatal_crashes_by_county_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal crashes and killed persons per county and month."""
    reports, persons = _read(spark, data_dir, "crash_reports", "crash_persons")
    return Time.fatal_crashes_by_county_month(reports, persons)


def alcohol_crashes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alcohol-related units and crashes per hour of day."""
    units, reports = _read(spark, data_dir, "crash_units", "crash_reports")
    return Time.alcohol_crashes_by_hour(units, reports)


def top_makes_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most frequent makes per licence state over current units, ties kept."""
    (units,) = _read(spark, data_dir, "crash_units")
    return Q.top_makes_per_state(units)


def hit_and_run_share_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit-and-run units and their share per make over current motor-vehicle units."""
    (units,) = _read(spark, data_dir, "crash_units")
    return Q.hit_and_run_share_by_make(units)


# --- sketches, graph, model ----------------------------------------------------------------------


def approx_distinct_crashes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct crashes per licence state."""
    (units,) = _read(spark, data_dir, "crash_units")
    return Approx.approx_distinct_crashes_by_state(units)


def approx_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent makes."""
    (units,) = _read(spark, data_dir, "crash_units")
    return Approx.approx_top_makes(units)


def approx_report_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay percentiles per county."""
    (reports,) = _read(spark, data_dir, "crash_reports")
    return Approx.approx_report_delay_quantiles(reports)


def approx_distinct_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct VINs."""
    (units,) = _read(spark, data_dir, "crash_units")
    return Approx.approx_distinct_vins(units)


def repeat_vehicle_crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes linked through shared VINs, grouped by connected component."""
    (units,) = _read(spark, data_dir, "crash_units")
    return Graph.repeat_vehicle_crash_groups(units)


def fatality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the risk model, write scores and held-out ROC area, return the scores."""
    (units,) = _read(spark, data_dir, "crash_units")
    folder = job_output_dir(spark, "fatality_risk_model", data_dir)
    result = Risk.fatality_risk_model(units)
    result.scores.write.mode("overwrite").parquet(f"{folder}/scores")
    result.release()
    spark.createDataFrame([(result.held_out_auc,)], "held_out_auc double").write.mode("overwrite").parquet(
        f"{folder}/metrics"
    )
    return spark.read.schema(result.scores.schema).parquet(f"{folder}/scores")


# --- history and circumstances -----------------------------------------------------------------


def vin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each VIN's crashes and makes in order of time, to find inconsistent makes."""
    return History.vin_history(*_read(spark, data_dir, "crash_units", "crash_reports"))


def death_count_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths known 30, 90, 180 and 365 days after the crashes of each month."""
    return History.death_count_development(*_read(spark, data_dir, "crash_units", "crash_reports"))


def charge_outcome_by_alcohol_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges per person for each alcohol test result."""
    return Circumstances.charge_outcome_by_alcohol_result(*_read(spark, data_dir, "crash_persons", "unit_charges"))


def speeding_excess_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injuries and deaths by the speed over the limit that citations state."""
    return Circumstances.speeding_excess_severity(*_read(spark, data_dir, "unit_charges", "crash_units"))


def narrative_words_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the narratives with their share of fatal crashes."""
    return Circumstances.narrative_words_by_severity(*_read(spark, data_dir, "crash_reports"))


def contributing_factor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributing factors that occur together in at least one crash in a hundred."""
    return Circumstances.contributing_factor_sets(*_read(spark, data_dir, "crash_units"))


def units_known_at_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of a crash's units when each version of its report came in."""
    return Sequences.units_known_at_report(*_read(spark, data_dir, "crash_reports", "crash_units"))


# --- forecasts and searches ------------------------------------------------------------------------


def county_crash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly crashes of each county, forecast for the latest year and the next; writes the latest year's error."""
    forecasts = Forecast.county_crash_forecast(*_read(spark, data_dir, "crash_reports"))
    folder = job_output_dir(spark, "county_crash_forecast", data_dir)
    forecasts.write.mode("overwrite").parquet(f"{folder}/forecasts")
    written = spark.read.schema(forecasts.schema).parquet(f"{folder}/forecasts")
    Forecast.forecast_error(written).write.mode("overwrite").parquet(f"{folder}/error")
    return written


def crash_frequency_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weeks between which the frequency of a county's crashes changed lastingly."""
    return Forecast.crash_frequency_shifts(*_read(spark, data_dir, "crash_reports"))


def crash_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes of a county that follow each other within 30 minutes, as the earlier may have caused the later."""
    return Sequences.crash_series(*_read(spark, data_dir, "crash_reports"))


def misread_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """VINs that differ in one character, so one of them may be misread."""
    return Search.misread_vins(*_read(spark, data_dir, "crash_units"))


def narrative_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word index of the narratives; return the reports that best tell of an odor of alcohol."""
    folder = job_output_dir(spark, "narrative_search", data_dir)
    Search.write_narrative_index(*_read(spark, data_dir, "crash_reports"), folder)
    return Search.search_narratives(spark, folder, "odor of alcoholic beverage", 20)


# --- places, courts and publication ------------------------------------------------------------------


def road_crash_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each crash with its road segment; return crashes and crash rate of every segment."""
    locations, segments, reports = _read(spark, data_dir, "crash_locations", "road_segments", "crash_reports")
    placed = Places.crash_segments(locations, segments)
    folder = job_output_dir(spark, "road_crash_rates", data_dir)
    placed.write.mode("overwrite").parquet(folder)
    return Places.road_crash_rates(spark.read.schema(placed.schema).parquet(folder), segments, reports)


def ambulance_post_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 sites for ambulance posts that reach the most crashes with grave injuries, in order of choice."""
    return Places.ambulance_post_sites(*_read(spark, data_dir, "crash_locations", "crash_reports", "road_segments"))


def citation_case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of citations' court cases that end in each outcome within so many days, open cases allowed for."""
    return Courts.citation_case_outcomes(*_read(spark, data_dir, "citation_cases", "unit_charges"))


def person_public_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return person records in which at least ten look alike; write the persons at each level, withheld ones too."""
    levels = Release.release_levels(*_read(spark, data_dir, "crash_persons"))
    folder = job_output_dir(spark, "person_public_release", data_dir)
    levels.where("detail_level IS NOT NULL").write.mode("overwrite").parquet(f"{folder}/persons")
    levels.groupBy("detail_level").count().write.mode("overwrite").parquet(f"{folder}/persons_by_level")
    return spark.read.schema(levels.schema).parquet(f"{folder}/persons")


# --- jobs that write tables ------------------------------------------------------------------------


def exact_copy_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write de-duplicated copies of the seven tables; return per-table counts."""
    return Extracts.exact_copy_removal(spark, read_tables(spark, data_dir), job_output_dir(spark, "exact_copy_removal", data_dir))


def crash_subset_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crashes with id divisible by 100 from every table; return per-table counts."""
    return Extracts.crash_subset_extract(
        spark, read_tables(spark, data_dir), job_output_dir(spark, "crash_subset_extract", data_dir)
    )


def crash_tables_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven raw tables with declared schemas and a quarantine; return per-table counts."""
    raw = {name: spark.read.parquet(table_path(data_dir, name)) for name in TABLE_NAMES}
    return Ingest.crash_tables_ingest(spark, raw, job_output_dir(spark, "crash_tables_ingest", data_dir))


def crash_tables_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven tables in folders by crash year; return rows and crashes of each."""
    return Maintained.crash_tables_by_year(spark, read_tables(spark, data_dir), job_output_dir(spark, "crash_tables_by_year", data_dir))


def crash_labels_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables with their labels in standard form; return what changed by column."""
    tables = read_tables(spark, data_dir, Maintained.LABELLED_TABLES)
    return Maintained.crash_labels_standardize(spark, tables, job_output_dir(spark, "crash_labels_standardize", data_dir))


def crash_units_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each unit with the period in which it was the latest."""
    history = History.crash_units_history(*_read(spark, data_dir, "crash_units"))
    folder = job_output_dir(spark, "crash_units_history", data_dir)
    history.write.mode("overwrite").parquet(folder)
    return spark.read.schema(history.schema).parquet(folder)


def crash_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten analyses for a ``local`` environment reading ``data_dir``; return the manifest."""
    location_map = {
        "local": {"input_dir": data_dir, "output_dir": job_output_dir(spark, "crash_report_job", data_dir)}
    }
    return Report.run_crash_report(spark, Locations.resolve(location_map, "local"))


# --- streams -------------------------------------------------------------------------------------


def _stream_path(data_dir: str, table: str) -> str:
    """Location of a table as a pattern: a stream reads a folder of files or a single file only by such a path."""
    return table_path(data_dir, table)[:-1] + "[t]"


def crash_units_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream crash_units into the current units table; return the table."""
    base = job_output_dir(spark, "crash_units_stream_upsert", data_dir)
    return StreamUnits.crash_units_stream_upsert(spark, _stream_path(data_dir, "crash_units"), base)


def crash_reports_stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream crash_reports into daily crash counts, late reports set aside; return the counts."""
    base = job_output_dir(spark, "crash_reports_stream_daily", data_dir)
    return StreamReports.crash_reports_stream_daily(spark, _stream_path(data_dir, "crash_reports"), base)


def male_fatality_crashes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream crash_persons into the male-fatality crash table; return it."""
    base = job_output_dir(spark, "male_fatality_crashes_stream", data_dir)
    return StreamFatalities.male_fatality_crashes_stream(spark, _stream_path(data_dir, "crash_persons"), base)


def fatal_crash_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream crash_units and crash_reports into one table of alerts on fatal crashes; return it."""
    sources = [_stream_path(data_dir, table) for table in ("crash_units", "crash_reports")]
    return StreamAlerts.fatal_crash_alerts_stream(spark, *sources, job_output_dir(spark, "fatal_crash_alerts_stream", data_dir))


# --- outcome breakdowns ------------------------------------------------------------------------------


def fatal_share_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, fatal crashes and fatal share per weather condition."""
    (reports,) = _read(spark, data_dir, "crash_reports")
    return RiskFactors.fatal_share_by_weather(reports)


def speeding_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers, drivers cited for speeding and their share per ten-year age band."""
    persons, charges = _read(spark, data_dir, "crash_persons", "unit_charges")
    return RiskFactors.speeding_rate_by_age_band(persons, charges)


def crash_severity_trend_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, fatal and serious-injury crashes per county and crash year."""
    (reports,) = _read(spark, data_dir, "crash_reports")
    return RiskFactors.crash_severity_trend_by_county(reports)
