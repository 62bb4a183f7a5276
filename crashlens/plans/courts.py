"""How citations end in court."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.labels import WHITE_SPACE, is_speeding_charge

DAY_MICROS = 86_400_000_000


def citation_case_outcomes(cases: DataFrame, charges: DataFrame) -> DataFrame:
    """Share of court cases that have ended in each outcome so many days after filing, by kind of charge.

    Cases that are still open count among those at risk up to the last day on which the table shows them. So the
    shares are those to expect once all cases have ended (the Aalen-Johansen estimate of cumulative incidence),
    and a rush of recent filings doesn't lower them. After the first count, rows are days and outcomes, not cases.
    """
    last_seen = cases.agg(F.greatest(F.max("FILED_AT"), F.max("DISPOSED_AT")).alias("at")).first()["at"]
    speeding = F.max(F.coalesce(is_speeding_charge(), F.lit(False))).alias("speeding")
    charged = charges.groupBy("CRASH_ID", "CITATION_NBR").agg(speeding)
    group = F.when(F.col("speeding"), "SPEEDING").when(~F.col("speeding"), "OTHER").otherwise("UNMATCHED")
    followed = F.unix_micros(F.coalesce("DISPOSED_AT", F.lit(last_seen).cast("timestamp"))) - F.unix_micros("FILED_AT")
    facts = cases.dropDuplicates(["CASE_ID"]).join(charged, ["CRASH_ID", "CITATION_NBR"], "left").select(
        group.alias("charge_group"),
        F.greatest(F.lit(0), F.floor(followed / DAY_MICROS)).cast("int").alias("days"),
        F.col("DISPOSED_AT").isNotNull().alias("ended"),
        F.upper(F.regexp_replace("DISPOSITION_ID", rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")).alias("outcome"),
        F.coalesce("FINE_CENTS", F.lit(0)).alias("fine"),
    )
    counts = facts.groupBy("charge_group", "days", "ended", "outcome").agg(F.count("*").alias("cases"), F.sum("fine").alias("fine_cents"))

    by_group = Window.partitionBy("charge_group")
    daily = counts.groupBy("charge_group", "days").agg(F.sum("cases").alias("all"), F.sum(F.when(F.col("ended"), F.col("cases")).otherwise(0)).alias("ended_cases"))
    at_risk = F.sum("all").over(by_group.orderBy(F.desc("days")))
    still_open = F.product(1 - F.col("ended_cases") / F.col("at_risk")).over(by_group.orderBy("days").rowsBetween(Window.unboundedPreceding, -1))
    daily = daily.withColumn("at_risk", at_risk).withColumn("still_open", F.coalesce(still_open, F.lit(1.0)))
    ended = counts.where("ended").join(daily.select("charge_group", "days", "at_risk", "still_open"), ["charge_group", "days"])
    share = F.sum(F.col("still_open") * F.col("cases") / F.col("at_risk")).over(Window.partitionBy("charge_group", "outcome").orderBy("days"))
    return ended.select("charge_group", "days", "outcome", "cases", "fine_cents", "at_risk", share.alias("ended_share"))


CITATION_CASE_OUTCOMES_SQL = """
WITH seen AS (SELECT greatest(MAX(FILED_AT), COALESCE(MAX(DISPOSED_AT), MAX(FILED_AT))) AS last_seen FROM citation_cases),
charged AS (SELECT CRASH_ID, CITATION_NBR, bool_or(COALESCE(contains(CHARGE, 'SPEED'), false)) AS speeding FROM unit_charges GROUP BY ALL),
facts AS (
  SELECT CASE WHEN speeding THEN 'SPEEDING' WHEN NOT speeding THEN 'OTHER' ELSE 'UNMATCHED' END AS charge_group,
         CAST(greatest(0, floor((epoch_us(COALESCE(DISPOSED_AT, last_seen)) - epoch_us(FILED_AT)) / 86400000000)) AS INTEGER) AS days,
         DISPOSED_AT IS NOT NULL AS ended, upper(regexp_replace(DISPOSITION_ID, '^\\s+|\\s+$', '', 'g')) AS outcome, FINE_CENTS
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CASE_ID) AS rn FROM citation_cases) c CROSS JOIN seen
  LEFT JOIN charged USING (CRASH_ID, CITATION_NBR) WHERE rn = 1),
days AS (
  SELECT d.charge_group, d.days, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE f.ended AND f.days = d.days) AS ended_cases
  FROM (SELECT DISTINCT charge_group, days FROM facts) d JOIN facts f ON f.charge_group = d.charge_group AND f.days >= d.days GROUP BY ALL),
survival AS (
  SELECT *, COALESCE(product(1 - ended_cases / at_risk) OVER (PARTITION BY charge_group ORDER BY days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS s
  FROM days),
ends AS (
  SELECT charge_group, days, outcome, COUNT(*) AS cases, CAST(COALESCE(SUM(FINE_CENTS), 0) AS BIGINT) AS fine_cents FROM facts WHERE ended GROUP BY ALL)
SELECT charge_group, days, outcome, cases, fine_cents, at_risk,
       SUM(s * cases / at_risk) OVER (PARTITION BY charge_group, outcome ORDER BY days) AS ended_share
FROM ends JOIN survival USING (charge_group, days)
"""
