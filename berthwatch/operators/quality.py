"""Data quality of the report archive: profiling, validation with reasons, exact dedupe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwatch.functions.time import parse_event_time
from berthwatch.schema import REPORT_COLUMNS


def _outside(c: str, lo: float, hi: float) -> Column:
    return ~F.col(c).between(lo, hi)


def rule_checks() -> list[tuple[str, Column]]:
    """Detection rules in order, as (reason, failing condition).  NULL counts as not failing."""
    return [
        ("null_mmsi", F.col("MMSI").isNull()),
        ("missing_position", F.col("LAT").isNull() | F.col("LON").isNull()),
        ("no_position", _outside("LAT", -90.0, 90.0) | _outside("LON", -180.0, 180.0)),
        (
            "bad_time",
            F.col("BaseDateTime").isNull() | parse_event_time("BaseDateTime").isNull(),
        ),
    ]


def failure_reason() -> Column:
    """The first failing rule's name, or NULL when a report is usable for detection."""
    expr = None
    for reason, failing in reversed(rule_checks()):
        hit = F.coalesce(failing, F.lit(False))
        expr = F.when(hit, F.lit(reason)) if expr is None else F.when(hit, F.lit(reason)).otherwise(expr)
    return expr


def with_reason(reports: DataFrame) -> DataFrame:
    return reports.select(*REPORT_COLUMNS, failure_reason().alias("reason"))


def quarantined(reports: DataFrame) -> DataFrame:
    """Reports that fail a rule, unchanged and with repeats, plus the reason."""
    return with_reason(reports).where(F.col("reason").isNotNull())


def clean(reports: DataFrame) -> DataFrame:
    """Reports that pass every rule, unchanged and with repeats."""
    return with_reason(reports).where(F.col("reason").isNull()).select(*REPORT_COLUMNS)


def dedupe(reports: DataFrame) -> DataFrame:
    """Exact repeats removed: one row per distinct 17-column row, NULL equal to NULL."""
    return reports.select(*REPORT_COLUMNS).distinct()


def not_held(candidates: DataFrame, archive: DataFrame) -> DataFrame:
    """The distinct candidates that equal no archive row in all 17 columns, NULL equal to NULL.

    Only archive rows that share a candidate's id and time text are compared in full, so a small
    load moves little of a large archive.  Candidates need both.
    """
    new = candidates.select(*REPORT_COLUMNS)
    keys = new.select("MMSI", "BaseDateTime").distinct()
    alike = archive.join(keys, ["MMSI", "BaseDateTime"], "left_semi").select(*REPORT_COLUMNS).distinct()
    return new.subtract(alike)


def _issue_flags() -> list[tuple[str, Column]]:
    rules = dict(rule_checks())
    all_null = F.lit(True)
    for c in REPORT_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    return [
        ("all_null", all_null),
        ("null_mmsi", rules["null_mmsi"]),
        ("missing_position", rules["missing_position"]),
        ("no_position", rules["no_position"]),
        ("bad_time", rules["bad_time"]),
        ("heading_unavailable", F.col("Heading") == 511),
        ("speed_unavailable", F.col("SOG") == 102.3),
        ("course_unavailable", F.col("COG") == 360),
        ("imo_placeholder", F.col("IMO") == "IMO0000000"),
        ("zero_size", (F.col("Length") == 0) | (F.col("Width") == 0)),
        ("name_untidy", F.col("VesselName").rlike(r"^\s|\s$|@$")),
    ]


def quality_profile(reports: DataFrame) -> DataFrame:
    """Counts of each kind of dirt, one row per issue, zero counts included.

    One shuffle: rows are first grouped on all 17 columns (map-side combined, so repeats and a
    hot all-NULL row collapse early); every issue is then a weighted sum over the groups, and
    repeated_row is the copies beyond the first.
    """
    groups = reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    sums = [F.sum("_n").alias("rows")]
    names = ["rows"]
    for name, flag in _issue_flags():
        sums.append(F.sum(F.when(F.coalesce(flag, F.lit(False)), F.col("_n")).otherwise(0)).alias(name))
        names.append(name)
    sums.append(F.sum(F.col("_n") - 1).alias("repeated_row"))
    names.append("repeated_row")
    totals = groups.agg(*sums)
    stack = ", ".join(f"'{n}', CAST(COALESCE({n}, 0) AS BIGINT)" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) AS (issue, count)")
