"""Column names, types, domains and defaults of the encounter data model."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# Export headers of the landed CSV files, mapped to our column names, in the
# order of the encounter table.
EXPORT_HEADERS: dict[str, str] = {
    "PATIENT ID": "patient_id",
    "ADMISSION DATE": "admission_ts",
    "DISCHARGE DATE": "discharge_ts",
    "AGE": "age",
    "DEPARTMENT/SPECIALTY": "department",
    "ADMISSION TYPE": "admission_type",
    "PAYER": "payer",
    "LENGTH OF STAY": "length_of_stay",
    "HOSPITAL CHARGES": "charges",
    "READMISSION": "readmission",
    "CLIENT SATISFACTION": "satisfaction",
    "WAITING TIME": "waiting_minutes",
    "SCALE": "likert",
}

ENCOUNTER_COLUMNS: list[str] = list(EXPORT_HEADERS.values())

# The raw encounter table: charges still text, as exported.
ENCOUNTER_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("admission_ts", T.TimestampNTZType()),
        T.StructField("discharge_ts", T.TimestampNTZType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("department", T.StringType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("payer", T.StringType()),
        T.StructField("length_of_stay", T.DoubleType()),
        T.StructField("charges", T.StringType()),
        T.StructField("readmission", T.StringType()),
        T.StructField("satisfaction", T.StringType()),
        T.StructField("waiting_minutes", T.DoubleType()),
        T.StructField("likert", T.StringType()),
    ]
)

TEXT_COLUMNS = [f.name for f in ENCOUNTER_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# Money is exact: cents in a decimal, summed without rounding error.
MONEY_TYPE = "decimal(18,2)"

# Patient id that stands for every unregistered walk-in.
PLACEHOLDER_PATIENT = "P0000000000"

INPATIENT = "INPATIENT"
OUTPATIENT = "OUTPATIENT"

# Dashboard section names, as a request spells them.
SECTIONS = ["Patients Trend", "Operating Performance", "Patient Satisfaction", "Financial Performance"]

# The five satisfaction-scale levels, worst to best.
LIKERT_LEVELS = ["VERY UNSATISFIED", "UNSATISFIED", "AVERAGE", "SATISFIED", "HAPPY"]

# Closed age ranges of the treatment-cost report: (label, lowest, highest).
COST_AGE_RANGES = [("1-17", 1, 17), ("18-64", 18, 64), ("65-90", 65, 90)]

# Right-closed age bands of the revenue report: edges and labels.
REVENUE_AGE_EDGES = [0, 18, 35, 50, 65, 80, 100]
REVENUE_AGE_LABELS = ["0-18", "19-35", "36-50", "51-65", "66-80", "81-100"]

MONTH_COLUMNS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Business defaults.
DEFAULT_BED_CAPACITY = 150
DEFAULT_TARGET_PCT = 85.0
DEFAULT_TOP_N = 10
# Occupancy bands: below the first bound is low, below the second medium.
OCCUPANCY_BANDS = (33.0, 66.0)


@dataclass(frozen=True)
class Period:
    """An inclusive reporting period of admission dates.

    A row is in the period when ``start 00:00 <= admission_ts <= end 00:00``:
    a time of day on the end date falls outside, yet the end date still counts
    as a whole day in per-day figures.
    """

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> "Period":
        def as_date(v: str | dt.date) -> dt.date:
            return v if isinstance(v, dt.date) else dt.date.fromisoformat(v)

        return cls(as_date(start), as_date(end))

    @property
    def ordered(self) -> bool:
        return self.start <= self.end

    @property
    def days(self) -> int:
        """Calendar days from start to end, both included."""
        return (self.end - self.start).days + 1

    def require_ordered(self) -> "Period":
        if not self.ordered:
            raise ValueError(f"period start {self.start} is after its end {self.end}")
        return self


DEFAULT_PERIOD = Period(dt.date(2017, 1, 1), dt.date(2020, 12, 31))
