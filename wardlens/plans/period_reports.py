"""The dashboard's figures and exports for many periods, from one table of sums.

``section_sums`` reads the encounters once and adds them up per half-day slot,
over all rows and per department, payer and so on (grouping sets). That table
grows with days and groups, not with encounters. Every figure and export of a
section is then put together from it for each request's own period.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.bands import band_by_ranges, band_position
from wardlens.functions.calendar import month_start, year_month
from wardlens.operators.periods import block_sums, slot_day, time_slot, totals_per_period
from wardlens.plans.common import answer, charge, flag, is_inpatient, is_outpatient
from wardlens.plans.operations import occupancy_band
from wardlens.schema import COST_AGE_RANGES, LIKERT_LEVELS, MONEY_TYPE, MONTH_COLUMNS, REVENUE_AGE_EDGES, REVENUE_AGE_LABELS

#: The columns by which each section's sums are kept, besides those over all rows.
SECTION_GROUPS = {
    "Patients Trend": ["department", "payer"],
    "Operating Performance": ["department", "payer", "age_group"],
    "Patient Satisfaction": ["department"],
    "Financial Performance": ["department", "payer", "admission_type", "age_band"],
}
ALL_ROWS = "all rows"


def _count(cond: Column) -> Column:
    """1 for rows that meet the condition, else 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def _with_count(name: str, value: Column) -> dict[str, Column]:
    """The measures that give a mean: the values' sum and how many there are."""
    return {name: value, f"{name}_n": _count(value.isNotNull())}


def _section_measures(section: str) -> dict[str, Column]:
    """What each section adds up, per row; ``rows`` counts them."""
    inpatient, outpatient = is_inpatient(), is_outpatient()
    stay, cost = F.col("length_of_stay"), F.col("charge")
    if section == "Patients Trend":
        return {
            **_with_count("age", F.col("age")),
            "typed": _count(F.col("admission_type").isNotNull()),
            "inpatient": _count(inpatient),
            "outpatient": _count(outpatient),
        }
    if section == "Operating Performance":
        return {
            **_with_count("los", stay),
            **_with_count("inpatient_los", F.when(inpatient, stay)),
            **_with_count("flags", F.col("flag")),
            **_with_count("cost", cost),
            "inpatient": _count(inpatient),
            "inpatient_ids": _count(inpatient & F.col("patient_id").isNotNull()),
        }
    if section == "Patient Satisfaction":
        return {
            **_with_count("wait", F.col("waiting_minutes")),
            "yes": _count(F.col("answer") == "yes"),
            "no": _count(F.col("answer") == "no"),
            "exact_yes": _count(F.col("satisfaction") == "Yes"),
            "answered": _count(F.col("satisfaction").isNotNull()),
            "rated": _count(F.col("likert").isNotNull()),
            **{f"level_{i}": _count(F.col("likert") == level) for i, level in enumerate(LIKERT_LEVELS)},
        }
    return {
        "cost": cost,
        "inpatient_cost": F.when(inpatient, cost),
        "inpatient_los": F.when(inpatient, stay),
        "outpatient_cost": F.when(outpatient, cost),
        "outpatient": _count(outpatient),
    }


def section_sums(
    encounters: DataFrame, sections: Iterable[str], slot: Column | None = None, further: Mapping[str, Column] | None = None
) -> DataFrame:
    """All that the sections' figures and exports need, in one pass over the encounters.

    One row per time slot and group: ``grouped_by`` names the column that the
    rows are grouped by (or says all rows) and ``key`` holds its value. ``year``
    and ``month`` are those of the slot. ``slot`` may put rows of one month
    together, and ``further`` names measures to add up besides the sections' own.
    """
    sections = list(sections)
    groups = sorted({g for s in sections for g in SECTION_GROUPS[s]})
    measures = {"rows": F.lit(1).cast("bigint"), **(further or {})}
    for section in sections:
        measures |= _section_measures(section)
    rows = encounters.where(F.col("admission_ts").isNotNull()).withColumns(
        {
            "charge": charge(),
            "flag": flag(),
            "answer": answer(),
            "age_group": band_by_ranges(F.col("age"), COST_AGE_RANGES),
            "age_band": band_position(F.col("age"), REVENUE_AGE_EDGES).cast("string"),
        }
    )
    # Measures get names of their own here, so that they can't be taken for the table's columns.
    values = rows.select((time_slot() if slot is None else slot).alias("slot"), *groups, *[m.alias(f"sum_{n}") for n, m in measures.items()])
    grouped_by, key = F.lit(ALL_ROWS), F.lit(None).cast("string")
    for g in groups:
        grouped_by = F.when(F.grouping(g) == 0, F.lit(g)).otherwise(grouped_by)
        key = F.coalesce(F.col(g), key)
    sets = [["slot"], *[["slot", g] for g in groups]]
    sums = values.groupingSets(sets, "slot", *groups).agg(
        grouped_by.alias("grouped_by"), *[F.sum(f"sum_{n}").alias(n) for n in measures]
    )
    year, month = F.year(slot_day()).alias("year"), F.month(slot_day()).alias("month")
    return sums.select("slot", year, month, "grouped_by", key.alias("key"), *measures)


def section_block_sums(encounters: DataFrame, sections: Iterable[str]) -> DataFrame:
    """``section_sums`` in blocks of time, parted by month, for requests with periods of their own."""
    sums = section_sums(encounters, sections)
    keys = ["year", "month", "grouped_by", "key"]
    return block_sums(sums, keys, [c for c in sums.columns if c not in ("slot", *keys)])


def request_totals(
    sums: DataFrame, blocks: DataFrame | None, key: str | None, names: Sequence[str], calendar: Sequence[str] = ()
) -> DataFrame:
    """Measures over each request's period, per value of ``key`` (nulls left out) and of year or month.

    ``blocks`` fill the periods with rows of ``section_block_sums``. Without
    them, ``sums`` holds the rows of ``section_sums`` for the one period of request 0.
    """
    rows = sums.where(F.col("grouped_by") == (key or ALL_ROWS))
    if key is not None:
        rows = rows.where(F.col("key").isNotNull()).withColumnRenamed("key", key)
    keys = [*([key] if key else []), *calendar]
    if blocks is not None:
        return totals_per_period(rows, blocks, ["request_id"], keys, names)
    only = rows.withColumn("request_id", F.lit(0).cast("bigint"))
    return only.groupBy("request_id", *keys).agg(*[F.sum(n).alias(n) for n in names])


def _share(df: DataFrame, col: str, name: str = "share_pct") -> DataFrame:
    w = Window.partitionBy("request_id")
    return df.withColumn(name, F.try_divide(F.col(col), F.sum(col).over(w)) * F.lit(100.0))


def _mean(name: str) -> Column:
    return F.try_divide(F.col(name).cast("double"), F.col(f"{name}_n"))


def _money(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0).cast(MONEY_TYPE)).cast("double")


def _target(df: DataFrame, params: DataFrame) -> DataFrame:
    out = df.join(params.select("request_id", "target_pct"), "request_id")
    return out.withColumn("meets_target", F.col("satisfaction_rate_pct") >= F.col("target_pct"))


def _rank(col: str) -> Column:
    return F.row_number().over(Window.partitionBy("request_id").orderBy(F.desc(col), F.asc("department")))


# Patients Trend.


def _patients_data(sums, blocks, params):
    t = request_totals(sums, blocks, None, ["rows"], ["year", "month"])
    return t.where(F.col("rows") > 0).select("request_id", "year", "month", F.col("rows").alias("patients"))


def _patients_per_department(sums, blocks, params):
    t = request_totals(sums, blocks, "department", ["rows"])
    return t.where(F.col("rows") > 0).select("request_id", "department", F.col("rows").alias("patients"))


def _admission_type_trend(sums, blocks, params):
    t = request_totals(sums, blocks, None, ["typed", "inpatient", "outpatient"], ["year", "month"])
    return t.where(F.col("typed") > 0).select(
        "request_id", "year", "month", "inpatient", "outpatient", month_start(F.col("year"), F.col("month")).alias("month_start")
    )


def _payer_mix(sums, blocks, params):
    t = request_totals(sums, blocks, "payer", ["rows"])
    return _share(t.select("request_id", "payer", F.col("rows").alias("patients")), "patients")


def _department_month_volume(sums, blocks, params):
    t = request_totals(sums, blocks, "department", ["rows"], ["month"])
    cells = [F.coalesce(F.sum(F.when(F.col("month") == i + 1, F.col("rows"))), F.lit(0)).cast("bigint").alias(m) for i, m in enumerate(MONTH_COLUMNS)]
    return t.groupBy("request_id", "department").agg(*cells)


# Operating Performance.


def _inpatient_by_department(sums, blocks, params):
    t = request_totals(sums, blocks, "department", ["inpatient", "inpatient_ids", "inpatient_los", "inpatient_los_n"])
    return t.where(F.col("inpatient") > 0).select(
        "request_id",
        "department",
        F.col("inpatient_ids").alias("total_admissions"),
        _mean("inpatient_los").alias("avg_length_of_stay"),
    )


def _avg_stay_per_month(sums, blocks, params):
    t = request_totals(sums, blocks, None, ["los", "los_n"], ["year", "month"])
    return t.select("request_id", "year", "month", _mean("los").alias("avg_length_of_stay"))


def _inpatient_days_by_payer(sums, blocks, params):
    t = request_totals(sums, blocks, "payer", ["inpatient", "inpatient_los"]).where(F.col("inpatient") > 0)
    t = t.select("request_id", "payer", F.coalesce(F.col("inpatient_los"), F.lit(0.0)).alias("inpatient_days"))
    return _share(t, "inpatient_days")


def _avg_cost_by_age_group(sums, blocks, params):
    t = request_totals(sums, blocks, "age_group", ["cost", "cost_n"])
    return t.select("request_id", "age_group", _mean("cost").alias("avg_treatment_cost"))


def _department_revenue_totals(sums, blocks):
    t = request_totals(sums, blocks, "department", ["cost"])
    return t.select("request_id", "department", F.coalesce(F.col("cost"), F.lit(0).cast(MONEY_TYPE)).alias("revenue"))


def _top_departments(sums, blocks, params):
    t = _department_revenue_totals(sums, blocks).withColumn("rank", _rank("revenue"))
    t = t.join(params.select("request_id", "top_n"), "request_id").where(F.col("rank") <= F.col("top_n"))
    return t.select("request_id", "department", F.col("revenue").cast("double").alias("revenue"))


# Patient Satisfaction.


def _answers(sums, blocks, key, calendar=()):
    return request_totals(sums, blocks, key, ["rows", "yes", "no"], calendar)


def _rate(col: str) -> Column:
    return F.try_divide(F.col(col), F.col("rows")) * F.lit(100.0)


def _split_by_year(sums, blocks, params):
    t = _answers(sums, blocks, None, ["year"])
    t = t.select("request_id", "year", _rate("yes").alias("satisfaction_rate_pct"), _rate("no").alias("dissatisfaction_rate_pct"))
    return _target(t, params)


def _rate_by_year(sums, blocks, params):
    t = _answers(sums, blocks, None, ["year"])
    return _target(t.select("request_id", "year", _rate("yes").alias("satisfaction_rate_pct")), params)


def _likert(sums, blocks, params):
    t = request_totals(sums, blocks, None, ["rated", *[f"level_{i}" for i in range(len(LIKERT_LEVELS))]])
    levels = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(lv).alias("response"), F.nullif(F.col(f"level_{i}"), F.lit(0)).alias("responses"))
            for i, lv in enumerate(LIKERT_LEVELS)
        ]
    )
    # Requests whose period has no rows still get their five rows.
    full = params.select("request_id").join(t, "request_id", "left")
    out = full.select("request_id", "rated", F.inline(levels))
    return out.select(
        "request_id", "position", "response", "responses",
        (F.try_divide(F.col("responses"), F.col("rated")) * F.lit(100.0)).alias("share_pct"),
    )


def _satisfaction_counts(sums, blocks, params):
    t = _answers(sums, blocks, None)
    full = params.select("request_id").join(t, "request_id", "left")
    yes, no = F.coalesce(F.col("yes"), F.lit(0)).cast("bigint"), F.coalesce(F.col("no"), F.lit(0)).cast("bigint")
    total = yes + no
    pairs = F.array(
        F.struct(F.lit("Satisfied").alias("category"), yes.alias("responses"), (F.try_divide(yes, total) * F.lit(100.0)).alias("share_pct")),
        F.struct(F.lit("Unsatisfied").alias("category"), no.alias("responses"), (F.try_divide(no, total) * F.lit(100.0)).alias("share_pct")),
    )
    return full.select("request_id", F.inline(pairs))


def _satisfaction_by_department(sums, blocks, params):
    t = _answers(sums, blocks, "department")
    return _target(t.select("request_id", "department", _rate("yes").alias("satisfaction_rate_pct")), params)


# Financial Performance.


def _department_revenue(sums, blocks, params):
    t = _department_revenue_totals(sums, blocks).withColumn("revenue_rank", _rank("revenue"))
    t = t.join(params.select("request_id", "top_n"), "request_id")
    return t.select(
        "request_id", "department", F.col("revenue").cast("double").alias("revenue"), "revenue_rank",
        (F.col("revenue_rank") <= F.col("top_n")).alias("is_top"),
    )


def _revenue_share_by(key: str):
    def build(sums, blocks, params):
        t = request_totals(sums, blocks, key, ["cost"])
        return _share(t.select("request_id", key, _money("cost").alias("revenue")), "revenue")

    return build


def _revenue_by_month(sums, blocks, params):
    t = request_totals(sums, blocks, None, ["cost"], ["year", "month"])
    return t.select("request_id", year_month(F.col("year"), F.col("month")).alias("year_month"), _money("cost").alias("revenue"))


def _revenue_by_age_group(sums, blocks, params):
    bands = range(1, len(REVENUE_AGE_LABELS) + 1)
    t = request_totals(sums, blocks, "age_band", ["cost"]).groupBy("request_id")
    t = t.agg(*[F.max(F.when(F.col("age_band") == str(i), F.col("cost"))).alias(f"band_{i}") for i in bands])
    full = params.select("request_id").join(t, "request_id", "left")
    shown = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(label).alias("age_group"), _money(f"band_{i}").alias("revenue"))
            for i, label in enumerate(REVENUE_AGE_LABELS, 1)
        ]
    )
    return full.select("request_id", F.inline(shown))


# Headline figures: one row per request, also for a period without rows.


def _period_totals(sums, blocks, params, names):
    return params.join(request_totals(sums, blocks, None, names), "request_id", "left")


def _period_length() -> Column:
    return F.datediff("end_date", "start_date") + 1


def _patient_kpis(sums, blocks, params):
    t = _period_totals(sums, blocks, params, ["rows", "age", "age_n"])
    total = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return t.select(
        "request_id",
        total.alias("total_patients"),
        (total / _period_length()).alias("avg_patients_per_day"),
        _mean("age").alias("avg_age"),
    )


def _operating_kpis(sums, blocks, params):
    names = ["los", "los_n", "flags", "flags_n", "cost", "cost_n"]
    return _period_totals(sums, blocks, params, names).select(
        "request_id",
        _mean("los").alias("avg_length_of_stay"),
        (_mean("flags") * F.lit(100.0)).alias("readmission_rate_pct"),
        _mean("cost").alias("avg_treatment_cost"),
    )


def _bed_occupancy(sums, blocks, params):
    t = _period_totals(sums, blocks, params, ["inpatient_los"])
    t = t.select(
        "request_id",
        F.coalesce(F.col("inpatient_los"), F.lit(0.0)).alias("inpatient_bed_days"),
        (F.col("bed_capacity").cast("bigint") * _period_length()).alias("available_bed_days"),
    )
    pct = F.try_divide(F.col("inpatient_bed_days"), F.col("available_bed_days").cast("double")) * F.lit(100.0)
    return t.withColumn("occupancy_pct", pct).withColumn("occupancy_band", occupancy_band(F.col("occupancy_pct")))


def _strict_rate() -> Column:
    return (F.try_divide(F.col("exact_yes"), F.col("answered")) * F.lit(100.0)).alias("satisfaction_rate_pct")


def _satisfaction_kpis(sums, blocks, params):
    t = _period_totals(sums, blocks, params, ["exact_yes", "answered", "wait", "wait_n"])
    return t.select("request_id", _strict_rate(), _mean("wait").alias("avg_waiting_minutes"))


def _top_satisfaction_department(sums, blocks, params):
    t = request_totals(sums, blocks, "department", ["exact_yes", "answered"]).select("request_id", "department", _strict_rate())
    rated = t.where(F.col("satisfaction_rate_pct").isNotNull()).withColumn("rank", _rank("satisfaction_rate_pct"))
    return rated.where(F.col("rank") == 1).drop("rank")


def _financial_kpis(sums, blocks, params):
    names = ["cost", "inpatient_cost", "inpatient_los", "outpatient_cost", "outpatient"]
    return _period_totals(sums, blocks, params, names).select(
        "request_id",
        (_money("cost") / F.lit(1e9)).alias("total_revenue_billions"),
        F.try_divide(_money("inpatient_cost"), F.col("inpatient_los")).alias("revenue_per_inpatient_day"),
        F.try_divide(_money("outpatient_cost"), F.col("outpatient")).alias("revenue_per_outpatient_visit"),
    )


Builder = Callable[[DataFrame, DataFrame | None, DataFrame], DataFrame]

REQUEST_FIGURES: dict[str, Builder] = {
    "patient_kpis": _patient_kpis,
    "operating_kpis": _operating_kpis,
    "bed_occupancy": _bed_occupancy,
    "satisfaction_kpis": _satisfaction_kpis,
    "top_satisfaction_department": _top_satisfaction_department,
    "financial_kpis": _financial_kpis,
}

REQUEST_EXPORTS: dict[str, Builder] = {
    "patients_data.csv": _patients_data,
    "patients_per_department_display.csv": _patients_per_department,
    "patients_per_month.csv": _admission_type_trend,
    "payer_mix.csv": _payer_mix,
    "patient_volume_with_month_names.csv": _department_month_volume,
    "inpatient_admissions_by_department.csv": _inpatient_by_department,
    "average_length_of_stay_per_month.csv": _avg_stay_per_month,
    "inpatient_stays_by_payer.csv": _inpatient_days_by_payer,
    "average_treatment_costs_by_age_group.csv": _avg_cost_by_age_group,
    "top_10_departments_generating_top_income.csv": _top_departments,
    "satisfaction_unsatisfaction_rates.csv": _split_by_year,
    "satisfaction_rates.csv": _rate_by_year,
    "likert_scale_distribution.csv": _likert,
    "satisfaction_unsatisfaction_counts.csv": _satisfaction_counts,
    "satisfaction_rate_per_department.csv": _satisfaction_by_department,
    "departmental_revenue.csv": _department_revenue,
    "admission_type_revenue.csv": _revenue_share_by("admission_type"),
    "revenue_trends.csv": _revenue_by_month,
    "revenue_payer.csv": _revenue_share_by("payer"),
    "revenue_by_age_group.csv": _revenue_by_age_group,
}
