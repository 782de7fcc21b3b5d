"""Maintenance frequency, downtime, mix, risk and their breakdowns.

Every analysis counts each ``maintenance_id`` once (its re-sent copies are
identical) and groups by ``wagon_id`` exactly as stored, a NULL id being one
group, unless it says it matches registered wagons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import capitalized_label, percent, report_order, round_ratio, upper_label
from railyard.operators.curation import distinct_maintenance
from railyard.operators.ranking import rank_globally
from railyard.operators.utilization import classify_against_mean

RISK_LABELS = ("high risk", "low risk", "medium risk")


def wagon_maintenance_measures(maintenance: DataFrame) -> DataFrame:
    """Per wagon group: ``events``, ``downtime`` (NULL if none known), ``downtime_count``, ``max_downtime``."""
    e = distinct_maintenance(maintenance, ["wagon_id", "downtime_days"])
    return e.groupBy("wagon_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("downtime_days").cast("long")).alias("downtime"),
        F.count("downtime_days").alias("downtime_count"),
        F.max("downtime_days").alias("max_downtime"),
    )


def maintenance_frequency(maintenance: DataFrame) -> DataFrame:
    """Maintenance events per wagon group."""
    m = wagon_maintenance_measures(maintenance)
    return m.select("wagon_id", F.col("events").alias("maintenance_count")).orderBy(
        *report_order("maintenance_count", "wagon_id")
    )


def wagon_downtime(maintenance: DataFrame) -> DataFrame:
    """Total downtime days per wagon group; NULL when no event has a known downtime."""
    m = wagon_maintenance_measures(maintenance)
    return m.select("wagon_id", F.col("downtime").alias("total_downtime_days")).orderBy(
        *report_order("total_downtime_days", "wagon_id")
    )


def maintenance_severity(maintenance: DataFrame) -> DataFrame:
    """Mean and longest downtime per event for each wagon group."""
    m = wagon_maintenance_measures(maintenance)
    return m.select(
        "wagon_id",
        round_ratio("downtime", "downtime_count").alias("avg_downtime_per_event"),
        F.col("max_downtime").cast("int").alias("max_single_downtime"),
    ).orderBy(*report_order("avg_downtime_per_event", "wagon_id"))


def maintenance_report(maintenance: DataFrame) -> DataFrame:
    """The report's maintenance section: events and total downtime per wagon group."""
    m = wagon_maintenance_measures(maintenance)
    return m.select(
        "wagon_id", F.col("events").alias("maintenance_count"), F.col("downtime").alias("downtime_days")
    ).orderBy(*report_order("downtime_days", "wagon_id"))


def maintenance_mix(maintenance: DataFrame) -> DataFrame:
    """Count and percentage share of each maintenance type (labels normalised)."""
    e = distinct_maintenance(maintenance, ["maintenance_type"])
    per_type = e.groupBy(capitalized_label("maintenance_type").alias("maintenance_type")).agg(
        F.count(F.lit(1)).alias("maintenance_count")
    )
    total = per_type.agg(F.sum("maintenance_count").alias("_all"))
    # One-row total: bounded broadcast.
    return per_type.crossJoin(F.broadcast(total)).select(
        "maintenance_type", "maintenance_count", percent("maintenance_count", "_all").alias("percentage")
    )


def risk_labels(maintenance: DataFrame, high: str = "1.5", low: str = "0.7") -> DataFrame:
    """``wagon_id, total_downtime, maintenance_risk`` per wagon group, unordered."""
    m = wagon_maintenance_measures(maintenance).select("wagon_id", F.col("downtime").alias("total_downtime"))
    labelled = classify_against_mean(m, "total_downtime", high, low, RISK_LABELS, inclusive=False)
    return labelled.select("wagon_id", "total_downtime", F.col("_label").alias("maintenance_risk"))


def maintenance_risk(maintenance: DataFrame, high: str = "1.5", low: str = "0.7") -> DataFrame:
    """High, medium or low risk by total downtime against the mean of wagon totals (strict bounds)."""
    return risk_labels(maintenance, high, low).orderBy(*report_order("total_downtime", "wagon_id"))


def preventive_maintenance_priority(maintenance: DataFrame, high: str = "1.5", low: str = "0.7") -> DataFrame:
    """High-risk wagons in the order their preventive maintenance is overdue.

    A wagon is high risk as in ``maintenance_risk``. Days since its last
    preventive event are counted up to the newest maintenance date in the
    table (the log's own "today"), so the list does not shift with the clock.
    Wagons never maintained preventively come first, then the longest since
    their last preventive event; ties go to more downtime, then ``wagon_id``.
    ``priority`` numbers the list from 1.
    """
    e = distinct_maintenance(maintenance, ["wagon_id", "maintenance_date", "maintenance_type"])
    kind = capitalized_label("maintenance_type")
    history = e.filter(F.col("wagon_id").isNotNull()).groupBy("wagon_id").agg(
        F.count_if(kind == "Preventive").alias("preventive_events"),
        F.count_if(kind == "Corrective").alias("corrective_events"),
        F.max(F.when(kind == "Preventive", F.col("maintenance_date"))).alias("last_preventive_date"),
        F.max("maintenance_date").alias("last_maintenance_date"),
    )
    as_of = e.agg(F.max("maintenance_date").alias("_as_of"))
    risky = risk_labels(maintenance, high, low).filter(F.col("maintenance_risk") == "high risk")
    # ``as_of`` is a one-row aggregate: a bounded broadcast.
    j = risky.join(history, "wagon_id").crossJoin(F.broadcast(as_of)).withColumn(
        "days_since_preventive", F.datediff("_as_of", "last_preventive_date")
    )
    ranked = rank_globally(
        j,
        [
            F.col("days_since_preventive").desc_nulls_first(),
            F.col("total_downtime").desc_nulls_last(),
            F.col("wagon_id").asc(),
        ],
        position_col="priority",
    )
    return ranked.select(
        "priority",
        "wagon_id",
        "total_downtime",
        "preventive_events",
        "corrective_events",
        "last_preventive_date",
        "days_since_preventive",
        "last_maintenance_date",
    )


def downtime_pareto_wagons(maintenance: DataFrame) -> DataFrame:
    """Wagons ranked by their total downtime days, with each one's share and the cumulative share."""
    e = distinct_maintenance(maintenance, ["wagon_id", "downtime_days"])
    per_wagon = (
        e.filter(F.col("wagon_id").isNotNull())
        .groupBy("wagon_id")
        .agg(F.sum(F.col("downtime_days").cast("long")).alias("downtime_days"))
        .filter(F.col("downtime_days") > 0)
    )
    total = per_wagon.agg(F.sum("downtime_days").alias("_total"))
    ranked = rank_globally(
        per_wagon,
        [F.col("downtime_days").desc(), F.col("wagon_id").asc()],
        running="downtime_days",
        running_col="_cum",
    )
    # ``total`` is a one-row aggregate.
    return ranked.crossJoin(F.broadcast(total)).select(
        "wagon_id",
        "downtime_days",
        "position",
        percent("downtime_days", "_total").alias("share_pct"),
        percent("_cum", "_total").alias("cumulative_pct"),
    )


def registered_maintenance_measures(maintenance: DataFrame, wagons: DataFrame) -> DataFrame:
    """Per-wagon maintenance measures restricted to registered wagon ids."""
    m = wagon_maintenance_measures(maintenance)
    return m.join(wagons.select("wagon_id"), "wagon_id", "left_semi")


def wagon_age_downtime(wagons: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Wagons, maintained wagons, events and downtime per wagon age."""
    m = wagon_maintenance_measures(maintenance).filter(F.col("wagon_id").isNotNull())
    w = wagons.select("wagon_id", "wagon_age_years").join(m, "wagon_id", "left")
    g = w.groupBy("wagon_age_years").agg(
        F.count(F.lit(1)).alias("wagons"),
        F.count("events").alias("maintained_wagons"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.coalesce(F.sum("downtime"), F.lit(0)).alias("downtime_days"),
    )
    return g.select(
        "wagon_age_years",
        "wagons",
        "maintained_wagons",
        F.col("events").cast("long"),
        F.col("downtime_days").cast("long"),
        round_ratio("downtime_days", "wagons").alias("avg_downtime_per_wagon"),
    )


def maintenance_type_by_wagon_type(wagons: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Events and downtime per wagon type and maintenance type (registered wagons only)."""
    e = distinct_maintenance(maintenance, ["wagon_id", "maintenance_type", "downtime_days"])
    per_wagon = e.groupBy("wagon_id", capitalized_label("maintenance_type").alias("maintenance_type")).agg(
        F.count(F.lit(1)).alias("_events"),
        F.sum(F.col("downtime_days").cast("long")).alias("_downtime"),
        F.count("downtime_days").alias("_known"),
    )
    j = per_wagon.join(wagons.select("wagon_id", upper_label("wagon_type").alias("wagon_type")), "wagon_id", "inner")
    g = j.groupBy("wagon_type", "maintenance_type").agg(
        F.sum("_events").alias("events"),
        F.sum("_downtime").alias("downtime_days"),
        F.sum("_known").alias("_known"),
    )
    return g.select(
        "wagon_type",
        "maintenance_type",
        F.col("events").cast("long"),
        F.col("downtime_days").cast("long"),
        round_ratio("downtime_days", "_known").alias("avg_downtime"),
    )


def monthly_downtime(maintenance: DataFrame) -> DataFrame:
    """Events, downtime days and distinct wagons per calendar month and maintenance type."""
    e = distinct_maintenance(maintenance, ["wagon_id", "maintenance_date", "maintenance_type", "downtime_days"])
    return e.groupBy(
        F.year("maintenance_date").cast("int").alias("year"),
        F.month("maintenance_date").cast("int").alias("month"),
        capitalized_label("maintenance_type").alias("maintenance_type"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("downtime_days").cast("long")).alias("downtime_days"),
        F.countDistinct("wagon_id").alias("wagons"),
    )


def time_to_corrective_maintenance(maintenance: DataFrame) -> DataFrame:
    """The share of wagons still free of corrective work so many days after a maintenance event, by its type.

    Every event is watched until its wagon's next maintenance date, or the last
    date of the table. Waits that end without corrective work count among those
    at risk up to their end (the Kaplan-Meier estimate). Events are first summed
    per wagon and date, so even the busiest wagon has one row a day at most.
    """
    kind = capitalized_label("maintenance_type")
    events = distinct_maintenance(maintenance, ["wagon_id", "maintenance_date", "maintenance_type"]).filter("wagon_id IS NOT NULL")
    by_kind = events.groupBy("wagon_id", "maintenance_date", kind.alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    dates = by_kind.groupBy("wagon_id", "maintenance_date").agg(
        F.collect_list(F.struct(F.col("kind").alias("maintenance_type"), "n")).alias("begun"),
        F.coalesce(F.bool_or(F.col("kind") == "Corrective"), F.lit(False)).alias("corrective"),
    )
    following = Window.partitionBy("wagon_id").orderBy("maintenance_date")
    last = maintenance.agg(F.max("maintenance_date").alias("last_date"))
    waits = dates.withColumns({"next_date": F.lead("maintenance_date").over(following), "fails": F.lead("corrective", 1, False).over(following)})
    waits = waits.crossJoin(F.broadcast(last)).select(  # one row
        F.inline("begun"), F.datediff(F.coalesce("next_date", "last_date"), "maintenance_date").alias("days"), "fails"
    )
    lengths = waits.groupBy("maintenance_type", "days").agg(
        F.sum("n").alias("ended"), F.coalesce(F.sum(F.when(F.col("fails"), F.col("n"))), F.lit(0)).alias("failures")
    )
    # One row for each type and number of days from here on.
    longest_first = Window.partitionBy("maintenance_type").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("maintenance_type").orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("ended").over(longest_first)).filter("failures > 0")
    free = 100 * F.product(1 - F.col("failures") / F.col("at_risk")).over(shortest_first)
    return at_risk.select("maintenance_type", "days", "at_risk", "failures", free.alias("free_pct"))
