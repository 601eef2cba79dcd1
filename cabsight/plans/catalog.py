"""Runnable queries over a folder of the four input tables.

Each function takes a session and the folder holding ``trip_lines``,
``trip_messages``, ``trip_archive`` and ``zone_lookup`` as Parquet, and
returns the result as a DataFrame. Jobs that write (reports, datasets) write
below the session's shared checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.operators import (
    analytics, arrivals, dedup, demand, ingest, messages, movements, quality, reports, routes, zone_history,
)
from cabsight.operators.zones import conform_zones, fits_broadcast, zone_changes
from cabsight.plans import daily_report, jobs
from cabsight.plans.trips import TripSets, trip_sets
from cabsight.schemas import POSITION_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from cabsight.session import fresh_dir
from cabsight.sources import tables

POS = POSITION_COLUMNS


# ---------------------------------------------------------------- archive ---

def archive_sets(spark: SparkSession, tables_dir: str) -> TripSets:
    """The quality stage over the trip archive: every row counts, repeats included."""
    return trip_sets(tables.read_trip_archive(spark, tables_dir), tables.read_zone_table(spark, tables_dir))


def trips_per_borough_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 over the archive: joined trips per pickup borough, written as one CSV file."""
    sets = archive_sets(spark, tables_dir)
    run = jobs.trips_per_borough_report(spark, sets.keyed(), fresh_dir(spark, "trips_per_borough"))
    return run.report


def revenue_per_borough_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2 over the archive: exact revenue, fares, tips, trips and mean total per pickup borough, as CSV."""
    sets = archive_sets(spark, tables_dir)
    run = jobs.revenue_per_borough_report(spark, sets.keyed(), fresh_dir(spark, "revenue_per_borough"))
    return run.report


def revenue_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2 without the CSV write: the flagship aggregation."""
    return reports.revenue_per_borough(archive_sets(spark, tables_dir).keyed())


def revenue_per_dropoff_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2 grouped by dropoff borough instead of pickup borough."""
    return reports.revenue_per_borough(archive_sets(spark, tables_dir).keyed(("do",)), "do_borough")


def _archive_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    sets = archive_sets(spark, tables_dir)
    return reports.anomaly_labels(sets.keyed(frame="anomalies"))


def anomaly_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3: anomalous trips per pickup borough and rule, as CSV, with subtotals and the grand total."""
    run = jobs.anomaly_counts_report(spark, _archive_labels(spark, tables_dir),
                                     fresh_dir(spark, "anomaly_counts"))
    return run.counts


def anomaly_counts_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3 with the legacy labelling: fallback label, every label under Unknown."""
    anomalies = archive_sets(spark, tables_dir).anomalies
    labels = reports.anomaly_labels(anomalies, quality.as_coded_rules(), quality.FALLBACK_LABEL, borough_col=None)
    run = jobs.anomaly_counts_report(spark, labels, fresh_dir(spark, "anomaly_counts_as_coded"),
                                     reports.anomaly_counts_as_coded_order())
    return run.counts


def anomaly_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts per borough and rule plus one subtotal row per borough."""
    return reports.anomaly_subtotals(_archive_labels(spark, tables_dir))


def anomaly_grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalous trips (each once) and labels (one per rule broken) over the archive."""
    return reports.anomaly_grand_total(archive_sets(spark, tables_dir).flagged)


def dataset_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the archive and of the complete, clean, joined and anomalies sets, in one pass."""
    archive = tables.read_trip_archive(spark, tables_dir)
    zones = tables.read_zone_table(spark, tables_dir)
    rows = quality.flag_anomalies(quality.derive_measures(archive)).withColumn("complete", quality.is_complete())
    # How many zone rows each id has: the join multiplies a trip by these.
    per_id = zones.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"))
    if fits_broadcast(per_id):
        per_id = F.broadcast(per_id)
    pu = per_id.select(F.col("location_id").alias("_pu"), F.col("n").alias("_pun"))
    do = per_id.select(F.col("location_id").alias("_do"), F.col("n").alias("_don"))
    rows = (rows.join(pu, F.col("pu_location_id").cast("long") == F.col("_pu"), "left")
            .join(do, F.col("do_location_id").cast("long") == F.col("_do"), "left")
            .withColumn("join_rows", F.coalesce(F.col("_pun"), F.lit(1)) * F.coalesce(F.col("_don"), F.lit(1))))
    return analytics.dataset_row_counts(rows)


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, exact revenue and mean distance per pickup-to-dropoff borough pair."""
    return analytics.borough_flow_matrix(archive_sets(spark, tables_dir).keyed(("pu", "do")))


def trips_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined trips per pickup zone id with the zone's name and borough."""
    sets = archive_sets(spark, tables_dir)
    return analytics.trips_per_zone(sets.clean, sets.zones)


def revenue_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue, tips and mean revenue per pickup zone id."""
    return analytics.revenue_per_zone(archive_sets(spark, tables_dir).clean)


def service_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and exact revenue per service class of the pickup zone."""
    sets = archive_sets(spark, tables_dir)
    return analytics.service_zone_revenue(sets.clean, sets.zones)


def hourly_trip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration per pickup borough and hour of day."""
    return analytics.hourly_trip_profile(archive_sets(spark, tables_dir).keyed())


def daily_trips_and_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips, exact revenue and tips per pickup date."""
    return analytics.daily_trips_and_revenue(archive_sets(spark, tables_dir).clean)


def monthly_borough_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue, mean distance and duration per pickup month and borough."""
    return analytics.monthly_borough_summary(archive_sets(spark, tables_dir).keyed())


def tip_rate_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, exact tips and mean tip percentage per payment type."""
    return analytics.tip_rate_by_payment_type(archive_sets(spark, tables_dir).clean)


def duration_stats_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and mean trip duration per pickup borough."""
    return analytics.duration_stats_by_borough(archive_sets(spark, tables_dir).keyed())


def total_amount_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete trips per borough whose total differs from its parts by more than a cent."""
    return analytics.total_amount_mismatches(archive_sets(spark, tables_dir).keyed(frame="flagged"))


def daily_anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalous trips per pickup date and rule, to follow data quality over time."""
    return analytics.daily_anomaly_counts(archive_sets(spark, tables_dir).anomalies)


def weekday_hour_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined trips per ISO weekday and hour of pickup: the demand grid."""
    return analytics.weekday_hour_trip_counts(archive_sets(spark, tables_dir).clean)


def payment_mix_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each payment type among each pickup borough's joined trips."""
    return analytics.payment_mix_by_borough(archive_sets(spark, tables_dir).keyed())


def average_speed_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed (miles per hour) per pickup borough over trips with a duration."""
    return analytics.average_speed_by_borough(archive_sets(spark, tables_dir).keyed())


def surcharge_totals_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact totals of each surcharge and tax per pickup borough, for fee reconciliation."""
    return analytics.surcharge_totals_by_borough(archive_sets(spark, tables_dir).keyed())


def anomaly_rate_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of complete trips flagged per pickup borough."""
    keyed = archive_sets(spark, tables_dir).keyed(frame="flagged")
    return analytics.anomaly_rate(keyed, F.col("pu_key").alias("borough"))


def anomaly_rate_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of complete trips flagged per vendor."""
    return analytics.anomaly_rate(archive_sets(spark, tables_dir).flagged, F.col("vendor_id"))


def vendor_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete trips, anomalous trips and clean revenue per vendor and pickup date."""
    return analytics.vendor_daily_summary(archive_sets(spark, tables_dir).flagged)


def top_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 busiest pickup-to-dropoff zone pairs among joined trips."""
    return analytics.top_zone_pairs(archive_sets(spark, tables_dir).clean)


def unmatched_location_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone ids of complete trips missing from the zone lookup, with trip counts per role."""
    sets = archive_sets(spark, tables_dir)
    return analytics.unmatched_location_ids(sets.flagged, sets.zones)


def timestamp_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete trips whose pickup or dropoff text gives no time."""
    return analytics.timestamp_parse_failures(archive_sets(spark, tables_dir).flagged)


def fare_percentiles_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per pickup borough."""
    return analytics.percentiles_by_borough(archive_sets(spark, tables_dir).keyed(), "fare_amount",
                                            [0.5, 0.9, 0.99], ["fare_p50", "fare_p90", "fare_p99"], "trip_count")


def trip_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per pickup borough."""
    return analytics.percentiles_by_borough(archive_sets(spark, tables_dir).keyed(), "trip_duration_min",
                                            [0.5, 0.9], ["duration_p50", "duration_p90"], "trips_with_duration")


def distinct_routes_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined trips and an estimate of their distinct pickup-to-dropoff id pairs."""
    return analytics.distinct_routes_estimate(archive_sets(spark, tables_dir).clean)


def fare_distance_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of fare on distance per pickup borough, for pricing checks."""
    return analytics.fare_distance_regression(archive_sets(spark, tables_dir).keyed())


def fare_outlier_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of fare per mile per borough, and trips beyond three deviations."""
    return analytics.fare_outlier_scores(archive_sets(spark, tables_dir).keyed())


def deduplicate_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with repeated trips removed, keeping each trip's earliest arrival."""
    return dedup.deduplicate_trips(tables.read_trip_archive(spark, tables_dir))


def write_trips_by_pickup_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean archive trips partitioned by pickup date; return rows per written date."""
    path = fresh_dir(spark, "clean_by_pickup_date")
    clean = archive_sets(spark, tables_dir).clean
    jobs.write_trips_by_pickup_date(clean, path)
    # The dataset's schema is given, so an empty write reads back as no rows.
    schema = clean.withColumn("pickup_date", F.to_date("pickup_ts")).schema
    written = spark.read.schema(schema).parquet(path)
    return (written.groupBy(F.col("pickup_date").cast("date").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def zone_hour_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cabs leaving and reaching each zone per hour."""
    return movements.zone_hour_balance(archive_sets(spark, tables_dir).clean)


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips under way at once, and the minutes driven, per hour."""
    return movements.peak_trips_under_way(archive_sets(spark, tables_dir).clean)


def zone_lookup_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones added, removed, renamed or moved by the later delivery of the zone lookup."""
    return zone_changes(tables.read_zone_table(spark, tables_dir),
                        tables.read_table(spark, tables_dir, "zone_update"))


# --------------------------------------------------------------- messages ---

def _live_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.read_table(spark, tables_dir, "live_messages")
    parsed = messages.parse_messages(messages.decode_envelope(raw))
    return trip_sets(parsed, tables.read_zone_table(spark, tables_dir)).clean


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each pickup date's trips and revenue grow as late messages arrive."""
    return arrivals.revenue_restatements(_live_clean(spark, tables_dir))


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that reach the topic more than a day after their pickup, per pickup date."""
    return arrivals.late_arrivals_by_day(_live_clean(spark, tables_dir))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.read_trip_messages(spark, tables_dir)
    return messages.parse_messages(messages.decode_envelope(raw))


def message_sets(spark: SparkSession, tables_dir: str) -> TripSets:
    """The quality stage over the captured topic, keyed by message coordinates."""
    return trip_sets(_parsed(spark, tables_dir), tables.read_zone_table(spark, tables_dir), keep=POS)


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each captured message as payload text and broker time."""
    return messages.decode_envelope(tables.read_trip_messages(spark, tables_dir))


def parse_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message parsed by the 18-field schema; corrupt ones give rows of NULLs."""
    return _parsed(spark, tables_dir)


def drop_incomplete_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages whose nine required fields are present and not NaN."""
    return quality.drop_incomplete(_parsed(spark, tables_dir))


def _measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.derive_measures(quality.drop_incomplete(_parsed(spark, tables_dir)))


def parse_trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff times of complete messages."""
    return _measured(spark, tables_dir).select(*POS, "pickup_ts", "dropoff_ts")


def trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip duration in minutes of complete messages."""
    return _measured(spark, tables_dir).select(*POS, "trip_duration_min")


def tip_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip percentage of complete messages."""
    return _measured(spark, tables_dir).select(*POS, "tip_pct")


def flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality flag of each complete message."""
    return message_sets(spark, tables_dir).flagged.select(*POS, "is_anomaly")


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean dataset: complete messages no rule flags, with measures."""
    return message_sets(spark, tables_dir).clean


def anomalous_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anomalies dataset: complete messages some rule flags."""
    return message_sets(spark, tables_dir).anomalies


def joined_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined dataset: clean messages with pickup and dropoff zone names."""
    return message_sets(spark, tables_dir).joined()


def read_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension renamed for the joins."""
    return conform_zones(tables.read_zone_table(spark, tables_dir))


def anomaly_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flagged message and rule it breaks, with its pickup borough."""
    sets = message_sets(spark, tables_dir)
    return reports.anomaly_labels(sets.keyed(frame="anomalies")).select(*POS, "anomaly_type", "borough")


def anomaly_labels_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of flagged messages under the legacy labelling."""
    anomalies = message_sets(spark, tables_dir).anomalies
    return (reports.anomaly_labels(anomalies, quality.as_coded_rules(), quality.FALLBACK_LABEL, borough_col=None)
            .select(*POS, "anomaly_type", "borough"))


def malformed_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages by fate: null payload, unparseable, incomplete or complete."""
    return messages.message_fates(tables.read_trip_messages(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload repeats an earlier message, with that earliest copy."""
    return messages.duplicate_payloads(tables.read_trip_messages(spark, tables_dir))


def nightly_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily borough report after taking in the live feed, a month of nights at a time."""
    live, stored = tables.read_table(spark, tables_dir, "live_messages"), fresh_dir(spark, "daily_report")
    months = [r[0] for r in live.select(F.trunc(F.to_date("broker_ts"), "month").alias("m")).distinct().orderBy("m").collect()]
    for month in months or [date(1970, 1, 1)]:
        following = (month + timedelta(days=31)).replace(day=1)
        daily_report.refresh_daily_report(live, tables.read_zone_table(spark, tables_dir), stored, month, following)
    return daily_report.read_daily_report(spark, stored)


# ---------------------------------------------------------- demand, routes ---

def trips_with_zones_at_pickup(spark: SparkSession, tables_dir: str,
                               updated: datetime = datetime(2020, 2, 15)) -> DataFrame:
    """Clean trips with the zone names that were valid when they were picked up.

    ``zone_lookup`` is valid until ``updated``, ``zone_update`` from then on.
    """
    history = fresh_dir(spark, "zone_history")
    zone_history.add_zone_delivery(tables.read_zone_table(spark, tables_dir), history)
    zone_history.add_zone_delivery(tables.read_table(spark, tables_dir, "zone_update"), history, updated)
    named = zone_history.with_zones_at(clean_trips(spark, tables_dir), zone_history.read_zone_history(spark, history))
    return named.select(*POS, "pickup_ts", "pu_borough", "pu_zone", "do_borough", "do_zone")


def shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone and hour that could have shared a cab with another on the same route."""
    return routes.shareable_trips(archive_sets(spark, tables_dir).clean)


def route_overlap_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many routes each two months share, estimated from stored daily summaries alone."""
    stored = fresh_dir(spark, "route_summaries")
    routes.add_route_summaries(archive_sets(spark, tables_dir).clean, stored, "archive")
    months = routes.routes_per_period(routes.read_route_summaries(spark, stored),
                                      F.trunc("pickup_date", "month"))
    return routes.route_overlap(months).withColumnsRenamed({"period_a": "month_a", "period_b": "month_b"})


def cab_long_run_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where cabs end up if they keep following the archive's trips."""
    return demand.long_run_shares(archive_sets(spark, tables_dir).clean)


def zone_demand_shifts(spark: SparkSession, tables_dir: str, start: datetime = datetime(2020, 1, 1)) -> DataFrame:
    """For each zone the period in which demand rose furthest above its weekly pattern, within 13 weeks."""
    return demand.demand_shifts(archive_sets(spark, tables_dir).clean, start)


def hourly_demand_forecast(spark: SparkSession, tables_dir: str, start: datetime = datetime(2020, 3, 25)) -> DataFrame:
    """Predicted pickups per zone and hour of the week from ``start``, beside the actual ones."""
    return demand.demand_forecast(archive_sets(spark, tables_dir).clean, start)


# ------------------------------------------------------------------ files ---

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_trip_lines(spark, tables_dir)


def read_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of the delivered files as named text fields."""
    return ingest.read_trip_files(_lines(spark, tables_dir))


def conform_trip_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every data line with its acceptance."""
    return ingest.conform_lines(_lines(spark, tables_dir)).select(
        "source_file", "line_number", "accepted", *TRIP_COLUMNS)


def split_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance and first failing column of every data line."""
    return ingest.conform_lines(_lines(spark, tables_dir)).select(
        "source_file", "line_number", "accepted", "rejected_column")


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent and skipped data lines over all delivered files."""
    return ingest.ingest_summary(ingest.conform_lines(_lines(spark, tables_dir)))


def ingest_summary_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines, sent and skipped per delivered file."""
    return ingest.ingest_summary_per_file(_lines(spark, tables_dir))


def rejected_lines_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected data lines per first failing source column."""
    return ingest.rejected_by_reason(ingest.conform_lines(_lines(spark, tables_dir)))


def encode_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON message body of each accepted line."""
    accepted = ingest.accepted_trips(_lines(spark, tables_dir))
    return messages.encode_messages(accepted, keep=["source_file", "line_number"])


def ingest_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job into a Parquet capture of the topic; return the accepted trips.

    The returned rows are the published messages read back and parsed, so the
    result shows what a consumer of the topic receives.
    """
    capture = fresh_dir(spark, "ingest_topic")
    jobs.ingest_trip_files(_lines(spark, tables_dir), jobs.parquet_topic_sink(capture))
    published = spark.read.parquet(capture)
    decoded = published.select("source_file", "line_number",
                               F.col("payload").cast("string").alias("json_str"))
    return decoded.select("source_file", "line_number",
                          F.inline(F.array(F.from_json("json_str", TRIP_SCHEMA))))


def duplicate_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, with the first name of each copy group."""
    return ingest.duplicate_files(_lines(spark, tables_dir))


def end_to_end_revenue_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips entering as files: ingest, then the stream's gate, rules and zones, then report 2."""
    accepted = ingest.accepted_trips(_lines(spark, tables_dir)).withColumn(
        "kafka_timestamp", F.lit(None).cast("timestamp_ntz"))
    sets = trip_sets(accepted, tables.read_zone_table(spark, tables_dir))
    return reports.revenue_per_borough(sets.keyed())

