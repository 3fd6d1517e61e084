"""Structured Streaming jobs that read from a landing folder.

They reuse the batch transformations, so their output matches the batch results regardless of input
order or batching. Each job checkpoints to its output folder and resumes with exactly-once
semantics. There is no watermark: records arrive months late and must still be counted, and the
aggregation state grows only with the number of calendar periods.

By default a job processes all available data and stops. Pass a trigger ``interval`` such as
``"10 minutes"`` to keep it running.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from beatlens.operators.outcomes import hit_rate
from beatlens.operators.periods import add_periods, reporting_window
from beatlens.plans.geography import BOROUGH, get_city_boundary_level
from beatlens.plans.records import (
    QUARANTINE_TYPES,
    SEARCH_TYPES,
    filter_valid_records,
    clean_records,
    is_quarantined,
    assign_city_areas,
    validate_records,
)
from beatlens.plans.releases import ReleaseStore
from beatlens.plans.study import StoredStudy, Study
from beatlens.plans.terms import SECTION_60
from beatlens.runtime import with_concurrent_writers, with_settings
from beatlens.sources.inputs import SCHEMAS, Inputs
from beatlens.sources.tables import SMALL_ROW_GROUP_OPTIONS, write_table

# After partial aggregation, each task sends only a few thousand rows to the state store.
STATE_PARTITIONS = 4


def read_input_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` using the input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def follow_searches(
    raw: DataFrame,
    study: Study,
    output: str,
    interval: str | None = None,
    places: Sequence[str] = (),
) -> StreamingQuery:
    """Append valid incoming rows to the search table and invalid rows to the quarantine table.

    Both are partitions of one sink, so each micro-batch is read once and committed atomically.
    Searches are enriched with the columns in ``places``, so downstream jobs can skip the lookups.
    """
    validated_df = validate_records(clean_records(raw), study.vocabulary)
    city_index, *area_indexes = map(
        study.geography.index, (get_city_boundary_level(places), *places)
    )
    enriched_df = assign_city_areas(validated_df, city_index, area_indexes)
    routed_df = with_concurrent_writers(
        enriched_df.withColumn("quarantined", is_quarantined())
    )
    writer = routed_df.writeStream.format("parquet").partitionBy("quarantined")
    path = f"{output}/screened"
    return _start_query(
        writer.options(path=path, **SMALL_ROW_GROUP_OPTIONS), path, interval
    )


def read_streamed_searches(spark: SparkSession, output: str) -> DataFrame:
    """Read the searches that ``follow_searches`` has committed so far."""
    return _read_validated_records(spark, output, SEARCH_TYPES, quarantined=False)


def read_streamed_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the records quarantined by ``follow_searches``, with their failed validation rules."""
    return _read_validated_records(spark, output, QUARANTINE_TYPES, quarantined=True)


def load_streamed_study(inputs: Inputs, output: str) -> StoredStudy:
    """Load the committed output of ``follow_searches`` as a study that any batch job can use.

    Its reporting year ends with the latest search or quarantined record.
    """
    validated_df = inputs.spark.read.parquet(f"{output}/screened")
    searches_df = validated_df.filter("NOT boolean(quarantined)").drop(
        "quarantined", "failed_rules"
    )
    return StoredStudy(
        inputs, searches_df, reporting_window(validated_df, "searched_at").last_month
    )


def follow_releases(
    archives: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Apply incoming releases to the ``ReleaseStore`` in ``releases``, which ignores duplicates."""
    folder = f"{output}/releases"

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        ReleaseStore(batch_df.sparkSession, folder).apply(batch_df)

    return _start_query(
        archives.writeStream.foreachBatch(apply_batch), folder, interval
    )


def follow_monthly_hit_rates(
    raw: DataFrame, study: Study, output: str, interval: str | None = None
) -> StreamingQuery:
    """Update ``monthly_hit_rates`` with search counts and hit rates by month and object group."""
    valid_df = filter_valid_records(clean_records(raw), study.vocabulary)
    searches_df = assign_city_areas(valid_df, study.geography.index(BOROUGH))
    totals_df = hit_rate(searches_df, "hit", ["month_start", "object_group"])
    hit_rates_df = totals_df.withColumnRenamed("events", "searches")
    return _publish_totals(hit_rates_df, f"{output}/monthly_hit_rates", interval)


def follow_weekly_borough_counts(
    raw: DataFrame, study: Study, output: str, interval: str | None = None
) -> StreamingQuery:
    """Keep ``weekly_borough_counts`` current, with no-suspicion searches counted apart."""
    valid_df = filter_valid_records(clean_records(raw), study.vocabulary)
    borough_index = study.geography.index(BOROUGH)
    searches_df = assign_city_areas(valid_df, borough_index, [borough_index])
    totals_df = (
        add_periods(searches_df, "searched_at", {"week_start": "sunday_week"})
        .filter(F.col(BOROUGH).isNotNull())
        .groupBy(BOROUGH, "week_start")
        .agg(
            F.count("*").alias("searches"),
            F.count_if(F.col("category") == SECTION_60).alias("section60_searches"),
            F.max("searched_at").alias("latest_search"),
        )
    )
    return _publish_totals(totals_df, f"{output}/weekly_borough_counts", interval)


def _read_validated_records(
    spark: SparkSession, output: str, column_types: dict[str, str], quarantined: bool
) -> DataFrame:
    schema = (
        "".join(f"{name} {data_type}, " for name, data_type in column_types.items())
        + "quarantined boolean"
    )
    validated_df = spark.read.schema(schema).parquet(f"{output}/screened")
    return validated_df.filter(F.col("quarantined") == quarantined).drop("quarantined")


def _publish_totals(
    totals_df: DataFrame, path: str, interval: str | None
) -> StreamingQuery:
    """Replace the table with the running totals after each micro-batch. The write is idempotent."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        write_table(batch_df, path)

    # The partition count is fixed when a query first starts, and each partition has a state store.
    totals_df = with_settings(
        totals_df, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    )
    return _start_query(
        totals_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        path,
        interval,
    )


def _start_query(
    writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{path}_progress")
        .trigger(**trigger)
        .start()
    )
