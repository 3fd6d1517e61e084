"""The published editions: which tables each has, and where they are stored."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.dates import quarter_name
from beatlens.operators.joins import join_dimension, union_tables
from beatlens.plans import (
    anomalies,
    disparity,
    hotspots,
    objects,
    outcomes,
    places,
    volumes,
)
from beatlens.plans.geography import BOROUGH, ALL_AREA_LEVELS, NEIGHBOURHOOD, REGION
from beatlens.plans.headlines import (
    city_headlines,
    edition_name_for_date,
    month_headlines,
    quarter_headlines,
    region_headlines,
    rolling_year_headlines,
)
from beatlens.plans.records import RECORD_TYPES
from beatlens.plans.refresh import build_report_tables
from beatlens.plans.releases import ReleaseStore
from beatlens.plans.study import StudySource, StoredStudy, Study
from beatlens.plans.terms import ALL, CITYWIDE
from beatlens.runtime import run_concurrently, materialize, resolve_output_folder
from beatlens.sources.tables import (
    Target,
    read_table,
    read_tables,
    write_routed_tables,
    write_table,
)

Section = Callable[[SparkSession, Study], DataFrame]

# The slowest sections come first, so that the others run in their shadow.
CITY_SECTIONS: Sequence[Section] = (
    hotspots.label_city_hotspots,
    places.deprivation_share,
    places.top_wards,
    volumes.long_run_series,
    anomalies.monthly_anomalies,
    objects.object_shares,
    objects.weapons_power_trends,
    disparity.disparity_rates,
    outcomes.hit_rates_by_category,
    outcomes.outcome_gap_model,
)
REGION_SECTIONS: Sequence[Section] = (
    hotspots.label_regional_hotspots,
    places.deprivation_share,
    places.top_wards,
    volumes.weekly_region_counts,
    anomalies.weekly_region_anomalies,
    objects.object_peer_ranges,
    disparity.regional_disparity_rates,
    outcomes.region_benchmarks,
)


class Figures(NamedTuple):
    """Some ``columns`` of one ``row`` of a written report, and the table that has it."""

    columns: Sequence[str]
    city_table: str
    region_table: str | None
    row: str = "true"


KEY_METRICS = (
    Figures(
        ["searches", "annual_change", "no_action_share", "concentration"],
        "headlines",
        "headlines",
    ),
    Figures(["overall_rate"], "disparity_rates", "regional_disparity_rates"),
    Figures(
        ["share AS deprived_share"],
        "deprivation_share",
        "deprivation_share",
        row=f"search_kind = '{ALL}'",
    ),
    Figures(
        ["ward_code AS top_ward_code"],
        "top_wards",
        "top_wards",
        row="count_position = 1",
    ),
    Figures(
        ["place_name AS top_place"],
        "label_city_hotspots",
        "label_regional_hotspots",
        row="hotspot_number = 1",
    ),
)


def city_annual_report(
    spark: SparkSession,
    data: StudySource,
    output: str | None = None,
    sections: Sequence[Section] = CITY_SECTIONS,
) -> DataFrame:
    """The main report: the latest twelve months' headlines, stored with all its sections.

    The searches, lookups and maps are stored in ``output`` for all reports to share, and are built
    only if missing or out of date. The sections run side by side on those tables and go to the
    edition's own folder, the headlines last.
    """
    root = resolve_output_folder(spark, output)
    study = get_persisted_study(
        Study.open(spark, data), root, ALL_AREA_LEVELS, overlay=BOROUGH
    )
    folder = _edition_folder(study, root)

    def store(section: Section) -> None:
        write_table(section(spark, study), f"{folder}/{section.__name__}")

    writers = [partial(store, section) for section in sections]
    headlines, *_ = run_concurrently(
        spark, lambda: materialize(city_headlines(study)), *writers
    )
    return write_table(headlines, f"{folder}/headlines")


def releases_to_annual_report(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """The annual headlines straight from the ZIP releases. A rerun loads only what is new."""
    inputs = Study.open(spark, data).inputs
    root = resolve_output_folder(spark, output)
    store = ReleaseStore(spark, f"{root}/releases")
    store.apply(inputs.read("release_archives"))
    study = Study(
        inputs, store.snapshot().select(*RECORD_TYPES), revision=f"load {store.loads}"
    )
    study = get_persisted_study(
        study, f"{root}/release_tables", [NEIGHBOURHOOD], overlay=BOROUGH
    )
    return write_table(
        city_headlines(study), f"{_edition_folder(study, root)}/headlines"
    )


def regional_reports(
    spark: SparkSession,
    data: StudySource,
    output: str | None = None,
    regions: Sequence[str] | None = None,
    sections: Sequence[Section] = REGION_SECTIONS,
) -> DataFrame:
    """The report of every police region, or of those listed, with the city as its benchmark.

    Each section is computed once for all regions and then dealt out to their folders, so the
    number of passes over the searches does not depend on the number of regions. Any job whose
    result has a ``region_name`` can be a section.
    """
    root = resolve_output_folder(spark, output)
    study = get_persisted_study(
        Study.open(spark, data), root, ALL_AREA_LEVELS, overlay=REGION
    )
    folder = _edition_folder(study, root)
    names = _report_names(study, regions)

    def deal_out(table: DataFrame, name: str) -> None:
        targets = {
            region: Target(f"{folder}/{quote(report, safe='')}/{name}")
            for region, report in names.items()
        }
        write_routed_tables(table, F.col(REGION), targets)

    def store(section: Section) -> None:
        deal_out(section(spark, study), section.__name__)

    writers = [partial(store, section) for section in sections]
    headlines, *_ = run_concurrently(
        spark, lambda: materialize(region_headlines(study, names)), *writers
    )
    deal_out(headlines, "headlines")
    return headlines


def stored_tables_to_reports(
    spark: SparkSession,
    data: StudySource,
    output: str | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Bring the report tables up to date, then write all annual reports from those alone."""
    root = resolve_output_folder(spark, output)
    build_report_tables(spark, data, root)
    return report_from_tables(spark, root, root, regions)


def report_from_tables(
    spark: SparkSession, tables: str, output: str, regions: Sequence[str] | None = None
) -> DataFrame:
    """Write the city's and the regions' reports from what ``build_report_tables`` stored.

    Returns the leading figures of each report, read back from what was written.
    """
    study = StoredStudy.sealed(spark, tables)
    run_concurrently(
        spark,
        lambda: regional_reports(spark, study, output, regions),
        lambda: city_annual_report(spark, study, output),
    )
    city = _edition_folder(study, output)
    reports = [
        f"{city}/{quote(name, safe='')}"
        for name in _report_names(study, regions).values()
    ]

    def written(source: Figures) -> DataFrame:
        table = read_table(spark, f"{city}/{source.city_table}")
        if REGION not in table.columns:
            table = table.withColumn(REGION, F.lit(CITYWIDE))
        table = table.filter(F.col(REGION) == CITYWIDE)
        if source.region_table and reports:
            paths = [f"{report}/{source.region_table}" for report in reports]
            table = union_tables(table, read_tables(spark, paths))
        return table.filter(source.row).selectExpr(REGION, *source.columns).distinct()

    latest = f"month_start = '{study.last_month}'"
    long_run = Figures(
        ["change_from_start AS long_run_change"], "long_run_series", None, latest
    )
    figures = map(written, (*KEY_METRICS, long_run))
    summary = reduce(lambda table, more: join_dimension(table, more, [REGION]), figures)
    edition = F.lit(quarter_name(study.last_month)).alias("edition")
    return summary.select(REGION, edition, *summary.columns[1:])


def quarterly_report(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """The headlines of the latest quarter and of every earlier one, each in its own folder."""
    study = Study.open(spark, data)
    root = resolve_output_folder(spark, output)
    headlines, _ = run_concurrently(
        spark,
        lambda: quarter_headlines(study),
        lambda: study.store_quarantine(_edition_folder(study, root)),
    )
    return _write_editions(
        headlines,
        edition_name_for_date(F.col("quarter_start")),
        root,
        "quarter_headlines",
    )


def annual_editions_backfill(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """Recompute the twelve-month headlines of every quarterly edition, after records are revised.

    Each goes to its edition's folder as ``revised_headlines``, beside what was first published.
    """
    headlines = rolling_year_headlines(Study.open(spark, data))
    root = resolve_output_folder(spark, output)
    return _write_editions(headlines, F.col("edition"), root, "revised_headlines")


def monthly_report(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """The headlines of the latest month in the data, stored in that month's folder."""
    study = Study.open(spark, data)
    root = resolve_output_folder(spark, output)
    return write_table(
        month_headlines(study), f"{root}/{study.last_month:%Y_%m}/headlines"
    )


def get_persisted_study(
    study: Study, folder: str, placed_by: Sequence[str], overlay: str
) -> Study:
    """The study with its tables kept in ``folder``, and the overlay that headlines will need."""
    study = study.shelved(folder)
    stored, _ = run_concurrently(
        study.spark,
        lambda: study.stored(folder, *placed_by),
        lambda: study.geography.neighbourhoods_meeting(overlay),
    )
    return stored


def _write_editions(
    headlines: DataFrame, edition: Column, root: str, table: str
) -> DataFrame:
    """Store each row as ``table`` in the folder of its edition."""
    headlines = materialize(headlines)
    editions = [name for (name,) in headlines.select(edition).collect()]
    write_routed_tables(
        headlines,
        edition,
        {name: Target(f"{root}/{name}/{table}") for name in editions},
    )
    return headlines


def _edition_folder(study: Study, output: str | None) -> str:
    return (
        f"{resolve_output_folder(study.spark, output)}/{quarter_name(study.last_month)}"
    )


def _report_names(study: Study, chosen: Sequence[str] | None) -> dict[str, str]:
    """The name of each region's report, which is also the name of its folder."""
    known = sorted(name for (name,) in study.geography.regions.collect())
    if unknown := set(chosen or ()) - set(known):
        raise ValueError(f"unknown regions {sorted(unknown)}; the regions are {known}")
    edition = quarter_name(study.last_month, "-")
    return {
        name: f"{name.lower().replace(' ', '-')}-{edition}" for name in chosen or known
    }
