"""Build all sections of the quarterly and monthly report editions.

The edition is a grouping key, so each section scans the searches once regardless of the number of
editions. Its rows are then written to per-edition folders, such as ``2022_q1`` and ``2022_03``.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.dates import Period, period_start, quarter_name
from beatlens.operators.aggregation import sum_by
from beatlens.operators.concentration import compare_peaks_to_areas
from beatlens.operators.joins import (
    join_dimension,
    zero_fill_counts,
    build_level_table,
    union_tables,
)
from beatlens.operators.ranking import deduplicate_by_key, top_per_group
from beatlens.operators.spatial.hexgrid import CELL_KEY, count_points_per_cell
from beatlens.operators.spatial.hotspots import label_top_cells
from beatlens.operators.spatial.projection import project
from beatlens.plans import disparity, places
from beatlens.plans.geography import BOROUGH, NEIGHBOURHOOD, WARD
from beatlens.plans.headlines import (
    month_headlines,
    quarter_headlines,
    list_quarter_starts,
)
from beatlens.plans.hotspots import CITY_HOTSPOTS_NAMED, get_station_points
from beatlens.plans.lookups import deprivation_ranks
from beatlens.plans.maps import OVERVIEW_CELLS
from beatlens.plans.reports import get_persisted_study
from beatlens.plans.study import StudySource, Study, count_searches
from beatlens.plans.terms import ALL, CATEGORIES, STRATA
from beatlens.runtime import run_concurrently, materialize, once, resolve_output_folder
from beatlens.sources.tables import Target, write_routed_tables

QUARTER, MONTH = "quarter", "month"
EDITION_KEY = ["grain", "period_start"]
QUARTER_WARDS_LISTED, MONTH_WARDS_LISTED = 12, 10
TOP_CELL_COUNT = 20


class Editions:
    """A study's editions, selected by ``names``. Defaults to every quarter and the latest month."""

    def __init__(self, study: Study, names: Sequence[str] | None = None):
        first_month, last_month = run_concurrently(
            study.spark,
            lambda: study.searches().agg(F.min("month_start")).first()[0],
            lambda: study.last_month,
        )
        quarter_starts = list_quarter_starts(
            Period(first_month or last_month, last_month)
        )
        available = {quarter_name(start): (QUARTER, start) for start in quarter_starts}
        available[f"{last_month:%Y_%m}"] = MONTH, last_month
        if unknown := set(names or ()) - set(available):
            raise ValueError(
                f"unknown editions {sorted(unknown)}; the editions are {list(available)}"
            )
        self.study = study
        self._chosen: dict[str, tuple[str, date]] = {
            name: available[name] for name in names or available
        }

    def each(self, rows: DataFrame | None = None) -> DataFrame:
        """Replicate ``rows`` for every edition, or return only the edition keys if omitted."""
        edition_literals = (
            f"('{grain}', DATE '{start}')" for grain, start in self._chosen.values()
        )
        rows = self.study.geography.scope() if rows is None else rows
        return rows.select(
            F.inline(F.expr(f"array({', '.join(edition_literals)})")).alias(
                *EDITION_KEY
            ),
            "*",
        )

    def searches(self, *area_levels: str) -> DataFrame:
        """Return one row per search for each selected edition that covers it."""
        starts = [start for _, start in self._chosen.values()]
        period = Period(min(starts), Period.quarter_of(max(starts)).last_month)
        start_by_grain = {
            QUARTER: period_start("month_start", QUARTER),
            MONTH: F.col("month_start"),
        }
        stacked_keys = F.stack(
            F.lit(2),
            *(
                arg
                for grain in start_by_grain
                for arg in (F.lit(grain), start_by_grain[grain])
            ),
        )
        searches = self.study.searches(*area_levels, period=period).select(
            "*", stacked_keys.alias(*EDITION_KEY)
        )
        return self.only_these(searches)

    def only_these(self, rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(self.each()), EDITION_KEY, "left_semi")

    def targets(self, root: str, name: str, grain: str) -> dict[date, Target]:
        """Return a table's write target for each edition of ``grain``, keyed by start date.

        A quarter shares its folder with an annual report, so its tables get a ``quarter_`` prefix.
        """
        table_name = f"quarter_{name}" if grain == QUARTER else name
        return {
            start: Target(f"{root}/{folder}/{table_name}")
            for folder, (edition_grain, start) in self._chosen.items()
            if edition_grain == grain
        }

    def store(self, section: DataFrame, root: str, name: str) -> DataFrame:
        """Write each edition's rows to its folder and return the materialized section."""
        section = materialize(section)
        targets = {
            f"{grain} {start}": target
            for grain in (QUARTER, MONTH)
            for start, target in self.targets(root, name, grain).items()
        }
        write_routed_tables(section, F.concat_ws(" ", *EDITION_KEY), targets)
        return section


def edition_hotspots(
    spark: SparkSession,
    data: StudySource,
    output: str | None = None,
    editions: Sequence[str] | None = None,
) -> DataFrame:
    """Return the top 12 hotspots of each quarterly and monthly edition, labelled by station."""
    selected_editions = Editions(Study.open(spark, data), editions)
    return _label_top_hotspots(selected_editions, resolve_output_folder(spark, output))


def quarterly_and_monthly_editions(
    spark: SparkSession,
    data: StudySource,
    output: str | None = None,
    editions: Sequence[str] | None = None,
) -> DataFrame:
    """Write the sections of the given editions (all by default) and return their key metrics."""
    root = resolve_output_folder(spark, output)
    study = get_persisted_study(
        Study.open(spark, data), root, (BOROUGH, WARD, NEIGHBOURHOOD), BOROUGH
    )
    selected_editions = Editions(study, editions)
    sections = {"edition_hotspots": partial(_label_top_hotspots, root=root), **SECTIONS}

    def write_section(name: str) -> DataFrame:
        return selected_editions.store(sections[name](selected_editions), root, name)

    quarter_totals, month_totals, *section_dfs = run_concurrently(
        spark,
        lambda: _write_headlines(
            selected_editions, root, QUARTER, quarter_headlines(study)
        ),
        lambda: _write_headlines(
            selected_editions, root, MONTH, month_headlines(study)
        ),
        *(partial(write_section, name) for name in sections),
    )
    return _findings(
        union_tables(quarter_totals, month_totals),
        dict(zip(sections, section_dfs, strict=True)),
    )


def _label_top_hotspots(editions: Editions, root: str) -> DataFrame:
    study = editions.study
    # Coordinates rarely repeat within an edition, so tasks pre-aggregate by cell before the shuffle.
    points = project(editions.searches(BOROUGH).filter(F.col(BOROUGH).isNotNull()))
    grids = editions.each(study.geography.city_grid(OVERVIEW_CELLS))
    cell_counts = count_points_per_cell(
        points, grids, OVERVIEW_CELLS, EDITION_KEY, into="searches"
    )
    nonempty_cells = editions.store(cell_counts, root, "hex_counts").filter(
        "searches > 0"
    )
    station_cols = "station_id", "place_name"
    limits = TOP_CELL_COUNT, CITY_HOTSPOTS_NAMED
    hotspots = label_top_cells(
        nonempty_cells,
        "searches",
        get_station_points(study),
        *station_cols,
        EDITION_KEY,
        *limits,
    )
    return hotspots.select(
        *EDITION_KEY, "hotspot_number", *CELL_KEY, "searches", *station_cols, "label"
    )


def _write_headlines(
    editions: Editions, root: str, grain: str, headlines: DataFrame
) -> DataFrame:
    """Write the headlines for one grain and return the ``searches`` total per edition."""
    headlines = materialize(headlines)
    start = F.col(f"{grain}_start")
    write_routed_tables(headlines, start, editions.targets(root, "headlines", grain))
    totals = headlines.select(F.lit(grain), start, "searches").toDF(
        *EDITION_KEY, "searches"
    )
    return editions.only_these(totals)


def _demographic_profile(editions: Editions) -> DataFrame:
    return disparity.build_demographic_profile(editions.searches(), *EDITION_KEY)


@once
def _stratum_rates(editions: Editions) -> DataFrame:
    rates_df = disparity.compute_city_rates(
        editions.study, editions.searches(), editions.each()
    )
    return materialize(rates_df)


def _rates_by_category(editions: Editions) -> DataFrame:
    groups = editions.each(build_level_table(editions.study.spark, category=CATEGORIES))
    rates_df = disparity.compute_city_rates(editions.study, editions.searches(), groups)
    return disparity.compare_to_category_rate(rates_df, *EDITION_KEY)


def _edition_boroughs(editions: Editions) -> DataFrame:
    return editions.each(editions.study.geography.boroughs.select(BOROUGH))


@once
def _area_counts(editions: Editions) -> DataFrame:
    return materialize(
        count_searches(editions.searches(BOROUGH, WARD), *EDITION_KEY, BOROUGH, WARD)
    )


def _borough_counts(editions: Editions) -> DataFrame:
    keys = [*EDITION_KEY, BOROUGH]
    counts = sum_by(_area_counts(editions), keys, ["searches"])
    return zero_fill_counts(counts, _edition_boroughs(editions), keys)


def _top_wards(editions: Editions) -> DataFrame:
    counts = sum_by(_area_counts(editions), [*EDITION_KEY, WARD], ["searches"])
    wards = join_dimension(
        counts, editions.study.geography.wards, [WARD], matched_only=True
    )
    order = [F.desc("searches"), WARD]
    ranked = top_per_group(
        wards, EDITION_KEY, order, QUARTER_WARDS_LISTED, into="count_position"
    )
    within_limit = (F.col("grain") == QUARTER) | (
        F.col("count_position") <= MONTH_WARDS_LISTED
    )
    return ranked.filter(within_limit).select(
        *EDITION_KEY, "count_position", WARD, "ward_name", "borough_name", "searches"
    )


def _section60_borough_majority(editions: Editions) -> DataFrame:
    return places.compute_section60_majority(
        editions.searches(BOROUGH), _edition_boroughs(editions)
    )


def _deprivation_share(editions: Editions) -> DataFrame:
    searches = editions.searches(NEIGHBOURHOOD)
    ranks = deprivation_ranks(editions.study)
    counts = places.count_deprived_searches(searches, ranks, *EDITION_KEY)
    return places.compute_deprived_shares(counts, editions.each())


SECTIONS: dict[str, Callable[[Editions], DataFrame]] = {
    "deprivation_share": _deprivation_share,
    "section60_borough_majority": _section60_borough_majority,
    "demographic_profile": _demographic_profile,
    "disparity_rates": lambda editions: disparity.compare_to_overall_rate(
        _stratum_rates(editions), *EDITION_KEY
    ),
    "disparity_by_category": _rates_by_category,
    "borough_counts": _borough_counts,
    "top_wards": _top_wards,
    "log_rate_model": lambda editions: disparity.fit_strata_model(
        _stratum_rates(editions), *EDITION_KEY
    ),
}


def _findings(totals: DataFrame, sections: dict[str, DataFrame]) -> DataFrame:
    """Return one row per edition with the key metrics from its sections."""

    def aggregate_section(section: str, agg_expr: str) -> DataFrame:
        return sections[section].groupBy(*EDITION_KEY).agg(F.expr(agg_expr))

    def get_top_row(section: str, value_col: str, *tiebreakers: str) -> DataFrame:
        positive_df = sections[section].filter(F.col(value_col) > 0)
        return deduplicate_by_key(
            positive_df, EDITION_KEY, [F.desc(value_col), *tiebreakers]
        )

    wards = sections["top_wards"].select(
        *EDITION_KEY, "count_position", WARD, "searches"
    )
    top_ward = wards.filter("count_position = 1")
    boroughs = sections["borough_counts"]
    peaks = compare_peaks_to_areas(
        top_ward, wards, boroughs, BOROUGH, "searches", EDITION_KEY
    )
    peak_exprs = f"{WARD} AS top_ward_code", "size(smaller_areas) AS smaller_boroughs"
    overall_deprivation = sections["deprivation_share"].filter(
        F.col("search_kind") == ALL
    )
    top_stratum = get_top_row("disparity_rates", "search_rate", *STRATA)
    top_borough = get_top_row("borough_counts", "searches", BOROUGH)
    metrics = [
        aggregate_section("disparity_rates", "max(overall_rate) AS overall_rate"),
        top_stratum.select(*EDITION_KEY, *STRATA, "relative_rate"),
        aggregate_section(
            "disparity_by_category", "max(relative_rate) AS peak_category_ratio"
        ),
        top_borough.selectExpr(*EDITION_KEY, f"{BOROUGH} AS top_borough_code"),
        peaks.selectExpr(*EDITION_KEY, *peak_exprs),
        aggregate_section(
            "section60_borough_majority",
            "int(count_if(in_majority)) AS section60_boroughs",
        ),
        overall_deprivation.selectExpr(*EDITION_KEY, "share AS deprived_share"),
        aggregate_section(
            "edition_hotspots", "min_by(place_name, hotspot_number) AS top_place"
        ),
    ]
    return reduce(lambda acc, df: join_dimension(acc, df, EDITION_KEY), metrics, totals)
