"""Track driver stints, roster turnover and team renames across seasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.execution import materialize
from podiumcast.functions.names import normalize_name
from podiumcast.operators.components import connected_components
from podiumcast.operators.relational import skew_aware_join, aggregate_by
from podiumcast.operators.upcoming import filter_seasons
from podiumcast.schemas import DRIVER_KEYS, ENTRY_KEYS, SERIES_KEYS

# A team that ends and one that starts the next season are the same if they share at least this many drivers.
MIN_SHARED_DRIVERS_FOR_RENAME = 2

_TEAM_KEYS = (*SERIES_KEYS, "team_name")


def compute_team_stints(features: DataFrame) -> DataFrame:
    """Group each car number's consecutive entries under one team name into stints, numbered from 1.

    Only a change of team name ends a stint; missed rounds and off-seasons do not.
    """
    entries = aggregate_by(
        features.filter("team_name IS NOT NULL"), ENTRY_KEYS, team_name="min(team_name)"
    )
    career_window = Window.partitionBy(*DRIVER_KEYS).orderBy("season", "round_number")
    team_changed = ~F.col("team_name").eqNullSafe(
        F.lag("team_name").over(career_window)
    )
    stint_entries = entries.withColumn("moved", team_changed).withColumn(
        "stint", F.count_if("moved").over(career_window).cast("int")
    )
    sort_key = "struct(season, round_number)"
    return aggregate_by(
        stint_entries,
        [*DRIVER_KEYS, "stint", "team_name"],
        first_season="min(season)",
        first_round=f"min({sort_key}).round_number",
        last_season="max(season)",
        last_round=f"max({sort_key}).round_number",
        races="count(*)",
    )


def compute_roster_turnover(features: DataFrame, season: int) -> DataFrame:
    """Compare each car number's latest driver name and team between ``season`` and the prior season."""
    prior_season = season - 1
    attributes = {"name": "full_name", "team": "team_name"}
    latest_exprs = {
        f"{attribute}_{year}": f"""(
            min(struct(-bigint(round_number), {column}))
            FILTER (WHERE season = {year} AND {column} IS NOT NULL)).{column}"""
        for attribute, column in attributes.items()
        for year in (prior_season, season)
    }
    state_sql = f"""CASE WHEN max(season) = {prior_season} THEN 'departed'
                     WHEN min(season) = {season} THEN 'new' ELSE 'kept' END"""
    change_flags = [
        f"coalesce({attribute}_{prior_season} != {attribute}_{season}, false) AS {attribute}_changed"
        for attribute in attributes
    ]
    drivers = aggregate_by(
        filter_seasons(features, prior_season, season),
        DRIVER_KEYS,
        state=state_sql,
        **latest_exprs,
    )
    return drivers.selectExpr("*", *change_flags)


def resolve_team_lineages(features: DataFrame) -> DataFrame:
    """Group each championship's team names into lineages linked by spelling variants or renames."""
    rosters = materialize(
        features.filter("team_name IS NOT NULL")
        .select(*_TEAM_KEYS, "season", "driver_number")
        .distinct()
    )
    lifetimes = aggregate_by(
        aggregate_by(rosters, [*_TEAM_KEYS, "season"], crew="count(*)"),
        _TEAM_KEYS,
        first_season="min(season)",
        last_season="max(season)",
        first_crew="min_by(crew, season)",
        last_crew="max_by(crew, season)",
    )
    teams = materialize(lifetimes.withColumn("spelling", normalize_name("team_name")))
    components = connected_components(_build_rename_edges(rosters, teams), SERIES_KEYS)
    members = skew_aware_join(
        teams,
        components.withColumnRenamed("node", "spelling"),
        [*SERIES_KEYS, "spelling"],
    )
    members = members.withColumn("root", F.coalesce("root", "spelling"))
    lineages = aggregate_by(
        members,
        [*SERIES_KEYS, "root"],
        lineage="min(team_name)",
        lineage_size="count(*)",
    )
    return skew_aware_join(members, lineages, [*SERIES_KEYS, "root"]).select(
        *_TEAM_KEYS, "first_season", "last_season", "lineage", "lineage_size"
    )


def _build_rename_edges(rosters: DataFrame, teams: DataFrame) -> DataFrame:
    """Build edges between the normalized names of a team that ended and one that took over its drivers.

    Candidate pairs come from a join on shared drivers, which avoids a cross join of a championship's
    teams. Names with too few drivers to establish a rename, such as one-off typos, are filtered out first.
    """
    enriched_df = skew_aware_join(rosters, teams, _TEAM_KEYS, "inner")
    departures = enriched_df.filter(
        f"season = last_season AND last_crew >= {MIN_SHARED_DRIVERS_FOR_RENAME}"
    ).selectExpr(
        *DRIVER_KEYS, "season + 1 AS season", "team_name AS old_name", "spelling AS a"
    )
    arrivals = enriched_df.filter(
        f"season = first_season AND first_crew >= {MIN_SHARED_DRIVERS_FOR_RENAME}"
    ).selectExpr(*DRIVER_KEYS, "season", "team_name AS new_name", "spelling AS b")
    transfers = skew_aware_join(departures, arrivals, [*DRIVER_KEYS, "season"], "inner")
    candidate_edges = aggregate_by(
        transfers, [*SERIES_KEYS, "old_name", "new_name", "a", "b"], drivers="count(*)"
    )
    return candidate_edges.filter(F.col("drivers") >= MIN_SHARED_DRIVERS_FOR_RENAME)
