"""Flatten the nested sections of each match's latest document into tables: shots, events, form and more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.documents import sections
from matchmart.documents.cursor import Field, combine_paths
from matchmart.documents.nesting import Section
from matchmart.documents.records import LANDING_ORDER, read_latest_matches
from matchmart.functions.outcomes import explode_sides, own_side_column
from matchmart.functions.values import split_count_and_percent, split_score
from matchmart.operators.latest import get_latest_per_key
from matchmart.warehouse.model import Model
from matchmart.warehouse.staging import TEAM_IDS


def explode_section(landings: DataFrame, section: Section, *fields: str) -> DataFrame:
    """Explode a section of each match's latest document, with `match_id` and the match's `fields` as leading columns."""
    return section.rows(
        read_latest_matches(landings, *fields, section), "match_id", *fields
    )


def deduplicate_by_stat_key(items: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep the first item per match, `partition_cols` and non-null `stat_key`, ordered by category, then item."""
    window = Window.partitionBy("match_id", *partition_cols, "stat_key").orderBy(
        "category_no", "item_no"
    )
    return (
        items.withColumn("_nth", F.row_number().over(window))
        .filter("_nth = nvl2(stat_key, 1, 0)")
        .drop("_nth")
    )


def fact_match_info(landings: DataFrame) -> DataFrame:
    """Return one row per match of any status. Both array columns preserve event order, with null for missing values."""

    def build_event_array(event_type: str, field_name: str) -> Field:
        events_path = "content.matchFacts.events.events.*"
        return combine_paths(
            lambda types, values: f"coalesce(filter({values}, (value, index) -> {types}[index] = '{event_type}'), array())",
            f"{events_path}.type",
            f"{events_path}.{field_name}",
        )

    fields = (
        "match_status",
        "home_score",
        "away_score",
        "awarded",
        "referee",
        "stadium_country",
    )
    array_fields = {
        "goal_descriptions": build_event_array("Goal", "goalDescription"),
        "half_markers": build_event_array("Half", "halfStrShort"),
    }
    return read_latest_matches(landings, *fields, **array_fields).select(
        "match_id", *fields, *array_fields
    )


def fact_shots(matches: DataFrame, *also: str) -> DataFrame:
    """Return one row per shot. `side` is the shooting team's side, so an own goal keeps its scorer's side."""
    side_expr = "CASE team_id WHEN home_team_id THEN 'home' WHEN away_team_id THEN 'away' END AS side"
    detail_cols = [
        name for name in sections.SHOTS.fields if name not in ("shot_id", "team_id")
    ]
    shots = sections.SHOTS.rows(matches, "match_id", *TEAM_IDS, *also)
    return shots.selectExpr(
        "match_id", "shot_no", "shot_id", "team_id", side_expr, *detail_cols, *also
    )


FACT_SHOTS = Model("fact_shots", fact_shots, (*TEAM_IDS, sections.SHOTS))


def fact_player_stats(landings: DataFrame) -> DataFrame:
    """Return one row per match, player and statistic. Statistics are map keys, so new ones need no code change."""
    key_cols = ("match_id", "player_key", "group_no", "stat_name")
    return explode_section(landings, sections.PLAYER_STATS).select(
        *key_cols, *sections.PLAYER_STATS.fields
    )


def goal_and_red_card_events(landings: DataFrame) -> DataFrame:
    """Return one row per goal or red card in a document's header, with the player label it is listed under."""
    events_section = sections.HEADER_EVENTS.only(
        "event_id",
        "player_id",
        "minute",
        "minute_added",
        "assist_player_id",
        "own_goal",
    )
    return explode_section(landings, events_section).selectExpr(
        "match_id",
        "split_part(side_and_kind, ' ', 1) AS side",
        "split_part(side_and_kind, ' ', 2) AS kind",
        "player_label",
        "event_no",
        *events_section.fields,
    )


def fact_match_events(landings: DataFrame) -> DataFrame:
    """Return one row per event in each match's timeline, including unknown event types."""
    return explode_section(landings, sections.EVENTS)


def team_form_entries(landings: DataFrame) -> DataFrame:
    """Return one row per previous result that the feed lists for either team in a match."""
    entries = explode_section(landings, sections.TEAM_FORM, *TEAM_IDS)
    return entries.filter("list_no <= 2").selectExpr(
        "match_id",
        "if(list_no = 1, 'home', 'away') AS side",
        "entry_no",
        "if(list_no = 1, home_team_id, away_team_id) AS team_id",
        "played_at",
        "result",
        "result_string",
        "score",
        "CASE WHEN at_home THEN 'home' WHEN at_away THEN 'away' END AS venue",
        "CASE WHEN at_home THEN away_id WHEN at_away THEN home_id END AS opponent_id",
    )


def head_to_head_entries(landings: DataFrame) -> DataFrame:
    """Return one row per previous meeting that the feed lists for a match, with its parsed score and winner."""
    home_score, away_score = split_score(F.col("score_text"))
    winner = F.expr(
        "CASE WHEN finished AND meeting_home_score > meeting_away_score THEN meeting_home_id "
        "WHEN finished AND meeting_home_score < meeting_away_score THEN meeting_away_id END"
    )
    return (
        explode_section(landings, sections.HEAD_TO_HEAD)
        .withColumns(
            {"meeting_home_score": home_score, "meeting_away_score": away_score}
        )
        .withColumn("winner_id", winner)
        .drop("score_text")
    )


def round_matches_discovered(landings: DataFrame) -> DataFrame:
    """Return every match listed in a document's league round, whether or not its own document has landed.

    Mentions are deduplicated per match, preferring finished ones and then the latest document.
    """
    documents = read_latest_matches(landings, sections.ROUND_MATCHES)
    mentions = sections.ROUND_MATCHES.rows(
        documents, "match_id", *LANDING_ORDER
    ).filter("mentioned_id IS NOT NULL")
    order_cols = ("finished", *LANDING_ORDER, "entry_no")
    per_document_df = get_latest_per_key(
        mentions, ["match_id", "mentioned_id"], order_cols
    ).drop("match_id")
    per_match_df = get_latest_per_key(
        per_document_df, ["mentioned_id"], order_cols, mentioned_by=F.count("*")
    )
    # Reading a column of the record lets Spark reuse the shuffle above instead of parsing everything again.
    landed_matches = documents.selectExpr(
        "match_id AS mentioned_id", "landing_id AS own_landing_id"
    )
    return per_match_df.join(landed_matches, "mentioned_id", "left").selectExpr(
        "mentioned_id AS match_id",
        "kickoff",
        "round_name",
        *TEAM_IDS,
        "home_score",
        "away_score",
        "finished",
        "mentioned_by",
        "own_landing_id IS NOT NULL AS has_document",
    )


def team_stats_by_period(landings: DataFrame) -> DataFrame:
    """Return each side's numeric statistics per period, parsing text like "412 (86%)" into value and percent."""
    value, percent = split_count_and_percent("value_text")
    stats_section = sections.STATS_OF_ALL_PERIODS.only(
        "stat_key", "stat_name", "home_value", "away_value"
    )
    return (
        deduplicate_by_stat_key(
            explode_section(landings, stats_section, *TEAM_IDS), "period"
        )
        .withColumn("side", explode_sides())
        .withColumns(
            {
                "team_id": own_side_column("team_id"),
                "value_text": own_side_column("value"),
            }
        )
        .select(
            "match_id",
            "period",
            "stat_key",
            "side",
            "team_id",
            "stat_name",
            value.alias("stat_value"),
            percent.alias("stat_percent"),
        )
    )
