"""Tests for match document parsing. The malformed documents are synthetic."""

from __future__ import annotations

import json

import pytest

from matchmart.documents import sections
from matchmart.documents.cursor import split_path
from matchmart.documents.parsing import build_parse_schema
from matchmart.documents.records import read_latest_matches, read_valid_records
from matchmart.documents.schema import MATCH_DOCUMENT, STRING
from matchmart.warehouse.details import explode_section
from tests.awkward import MALFORMED_BODIES
from tests.comparing import assert_same_rows, to_tuples
from tests.feeds import document, landed, landing, starters, table


def test_valid_record_requires_single_well_formed_object_with_match_id(spark):
    valid_json = json.dumps(document("7"))
    invalid_bodies = [
        valid_json[:-1] + suffix
        for suffix in (",}", ', "x": NaN}', ', "x": 01}', ', "x": "\n"}', "} // note")
    ]
    invalid_bodies += [
        valid_json + injection
        for injection in (',{"_end":true}]} junk', f'],"_values":[{valid_json}')
    ]
    records_df = read_valid_records(
        landed(
            spark,
            f"\n{valid_json} ",
            valid_json[:-1] + ', "x": 1, "x": 2}',
            *invalid_bodies,
            *MALFORMED_BODIES,
        )
    )
    assert_same_rows(records_df.select("landing_id", "match_id"), [(1, 7), (2, 7)])


def test_selects_latest_valid_record_per_match(spark):
    rows = [
        landing(9, document(1, score=(0, 0)), on_day=1),
        landing(2, document(1, score=(1, 1)), on_day=2),
        landing(3, document("1", score=(2, 2), status="started"), on_day=2),
        landing(4, '{"general": {"matchId": 1}', on_day=3),
    ]
    latest_df = read_latest_matches(
        table(spark, "match_documents", rows), "home_score", "match_status"
    )
    assert to_tuples(latest_df.drop("loaded_at")) == [(1, 3, 2, "started")]


def test_skips_malformed_array_elements_and_preserves_positions(spark):
    raw_df = landed(
        spark,
        document(
            1,
            content=starters(
                {"id": 5}, None, "x", [{"id": 6}], {"id": {}}, {"id": "8"}
            ),
        ),
    )
    entries_df = explode_section(raw_df, sections.LINEUP.only("player_id"))
    assert to_tuples(entries_df.select("entry_no", "player_id")) == [
        (1, 5),
        (5, None),
        (6, 8),
    ]
    assert read_latest_matches(raw_df, "home_lineup", "away_lineup").first()[-2:] == (
        [5, None, 8],
        [],
    )


@pytest.mark.parametrize("neighbour", [{}, "of the wrong shape"])
def test_distinguishes_json_like_strings_from_arrays_and_objects(spark, neighbour):
    cases = [
        ("[1]", "[1]"),
        ([1], None),
        ("{}", "{}"),
        ({}, None),
        ('a"]"', 'a"]"'),
        (2.0, "2.0"),
        (True, "true"),
    ]
    documents = [
        document(n, content=starters({"name": name}, neighbour))
        for n, (name, _) in enumerate(cases)
    ]
    entries_df = explode_section(
        landed(spark, *documents), sections.LINEUP.only("player_name")
    ).filter("entry_no = 1")
    assert_same_rows(
        entries_df.select("match_id", "player_name"),
        [(n, text) for n, (_, text) in enumerate(cases)],
    )


@pytest.mark.parametrize("neighbour", ["{}", '"of the wrong shape"'])
def test_numbers_read_as_strings_avoid_scientific_notation(spark, neighbour):
    cases = {
        "0.0005": "0.0005",
        "-12345678.5": "-12345678.5",
        "1e-7": "0.0000001",
        "0.00000001": "0.00000001",
    }
    cases |= {
        "1.5E9": "1500000000.0",
        "1e2": "100.0",
        "20000000.0": "20000000.0",
        '"5.0E-4"': "5.0E-4",
    }
    template = json.dumps(
        document("ID", content=starters({"name": "NAME"}, "OTHER"))
    ).replace('"OTHER"', neighbour)
    documents = [
        template.replace('"ID"', str(n)).replace('"NAME"', literal)
        for n, literal in enumerate(cases)
    ]
    entries_df = explode_section(
        landed(spark, *documents), sections.LINEUP.only("player_name")
    ).filter("entry_no = 1")
    assert_same_rows(
        entries_df.select("match_id", "player_name"), enumerate(cases.values())
    )


def test_merges_projections_of_same_section_into_one_column(spark):
    raw_df = landed(
        spark, document(1, content={"shotmap": {"shots": [{"x": 1, "y": 2, "min": 3}]}})
    )
    matches_df = read_latest_matches(
        raw_df, sections.SHOTS.only("x"), sections.SHOTS.only("y")
    )
    assert to_tuples(sections.SHOTS.rows(matches_df)) == [(1, 1.0, 2.0)]
    with pytest.raises(ValueError, match="both named lineup"):
        read_latest_matches(raw_df, sections.LINEUP, sections.STARTERS)


def test_parse_schema_is_pruned_to_requested_paths():
    requested_paths = {
        split_path("general.matchName"),
        *sections.SHOTS.only("x").listed().paths,
    }
    assert build_parse_schema(
        MATCH_DOCUMENT, requested_paths, STRING
    ).simpleString() == (
        "struct<content:struct<shotmap:struct<shots:array<struct<x:string>>>>,general:struct<matchName:string>>"
    )


def test_rejects_unknown_field():
    with pytest.raises(KeyError, match="shots has no field speed"):
        sections.SHOTS.only("speed")
