"""Load fixture lists from fetched league pages and detect delisted fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.extraction.fixtures import (
    filter_valid_entries,
    is_entry_finished,
    parse_kickoff,
)
from matchmart.operators.latest import get_latest_per_key
from matchmart.operators.skew import dimension_join
from matchmart.operators.timeline import Timeline
from matchmart.session import materialize
from matchmart.sources.pages import ENTRY_COLUMNS, with_entries
from matchmart.sources.tables import SplitOutputs, store, write_split_outputs

_LIST_KEY = ("league_id", "season")
_PAGE_ORDER = ("fetched_at", "fetch_id")


def load_fixture_lists(pages: DataFrame, root: str) -> SplitOutputs:
    """Write parsed entries to `root/fixture_entries` and quarantine unparseable pages with their raw body.

    The output has the columns of the feed's `fixture_entries` table followed by `fetch_id` and `entry_no`, so jobs can
    read it by using `root` as their data directory. `entry_id` is assigned in (`fetch_id`, `entry_no`) order, so the
    later entry takes precedence when fetch timestamps tie. A rerun overwrites both outputs.
    """
    parsed = with_entries(pages).withColumn(
        "body", F.when(F.isnull("entries"), F.col("body"))
    )
    valid_pages, invalid_pages = write_split_outputs(
        parsed, "entries IS NOT NULL", f"{root}/raw/league_pages"
    )

    page_sizes = valid_pages.select(
        F.lit(0).alias("all_pages"),
        "fetch_id",
        F.size("entries.entry_no").alias("size"),
    )
    page_offsets = (
        Timeline.of(page_sizes, ["all_pages"], ["fetch_id"])
        .totals(earlier_entries=F.col("size"))
        .rows
    )
    entries = (
        valid_pages.join(page_offsets.select("fetch_id", "earlier_entries"), "fetch_id")
        .select(
            *_LIST_KEY,
            *_PAGE_ORDER,
            "earlier_entries",
            F.posexplode("entries").alias("index", "entry"),
        )
        .selectExpr(
            "earlier_entries + index + 1 AS entry_id",
            *_LIST_KEY,
            *_PAGE_ORDER,
            "entry.*",
        )
        .select(
            "entry_id", *_LIST_KEY, "fetched_at", *ENTRY_COLUMNS, "fetch_id", "entry_no"
        )
    )
    return SplitOutputs(
        store(entries, f"{root}/fixture_entries"), invalid_pages.drop("entries")
    )


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Flatten the team and status structs of loaded entries, keeping each entry's page and position."""
    team_columns = (
        f"{side}.{name} AS {side}_{name}"
        for side in ("home", "away")
        for name in ("id", "name")
    )
    page_columns = ("fetch_id", "entry_no", *_LIST_KEY, "fetched_at")
    return entries.selectExpr(
        *page_columns, "fixture_id", "round_name", *team_columns, "status.*"
    )


def delisted_fixtures(pages: DataFrame) -> DataFrame:
    """Return the last listing of each fixture that is no longer on the latest page for its league and season.

    A page with no fixtures is treated as a failed fetch and ignored.
    """
    entries = filter_valid_entries(
        with_entries(pages).select(*_LIST_KEY, *_PAGE_ORDER, F.inline("entries"))
    )
    listings = materialize(
        entries.select(
            *_LIST_KEY,
            "match_id",
            *_PAGE_ORDER,
            "entry_no",
            parse_kickoff(),
            is_entry_finished(),
        )
    )
    fetches = Timeline.of(
        listings.select(*_LIST_KEY, *_PAGE_ORDER).distinct(), _LIST_KEY, _PAGE_ORDER
    )
    superseded = (
        fetches.following(delisted_at=F.col("fetched_at"))
        .rows.select("fetch_id", "delisted_at")
        .dropna()
    )
    order_by = [*_PAGE_ORDER, "entry_no"]
    latest = get_latest_per_key(
        listings,
        [*_LIST_KEY, "match_id"],
        order_by,
        first_listed_at=F.min("fetched_at"),
    )
    return dimension_join(
        latest, materialize(superseded), ["fetch_id"], spread_by=["match_id"]
    ).selectExpr(
        *_LIST_KEY,
        "match_id",
        "first_listed_at",
        "fetched_at AS last_listed_at",
        "delisted_at",
        "kickoff",
        "finished",
    )
