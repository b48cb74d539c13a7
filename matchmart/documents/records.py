"""Parse landed JSON into typed records in a single pass over the bodies.

A job declares the fields and sections it needs. The parser extracts only those and skips the rest of each
document, so only those are shuffled when selecting the latest document per match.

    shots = sections.SHOTS.only("team_id", "expected_goals")
    shots.rows(read_latest_matches(landings, "season", shots), "match_id", "season")
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from matchmart.documents.cursor import Cursor, Field, already_typed, as_field
from matchmart.documents.fields import MATCH_FIELDS
from matchmart.documents.nesting import Section
from matchmart.documents.parsing import parse_body_sql
from matchmart.documents.schema import MATCH_DOCUMENT
from matchmart.functions.sql import bind_sql, quoted, struct_sql
from matchmart.operators.latest import get_latest_per_key
from matchmart.session import apply_default_settings

# Sort keys for a match's landings; greater values are more recent.
LANDING_ORDER = ("loaded_at", "landing_id")

# A part of a document that a job selects: a match field name or a section.
Projection = str | Section


def column_name(need: Projection) -> str:
    """Return the name of a projection's column in the match record."""
    return need if isinstance(need, str) else need.name


def _fields(needs: Iterable[Projection]) -> dict[str, Field]:
    """Map column names to fields. A section requested by several models is read once with all of their fields."""
    merged: dict[str, Projection] = {}
    for need in needs:
        existing = merged.get(column_name(need))
        merged[column_name(need)] = (
            existing.merged(need) if isinstance(existing, Section) else need
        )
    return {
        name: (
            need.listed() if isinstance(need, Section) else as_field(MATCH_FIELDS[name])
        )
        for name, need in merged.items()
    }


def read_documents(
    landings: DataFrame, *needs: Projection, **extra_fields: Field | str
) -> DataFrame:
    """Return every landing with `well_formed`, `match_id` and a column per projection and extra field or path.

    Malformed bodies never fail the job: unparseable values become null. Landings with a typed `document` instead
    of a `body` skip parsing, and Spark prunes the unused nested columns.
    """
    apply_default_settings(landings.sparkSession)
    fields = _fields(("match_id", *needs)) | {
        name: as_field(source) for name, source in extra_fields.items()
    }
    passthrough_columns = [
        quoted(name) for name in landings.columns if name not in (*fields, "document")
    ]
    if "document" in landings.columns:
        document = Cursor("document", MATCH_DOCUMENT, already_typed)
        field_exprs = [
            f"{field.sql(document)} AS {name}" for name, field in fields.items()
        ]
        return landings.selectExpr(
            *passthrough_columns, "true AS well_formed", *field_exprs
        )

    body_sql = parse_body_sql(
        {path for field in fields.values() for path in field.paths}
    )
    document = Cursor("parsed[0]", MATCH_DOCUMENT)
    columns = {
        "well_formed": "parsed IS NOT NULL",
        **{name: field.sql(document) for name, field in fields.items()},
    }
    # The generator blocks predicate pushdown, which would otherwise parse every body a second time.
    record_sql = f"inline(array({bind_sql('parsed', body_sql, struct_sql(columns))}))"
    return landings.selectExpr(*passthrough_columns, record_sql)


def read_valid_records(
    landings: DataFrame, *needs: Projection, **extra_fields: Field | str
) -> DataFrame:
    """Return one record per landing whose body is a single well-formed JSON object with a match ID.

    Each record has `match_id`, `loaded_at`, `landing_id` and the requested columns. `needs` may also name columns of
    `landings`, such as `source_file`.
    """
    documents_df = read_documents(
        landings,
        *(need for need in needs if need not in landings.columns),
        **extra_fields,
    )
    columns = dict.fromkeys(
        ("match_id", *LANDING_ORDER, *map(column_name, needs), *extra_fields)
    )
    return documents_df.filter("match_id IS NOT NULL").selectExpr(*columns)


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each match. The result is partitioned by `match_id`."""
    return get_latest_per_key(records_df, ["match_id"], LANDING_ORDER)


def read_latest_matches(
    landings: DataFrame, *needs: Projection, **extra_fields: Field | str
) -> DataFrame:
    """Return one record per match, read from its latest valid landing."""
    return get_latest_records(read_valid_records(landings, *needs, **extra_fields))


def evaluate_on_latest_records(
    records_df: DataFrame,
    expressions: Mapping[str, str],
    name_column: str,
    value_column: str,
    *passthrough_columns: str,
) -> DataFrame:
    """Evaluate named SQL expressions of the same type and unpivot the results for each match's latest record.

    Each row has `match_id`, `passthrough_columns`, the expression name in `name_column` and its result in `value_column`.
    """
    map_entries = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    latest_df = get_latest_records(
        records_df.selectExpr(
            "match_id",
            *LANDING_ORDER,
            *passthrough_columns,
            f"map({map_entries}) AS findings",
        )
    )
    return latest_df.selectExpr(
        "match_id",
        *passthrough_columns,
        f"explode(findings) AS ({name_column}, {value_column})",
    )
