"""Load static CSV seed files into typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.sql import quoted
from matchmart.functions.values import from_text
from matchmart.sources.tables import SplitOutputs, write_split_outputs

COUNTRY_COLUMNS = {
    "country_code": "string",
    "country_name": "string",
    "confederation": "string",
    "member_since": "int",
}

# Matches one CSV field: either quoted with inner quotes doubled, or unquoted with no commas.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def load_seed(lines: DataFrame, columns: Mapping[str, str], path: str) -> SplitOutputs:
    """Parse numbered CSV lines and write them to a table with the given column names and types.

    The header (first line) and empty lines are skipped. Lines with the wrong field count or an unclosed quote are
    rejected, although Spark's own parser would accept them. Empty or unparseable fields become null.
    """
    header_line_no = lines.select(F.min("line_no")).scalar()
    is_well_formed = F.col("csv_line").rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(columns) - 1}}}\z"
    )
    string_schema = ", ".join(f"{quoted(name)} string" for name in columns)
    record = F.when(
        is_well_formed, F.from_csv("csv_line", string_schema, {"escape": '"'})
    )
    parsed_df = (
        lines.filter((F.col("line_no") > header_line_no) & (F.col("csv_line") != ""))
        .withColumn("record", record)
        .select(
            "line_no",
            *(
                from_text(f"nullif(record.{quoted(name)}, '')", dtype).alias(name)
                for name, dtype in columns.items()
            ),
            F.expr("if(record IS NULL, csv_line, NULL) AS rejected_line"),
        )
    )
    accepted_df, rejected_df = write_split_outputs(
        parsed_df, "rejected_line IS NULL", path
    )
    return SplitOutputs(
        accepted_df.drop("rejected_line"),
        rejected_df.select("line_no", "rejected_line"),
    )
