"""Parse the lines of the help desk's CSV report into typed records.

Spark's CSV reader repairs stray quotes and drops blank lines, but every line here must be
accounted for. Each record is therefore matched by a strict regex, then cast to the declared schema.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import explode_rows
from screenledger.sources.schemas import EXPORT_HEADINGS, SCHEMAS

ACCEPTED = "ok"

# A field is either quoted, with inner quotes doubled, or unquoted. Possessive quantifiers keep
# matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(EXPORT_HEADINGS)) + r"\z"
_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_CASE_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"


def read_export_files(
    spark: SparkSession, path: str, exported_on: dt.date
) -> DataFrame:
    """Read one day's CSV files as rows of `export_lines`.

    Lines are numbered within each file split and then offset by the line count of the preceding
    splits, so a large file is never processed by a single task.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )
    split_keys = ["file_name", "split"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy(split_keys)
        .count()
        .withColumn("shift", cumulative_count - F.col("count"))
    )
    line_no = F.col("shift") + F.row_number().over(
        Window.partitionBy(split_keys).orderBy("serial")
    )
    return lines.join(offsets, split_keys).select(
        "file_name",
        line_no.alias("line_no"),
        F.lit(exported_on).alias("exported_on"),
        "line_text",
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse every line after a file's header, adding an `outcome` and the typed fields.

    The outcome is `blank`, `malformed`, `bad_date`, `bad_number` or `ok`; fields are null unless
    it is `ok`. Whitespace is not trimmed, and an empty asset name becomes null.
    """
    fields = {
        name: _extract_field(index)
        for index, name in enumerate(EXPORT_HEADINGS.values(), start=1)
    }
    validated_fields = {
        "asset_name": F.nullif("asset_name", F.lit("")),
        "completed_date": F.when(
            F.col("completed_date").rlike(_DATE_PATTERN),
            F.regexp_replace("completed_date", _DATE_PATTERN, "$3-$1-$2"),
        ),
        "case_number": F.when(
            F.col("case_number").rlike(_CASE_NUMBER_PATTERN), F.col("case_number")
        ),
    }
    typed_fields = {
        column.name: validated_fields[column.name].try_cast(column.dataType)
        for column in SCHEMAS["closed_case_export"]
    }
    outcome = (
        F.when(F.col("line_text") == "", "blank")
        .when(~F.col("line_text").rlike(_RECORD_PATTERN), "malformed")
        .when(F.isnull("completed_date"), "bad_date")
        .when(F.isnull("case_number"), "bad_number")
        .otherwise(ACCEPTED)
    )
    accepted_fields = {
        name: F.when(F.col("outcome") == ACCEPTED, F.col(name)) for name in fields
    }
    # The explode blocks predicate pushdown, which would copy every regex into downstream filters.
    return (
        lines.filter("line_no > 1")
        .withColumns(fields)
        .withColumns(typed_fields)
        .withColumn("outcome", outcome)
        .select(
            *lines.columns,
            explode_rows({"outcome": F.col("outcome"), **accepted_fields})
        )
    )


def _extract_field(group_index: int) -> Column:
    raw = F.regexp_extract("line_text", _RECORD_PATTERN, group_index)
    return F.replace(F.regexp_replace(raw, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))
