"""Filter raw notices, fill nulls and parse typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, isnull, substring, try_subtract, when

from pawledger.functions.dates import parse_date_unchecked
from pawledger.functions.notice import has_valid_period
from pawledger.functions.numbers import extract_first_decimal, extract_first_integer
from pawledger.schema import NOTICE_COLUMNS, NOTICE_SCHEMA, require_columns
from pawledger.vocabulary import NULL_DEFAULTS

CLEANED_SCHEMA = (
    NOTICE_SCHEMA.replace("happenyear string", "happenyear int")
    + ", happenmonth string, birthyear int, calculated_age int, cleaned_weight float"
    + ", start_date date, end_date date, stay_days int"
)


def cases(notices: DataFrame) -> DataFrame:
    """Return notices with a valid notice period, leaving their raw values unchanged.

    Use this for analyses that must distinguish a missing age or remark from its default value.
    """
    return notices.filter(has_valid_period())


def clean(notices: DataFrame) -> DataFrame:
    """Filter to notices with a valid period, fill nulls in three columns and add typed columns.

    Unparseable or out-of-range values become null. Duplicate rows and extra columns are
    preserved. Two legacy conventions of the published figures are retained: a null age is
    treated as birth year 0, giving a calculated age of about 2,000 years, and an age without
    digits gives a calculated age of 0. `stay_days` is the length of the notice period.
    """
    require_columns(notices, NOTICE_COLUMNS, "cleaning")
    parsed = (
        cases(notices.toDF(*(name.lower() for name in notices.columns)))
        .fillna(NULL_DEFAULTS)
        .withColumns(
            {
                "happenyear": col("happenyear").try_cast("int"),
                "happenmonth": substring("happendt", 5, 2),
                "birthyear": extract_first_integer("age"),
            }
        )
    )
    age_is_unknown = isnull("happenyear") | isnull("birthyear")
    return parsed.withColumns(
        {
            "calculated_age": when(age_is_unknown, 0).otherwise(
                try_subtract("happenyear", "birthyear")
            ),
            "cleaned_weight": extract_first_decimal("weight", "float"),
            "start_date": parse_date_unchecked("noticesdt"),
            "end_date": parse_date_unchecked("noticeedt"),
        }
    ).withColumn("stay_days", datediff("end_date", "start_date"))
