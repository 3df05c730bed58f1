"""Match notices to registered shelters, including notices with a missing or unregistered shelter number."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
)

from pawledger.functions.labels import first_matching_label
from pawledger.functions.text import all_non_empty
from pawledger.operators.joins import join_lookup, join_null_safe
from pawledger.schema import NOTICE_COLUMNS, OLD_LAYOUT_COLUMNS, require_columns
from pawledger.storage.outputs import overwrite_parquet
from pawledger.storage.workspace import materialize, scratch_scope

SHELTER_COLUMNS = ("careregno", "carenm", "caretel", "careaddr")
MATCH_COLUMNS = ("matched_careregno", "match_kind")


def write_matched_notices(
    notices: DataFrame, shelters: DataFrame, path: str, review_path: str
) -> DataFrame:
    """Overwrite `path` with all notices and their matches, and `review_path` with unresolved shelter details.

    For notices in the old layout, the three missing columns are filled with null. Returns the written notices.
    """
    require_columns(notices, OLD_LAYOUT_COLUMNS, "matching shelters")
    input_columns = {name.lower() for name in notices.columns}
    notices = notices.select(
        *(
            (col(name) if name in input_columns else lit(None).cast("string")).alias(
                name
            )
            for name in NOTICE_COLUMNS
        )
    )
    with scratch_scope():
        matches = materialize(
            match_shelter_details(notices, shelters), "shelter-matches"
        )
        overwrite_parquet(
            matches.filter(isnull("matched_careregno")).drop("matched_careregno"),
            review_path,
        )
        return overwrite_parquet(
            join_lookup(notices, matches.drop("notice_rows"), SHELTER_COLUMNS), path
        )


def match_shelter_details(notices: DataFrame, shelters: DataFrame) -> DataFrame:
    """Return each distinct set of shelter details in the notices, with its `notice_rows` count and match.

    A registered shelter number takes precedence. Otherwise, the match is the shelter with the most
    matching fields among name, phone and address. At least two must match, and ties are ambiguous.
    Shelters are aggregated by match key first, so widely shared details do not cause join fan-out.
    """
    distinct_details = materialize(
        notices.groupBy(*SHELTER_COLUMNS).agg(count("*").alias("notice_rows")),
        "named-shelters",
    )
    lookup = (
        shelters.select("careregno", _explode_match_keys())
        .filter(isnotnull("details"))
        .groupBy("details")
    )
    lookup = lookup.agg(
        F.min("careregno").alias("first"), F.max("careregno").alias("last")
    )
    candidates = (
        distinct_details.select("*", _explode_match_keys())
        .join(lookup, "details")
        .groupBy(*SHELTER_COLUMNS, "agreeing")
    )
    candidates = candidates.agg(
        struct(F.min("first").alias("first"), F.max("last").alias("last")).alias(
            "range"
        )
    )
    best_matches = candidates.groupBy(*SHELTER_COLUMNS).agg(
        max_by("range", "agreeing").alias("best")
    )

    registered = shelters.select("careregno", col("careregno").alias("registered"))
    unique_match = when(col("best.first") == col("best.last"), col("best.first"))
    match_rules = {
        "number": isnotnull("registered"),
        "details": unique_match.isNotNull(),
        "ambiguous": isnotnull("best"),
    }
    return (
        join_null_safe(distinct_details, best_matches, SHELTER_COLUMNS, "left")
        .join(registered, "careregno", "left")
        .select(
            *SHELTER_COLUMNS,
            "notice_rows",
            coalesce("registered", unique_match).alias("matched_careregno"),
            first_matching_label(match_rules, "unmatched").alias("match_kind"),
        )
    )


def _explode_match_keys() -> Column:
    """Emit a `details` key for each pair of normalized fields and for all three; incomplete keys are null."""
    space = lit(" ")
    normalized = {
        "name": replace("carenm", space),
        "phone": regexp_replace("caretel", "[^0-9]", ""),
        "address": replace(substring_index("careaddr", "(", 1), space),
    }

    def build_match_key(names: tuple[str, ...]) -> Column:
        details = array(
            *(value if name in names else lit("") for name, value in normalized.items())
        )
        is_complete = all_non_empty(*(normalized[name] for name in names))
        return struct(
            when(is_complete, details).alias("details"),
            lit(len(names)).alias("agreeing"),
        )

    return inline(
        array(
            *(
                build_match_key(names)
                for size in (2, 3)
                for names in combinations(normalized, size)
            )
        )
    )
