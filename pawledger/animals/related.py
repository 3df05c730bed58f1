"""Record linkage for related notices: litters, repeat intakes and relistings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from pawledger.functions.columns import holds
from pawledger.functions.dates import is_valid_date
from pawledger.functions.notice import found_on
from pawledger.functions.outcomes import has_outcome
from pawledger.functions.text import all_non_empty
from pawledger.operators.components import connected_components
from pawledger.operators.dedup import first_per_key
from pawledger.operators.joins import (
    MAX_HOT_KEYS,
    find_hot_keys,
    join_lookup,
    join_null_safe,
)
from pawledger.operators.ranking import top_k_per_group
from pawledger.schema import NOTICE_KEY
from pawledger.session import defaults
from pawledger.storage.workspace import materialize
from pawledger.vocabulary import ADOPTION, NATURAL_DEATH

MIN_LITTER_ANIMALS = 3
MAX_GAP_DAYS = 90
MAX_NOTICES_PER_VALUE = 10

_LITTER_KEYS = ("orgnm", "found_on", "happenplace", "kindnm", "age")
_DESCRIPTION_COLUMNS = ("orgnm", "happenplace", "kindnm", "colornm", "sexcd", "age")
_LINKING_COLUMNS = ("noticeno", "popfile")

# Regardless of table size, at most 5% of these buckets are searched for hot descriptions.
_BUCKETS = 20 * MAX_HOT_KEYS

# Spark splits input by byte size. ID-encoded sightings are so compact that uncapped files would overload a task.
_MAX_RECORDS_PER_FILE_CONF = {"spark.sql.files.maxRecordsPerFile": "100000"}


def find_litters(
    notices: DataFrame, min_animals: int = MIN_LITTER_ANIMALS
) -> DataFrame:
    """Group similar animals found at the same location on the same day, with outcome counts and `members`.

    Only the `members` column grows with group size. Spark prunes it if it is not selected.
    """
    outcomes = (ADOPTION, NATURAL_DEATH)
    animals = (
        notices.filter(
            all_non_empty(NOTICE_KEY, "orgnm", "happenplace", "kindnm", "age")
            & is_valid_date("happendt")
        )
        .withColumn("found_on", found_on())
        .groupBy(*_LITTER_KEYS, NOTICE_KEY)
        .agg(
            *(
                bool_or(has_outcome(outcome)).alias(outcome.count_column)
                for outcome in outcomes
            )
        )
    )
    groups = animals.groupBy(*_LITTER_KEYS).agg(
        count("*").alias("animals"),
        *(
            count_if(outcome.count_column).alias(outcome.count_column)
            for outcome in outcomes
        ),
        sort_array(collect_list(NOTICE_KEY)).alias("members"),
    )
    return groups.filter(col("animals") >= min_animals)


def earlier_sightings(
    notices: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Link each notice to the latest other notice with the same description in the preceding `max_gap_days`.

    Ties are broken by the smallest key. This avoids a pairwise self-join: the match for any description
    and date is the top-ranked earlier sighting or, if that would be a self-match, the top-ranked one
    with a different key. Keeping two sightings per day is enough to find both.
    """
    day_keys = ("description_no", "found_on")
    sightings = notices.filter(
        all_non_empty(NOTICE_KEY, *_DESCRIPTION_COLUMNS) & is_valid_date("happendt")
    ).select(NOTICE_KEY, *_DESCRIPTION_COLUMNS, found_on().alias("found_on"))
    with defaults(notices.sparkSession, _MAX_RECORDS_PER_FILE_CONF):
        sightings = materialize(
            _find_link_candidates(sightings, max_gap_days), "sightings"
        )
    lookback_window = (
        Window.partitionBy("description_no")
        .orderBy(unix_date("found_on"))
        .rangeBetween(-max_gap_days, -1)
    )
    candidate = struct(
        (-unix_date("found_on")).alias("recency"), NOTICE_KEY, "found_on"
    )
    best = array_min("candidates")
    runner_up = array_min(
        F.filter(
            "candidates", lambda other: other[NOTICE_KEY] != col("best")[NOTICE_KEY]
        )
    )
    daily_matches = (
        top_k_per_group(sightings, day_keys, [NOTICE_KEY], 2)
        .withColumn("candidates", collect_list(candidate).over(lookback_window))
        .filter((col("rank_no") == 1) & (size("candidates") > 0))
        .withColumn("best", best)
        .select(*day_keys, "best", runner_up.alias("runner_up"))
    )
    prior_match = when(
        col("best")[NOTICE_KEY] != col(NOTICE_KEY), col("best")
    ).otherwise(col("runner_up"))
    links = (
        join_lookup(
            sightings, materialize(daily_matches, "earlier-sightings"), day_keys
        )
        .select(
            NOTICE_KEY,
            "found_on",
            prior_match[NOTICE_KEY].alias("earlier_desertionno"),
            prior_match["found_on"].alias("earlier_found_on"),
            datediff("found_on", prior_match["found_on"]).alias("gap_days"),
        )
        .filter(isnotnull("gap_days"))
    )
    return first_per_key(
        links, [NOTICE_KEY, "found_on"], ["gap_days", "earlier_desertionno"]
    )


def _find_link_candidates(sightings: DataFrame, max_gap_days: int) -> DataFrame:
    """Return deduplicated link candidates, replacing each description with the surrogate key `description_no`.

    A single shuffle partitions by description and assigns IDs, dropping sightings with no neighbour within
    `max_gap_days` and descriptions seen on only one day. Hot descriptions get their IDs by broadcast join instead.
    The IDs are nondeterministic, so the result must be materialized before it is reused.
    """
    hot_keys = broadcast(_find_hot_descriptions(sightings))
    description_window = Window.partitionBy(*_DESCRIPTION_COLUMNS)
    ordered_window = description_window.orderBy("found_on", NOTICE_KEY)
    days_since_prev = datediff("found_on", lag("found_on").over(ordered_window))
    days_until_next = datediff(lead("found_on").over(ordered_window), "found_on")
    is_duplicate = holds(
        (days_since_prev == 0)
        & (lag(NOTICE_KEY).over(ordered_window) == col(NOTICE_KEY))
    )
    non_skewed = (
        join_null_safe(sightings, hot_keys, _DESCRIPTION_COLUMNS, "left_anti")
        .withColumn(
            "is_kept",
            ~is_duplicate & (least(days_since_prev, days_until_next) <= max_gap_days),
        )
        .filter("is_kept")
        .withColumn("row_no", monotonically_increasing_id())
        .withColumn("description_no", F.min("row_no").over(description_window))
        .withColumn(
            "has_several_days",
            F.min("found_on").over(description_window)
            < F.max("found_on").over(description_window),
        )
        .filter("has_several_days")
        .select(NOTICE_KEY, "description_no", "found_on")
    )
    return non_skewed.unionByName(
        join_null_safe(sightings, hot_keys, _DESCRIPTION_COLUMNS)
        .select(*non_skewed.columns)
        .distinct()
    )


def _find_hot_descriptions(sightings: DataFrame) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` descriptions with too many sightings for one task, each with a negative ID.

    Rows are first counted per hash bucket, so that only descriptions in hot buckets are shuffled.
    """
    bucketed = sightings.withColumn(
        "bucket", pmod(xxhash64(*_DESCRIPTION_COLUMNS), lit(_BUCKETS))
    )
    candidates = bucketed.join(
        find_hot_keys(bucketed, ["bucket"]), "bucket", "left_semi"
    )
    return find_hot_keys(candidates, _DESCRIPTION_COLUMNS).withColumn(
        "description_no", -1 - monotonically_increasing_id()
    )


def cluster_linked_notices(
    notices: DataFrame, max_sharers: int = MAX_NOTICES_PER_VALUE
) -> DataFrame:
    """Cluster notices into connected components linked by a shared notice number or photo.

    Values shared by more than `max_sharers` notices are treated as placeholders and ignored. Detecting
    them takes only `max_sharers + 1` notices per value, so frequent placeholders are cheap to handle.
    """
    keyed_notices = notices.filter(isnotnull(NOTICE_KEY))
    link_values = keyed_notices.unpivot(
        [NOTICE_KEY], list(_LINKING_COLUMNS), "column", "value"
    ).filter(all_non_empty("value"))
    edges = (
        top_k_per_group(
            link_values.distinct(), ["column", "value"], [NOTICE_KEY], max_sharers + 1
        )
        .groupBy("column", "value")
        .agg(collect_list(NOTICE_KEY).alias("sharers"))
        .filter(size("sharers").between(2, max_sharers))
        .select(array_min("sharers"), explode("sharers"))
    )
    clusters = connected_components(edges).withColumnRenamed("node", NOTICE_KEY)
    return (
        keyed_notices.select(NOTICE_KEY)
        .distinct()
        .join(clusters, NOTICE_KEY, "left")
        .select(
            NOTICE_KEY,
            coalesce("component", NOTICE_KEY).alias("cluster_id"),
            coalesce("component_size", lit(1)).alias("cluster_size"),
        )
    )
