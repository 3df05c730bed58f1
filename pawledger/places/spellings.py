"""Resolve spelling variants of place descriptions to canonical places.

Within a jurisdiction, descriptions share a normalised *form* if they match ignoring spacing, punctuation, case,
Unicode form and words for "nearby". A form is also treated as a typo of another if

- they differ within one syllable, by an edit distance of at most two letters (jamo),
- the other is at least as frequent in that jurisdiction and has a much higher familiarity score, and
- no number, Latin letter or distinguishing word such as "back gate" is lost.

A form's *familiarity* is the frequency of its rarest syllable bigram across all descriptions. A typo
nearly always introduces a rare bigram, whereas two similar but valid names both score highly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    length,
    levenshtein,
    lit,
    lower,
    md5,
    min_by,
    overlay,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from pawledger.functions.text import empty_to_null
from pawledger.operators.components import connected_components
from pawledger.operators.joins import join_lookup
from pawledger.storage.workspace import materialize

# Words for "nearby", which are ignored when matching places.
PROXIMITY_WORDS = ("인근", "부근", "근처", "주변", "일대")

# Words that identify no specific place: "within the district", "unknown", "unclear" and "handed over".
VAGUE_WORDS = ("관내", "미상", "불명", "인계")

# Words that distinguish nearby places: schools, gates, entrance and exit, car park and car wash, blocks, sides.
DISTINGUISHING_WORDS = (
    "초등학교 중학교 고등학교 대학교 정문 후문 동문 서문 남문 북문 입구 출구 주차장 세차장 "
    "가동 나동 다동 라동 지하 지상 앞 뒤 옆"
).split()

# Minimum familiarity ratio of a correction to its typo. Stricter across streets, as nearby ones often have similar names.
MIN_ODDS = 3
MIN_ODDS_ACROSS_STREETS = 20
_MAX_EDIT_DISTANCE = 2

# Shorter forms that differ in one syllable are more often different words than typos.
_MIN_FORM_LENGTH = 3

# A street, neighbourhood or village, then a house or lot number with the optional suffix 번지.
_ADDRESS_PATTERN = (
    r"\A(.*?(?:길|로|동|리) ?[0-9]++(?:-[0-9]++)?+)(?! ?번?길(?![가-힣]))(?: ?번지)?"
)

_DESCRIPTION_KEYS = ["orgnm", "happenplace"]


def canonicalise_places(descriptions: DataFrame) -> DataFrame:
    """Return one row per raw `orgnm` and `happenplace`, with its canonical place.

    `canonical_place` is the cleaned, most frequent description of the form with the highest familiarity, and
    `address` is the part of it to geocode. `is_vague` flags descriptions that cannot be mapped. `spelling_rows`
    counts the rows with this description; `place_rows` and `spellings` are totals for the whole place.
    """
    spellings = materialize(_aggregate_spellings(descriptions), "place-spellings")
    forms = materialize(_aggregate_forms(spellings), "place-forms")
    typo_clusters = connected_components(_match_typos(forms)).withColumnRenamed(
        "node", "form_id"
    )
    resolved = (
        spellings.join(forms.select("form_id", "familiarity"), "form_id")
        .join(typo_clusters, "form_id", "left")
        .withColumn("place_id", coalesce("component", "form_id"))
    )
    resolved = materialize(resolved, "placed-spellings")
    canonical = F.min(
        struct(
            -col("familiarity"), -col("spelling_rows"), "tidy", "address", "is_vague"
        )
    )
    places = resolved.groupBy("place_id").agg(
        canonical["tidy"].alias("canonical_place"),
        canonical["address"].alias("address"),
        canonical["is_vague"].alias("is_vague"),
        F.sum("spelling_rows").alias("place_rows"),
        count("*").alias("spellings"),
    )
    return join_lookup(
        resolved.select(*_DESCRIPTION_KEYS, "spelling_rows", "place_id"),
        places,
        ["place_id"],
    )


def resolve_report_places(reports: DataFrame, notices: DataFrame) -> DataFrame:
    """Enrich each resident report with its canonical place and that place's notice count.

    Jurisdiction names are trimmed. A report without a usable description has a null place and 0 `place_notices`.
    """
    reports, notices = (
        df.withColumn("orgnm", trim("orgnm"))
        for df in (reports, notices.select(*_DESCRIPTION_KEYS))
    )
    spellings = materialize(
        canonicalise_places(notices.unionByName(reports.select(*_DESCRIPTION_KEYS))),
        "known-places",
    )
    notice_counts = join_lookup(
        notices.groupBy(*_DESCRIPTION_KEYS).count(), spellings, _DESCRIPTION_KEYS
    )
    place_counts = notice_counts.groupBy("place_id").agg(
        F.sum("count").alias("place_notices")
    )
    places = materialize(
        spellings.join(place_counts, "place_id", "left"), "known-places"
    )
    resolved = join_lookup(reports, places, _DESCRIPTION_KEYS, "left")
    place_columns = ["place_id", "canonical_place", "is_vague", "place_notices"]
    return resolved.select(*reports.columns, *place_columns).fillna(
        0, ["place_notices"]
    )


def _normalise_unicode(column: str, unicode_form: str) -> Column:
    @pandas_udf(StringType())
    def normalise(texts: pd.Series) -> pd.Series:
        return texts.str.normalize(unicode_form)

    return normalise(column)


def _aggregate_spellings(descriptions: DataFrame) -> DataFrame:
    proximity_pattern = f"(?:{'|'.join(PROXIMITY_WORDS)})(?![가-힣])"
    return (
        descriptions.filter(col("happenplace").rlike(r"[\p{L}\p{N}]"))
        .groupBy(*_DESCRIPTION_KEYS)
        .agg(count("*").alias("spelling_rows"))
        .withColumn(
            "tidy",
            trim(
                regexp_replace(
                    _normalise_unicode("happenplace", "NFKC"), r"(?U)\s+", " "
                )
            ),
        )
        .withColumn(
            "address", empty_to_null(regexp_extract("tidy", _ADDRESS_PATTERN, 1))
        )
        .withColumn(
            "form",
            _to_match_key(
                regexp_replace("tidy", f"(?<=[0-9]) ?번지|{proximity_pattern}", " ")
            ),
        )
        .withColumns(
            {
                "form_id": md5(to_json(array("orgnm", "form"))),
                "is_vague": isnull("address")
                & col("form").rlike(f"(?:{'|'.join(VAGUE_WORDS)})$"),
            }
        )
    )


def _to_match_key(text: Column) -> Column:
    """Normalise text to lower-case letters and digits, with a single hyphen between adjacent numbers."""
    hyphenated = regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "-")
    return regexp_replace(hyphenated, "(?<![0-9])-|-(?![0-9])", "")


def _aggregate_forms(spellings: DataFrame) -> DataFrame:
    """Return one row per form with its `rows`, `street`, `letters` and `familiarity`."""
    forms = spellings.groupBy("form_id", "orgnm", "form").agg(
        F.sum("spelling_rows").alias("rows"),
        F.min(_to_match_key(col("address"))).alias("street"),
    )
    padded_form = concat(lit("^"), regexp_replace("form", "[0-9-]+", "0"), lit("$"))
    bigrams = array_distinct(regexp_extract_all(padded_form, lit("(?=(..))."), 1))
    form_bigrams = spellings.select(
        "form_id", "spelling_rows", explode(bigrams).alias("pair")
    )
    frequencies = materialize(
        form_bigrams.groupBy("pair").agg(F.sum("spelling_rows").alias("frequency")),
        "syllable-pairs",
    )
    familiarity = (
        form_bigrams.join(frequencies, "pair")
        .groupBy("form_id")
        .agg(F.min("frequency").alias("familiarity"))
    )
    return forms.join(familiarity, "form_id").withColumn(
        "letters", _normalise_unicode("form", "NFD")
    )


def _match_typos(forms: DataFrame) -> DataFrame:
    """Match each typo to its most likely correction.

    The blocking keys of a form are the form itself and each of its single-syllable deletions.
    Within a block, only low-familiarity forms are compared with the few high-familiarity ones.
    """
    form = col("form")

    def hash_deletion_variant(position: Column) -> Column:
        is_syllable = form.substr(position, lit(1)).between("가", "힣")
        return xxhash64(
            "orgnm",
            when(is_syllable, overlay(form, lit(""), position, 1)).otherwise(form),
        )

    blocking_keys = array_distinct(
        transform(sequence(lit(1), length(form) + 1), hash_deletion_variant)
    )
    keywords = F.filter(lit(DISTINGUISHING_WORDS), lambda word: form.contains(word))
    entry = struct(
        "form_id", "rows", "street", "letters", "familiarity", keywords.alias("telling")
    )
    indexed = forms.filter(length(form) >= _MIN_FORM_LENGTH).withColumn("entry", entry)
    indexed = indexed.select(
        "entry", "familiarity", explode(blocking_keys).alias("stem")
    )

    blocks = indexed.groupBy("stem").agg(
        F.min("familiarity").alias("least"), F.max("familiarity").alias("most")
    )
    blocks = materialize(
        blocks.filter(col("least") * MIN_ODDS <= col("most")), "uneven-files"
    )
    indexed = materialize(indexed.join(blocks, "stem"), "filed-forms")
    is_typo_candidate = col("familiarity") * MIN_ODDS <= col("most")
    typos = indexed.filter(is_typo_candidate).select("stem", col("entry").alias("slip"))
    corrections = indexed.filter(~is_typo_candidate).select(
        "stem", col("entry").alias("meant")
    )

    typo, correction = col("slip"), col("meant")
    edit_distance = levenshtein(
        typo["letters"], correction["letters"], _MAX_EDIT_DISTANCE
    )
    min_ratio = when(
        typo["street"] != correction["street"], MIN_ODDS_ACROSS_STREETS
    ).otherwise(MIN_ODDS)
    is_likely = (correction["familiarity"] >= min_ratio * typo["familiarity"]) & (
        correction["rows"] >= typo["rows"]
    )
    preserves_keywords = size(array_except(typo["telling"], correction["telling"])) == 0
    return (
        typos.join(corrections, "stem")
        .filter(is_likely & preserves_keywords & (edit_distance > 0))
        .groupBy(typo["form_id"])
        .agg(
            min_by(
                correction["form_id"],
                struct(edit_distance, -correction["rows"], correction["form_id"]),
            )
        )
    )
