"""Domain keywords, labels and thresholds. Published figures depend on every value here."""

from __future__ import annotations

from typing import NamedTuple


class Outcome(NamedTuple):
    """A case outcome with its label, state keyword and output column names."""

    label: str
    word: str
    count_column: str
    rate_column: str


# A notice has an outcome if its state contains the outcome's keyword.
ADOPTION = Outcome("Adoption", "입양", "adopted", "adoption_rate")
EUTHANASIA = Outcome("Euthanasia", "안락사", "euthanised", "euthanasia_rate")
RETURN = Outcome("Return", "반환", "returned", "return_owner_rate")
NATURAL_DEATH = Outcome("Natural_Death", "자연사", "died", "natural_death_rate")

# In order of precedence, for the few states that match two outcomes.
OUTCOMES = (ADOPTION, EUTHANASIA, RETURN, NATURAL_DEATH)
MAIN_OUTCOMES = (ADOPTION, EUTHANASIA)
OTHER_OUTCOME = "Other"

# States: "closed" (a prefix), "in care" and "unknown".
CLOSED_PREFIX = "종료"
IN_CARE = "보호중"
UNKNOWN_STATE = "알 수 없음"

# Defaults used to fill nulls during cleaning. The remark means "ordinary".
NULL_DEFAULTS = {"age": "0", "processstate": UNKNOWN_STATE, "specialmark": "일반"}

# Species "cat" and "other", and the keyword that marks a mixed breed.
CAT = "고양이"
OTHER_SPECIES = "기타축종"
MIXED_BREED = "믹스"

# Keywords in the remarks that indicate each trait. The first matching trait takes precedence.
TRAIT_KEYWORDS = {
    "Behavioral_Issue": ("사나움", "입질", "경계", "짖음"),
    "Medical_Issue": ("피부병", "골절", "외상", "질병"),
    "Socialized": ("온순", "애교", "친화", "사람좋아"),
}
NO_TRAIT = "Normal_Status"

# Owners can claim an animal for ten days; after twenty its case counts as overdue.
LEGAL_PERIOD_DAYS = 10
OVERDUE_DAYS = 20

# Bands as (label, inclusive upper bound); the last band is open-ended.
AGE_BANDS = (("Baby(0-2)", 2), ("Adult(3-7)", 7), ("Senior(8+)", None))
UNKNOWN_AGE = "Unknown"
LEGAL_ZONES = (
    ("01_Within_Legal_Period(0-10d)", LEGAL_PERIOD_DAYS),
    ("02_Critical_Zone(11-20d)", OVERDUE_DAYS),
    ("03_Long_Term_Overdue(>20d)", None),
)
