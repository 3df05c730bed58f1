"""Clause splitting and negation detection for remarks.

Korean negation comes last, as in `질병 소견 없음` (disease, sign, none), so its scope is the whole clause.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, split

from pawledger.functions.columns import ColumnOrName

# Matches "has none", "is not", "is no", "cannot", "does not", "is not seen" and negative test results (word or symbol).
NEGATION = r"없|않|아님|아니|[못안] ?[함하]|안 ?보[임이]|음성|\(-\)"

# Matches a standalone "not" or "cannot" before any verb.
_LEADING_NEGATION = r"(?<![가-힣])[안못] [가-힣]"

# Split on punctuation. Also split after a verb ending or the word for "rather" or "suspected", unless
# a negation follows, either directly or after "at all", "hardly" or "particularly".
_VERB_ENDING = "[음함움됨림김킴님고며]|으나|지만|없이|없어|편|의심"
_CLAUSE_BOUNDARY = (
    rf"[,./;!?\r\n]+|(?<={_VERB_ENDING}) ++(?!(?:전혀 |거의 |별로 )?(?:{NEGATION}))"
)


def clauses(remark: ColumnOrName) -> Column:
    """Split a remark into an array of clauses. Returns null for a null remark."""
    return split(remark, _CLAUSE_BOUNDARY)


def is_negated(clause: Column) -> Column:
    """Return whether the clause contains a negation."""
    return clause.rlike(f"{NEGATION}|{_LEADING_NEGATION}")


def affirmed(remark: ColumnOrName) -> Column:
    """Return the remark with its negated clauses removed."""
    return array_join(
        F.filter(clauses(remark), lambda clause: ~is_negated(clause)), ","
    )
