"""Cleaning and recoding rules for raw values. Each function takes and returns a SQL expression."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from leadmill.columns import SOURCE_COLUMN
from leadmill.functions.sql import is_one_of, number, text

# Ordinal score for each grade prefix; better grades score higher.
GRADE_SCORES = {"01": 3, "02": 2, "03": 1}

# Maps rare activities to broader categories.
_ACTIVITY_RECODES = {
    "Email Received": "SMS/Email Sent",
    "SMS Sent": "SMS/Email Sent",
    "Email Marked Spam": "Not interested in email",
    "Email Bounced": "Not interested in email",
    "Unsubscribed": "Not interested in email",
    "Resubscribed to emails": "Email Opened",
    "Visited Booth in Tradeshow": "Page Visited on Website",
    "View in browser link Clicked": "Page Visited on Website",
}

# Exact-match replacements per column; None maps a value to null.
RECODES: dict[str, Mapping[str, str | None]] = {
    "lead_source": {
        "google": "Google",
        "Pay per Click Ads": "Google",
        "Live Chat": "Olark Chat",
        "bing": "Organic Search",
    },
    "last_activity": _ACTIVITY_RECODES,
    "last_notable_activity": _ACTIVITY_RECODES,
    "country": {"Unknown": None, "Asia/Pacific Region": None},
    "specialization": {
        "E-COMMERCE": "E-commerce",
        "E-Business": "E-commerce",
        "Banking, Investment And Insurance": "Finance Management",
        "Media and Advertising": "Marketing Management",
        "Select": "Not Provided",
    },
    "how_did_you_hear_about_x_education": {
        "Select": "Not Provided",
        "SMS": "SMS/Email",
        "Email": "SMS/Email",
    },
    "what_matters_most_to_you_in_choosing_a_course": {
        "Flexibility & Convenience": "Better Career Prospects",
        "Other": "Better Career Prospects",
    },
    "lead_profile": {"Select": "Not Assigned"},
    "city": {"Select": "Not Provided"},
}

# Case-insensitive substring rules per column; a match replaces the entire value.
SUBSTRING_RECODES = {SOURCE_COLUMN: {"blog": "Referral Sites"}}

OTHER = "Other"


def encode_yes_flag(value: str) -> str:
    """Encode an exact ``Yes`` as 1 and anything else, including null, as 0."""
    return f"int({value} <=> 'Yes')"


def grade_score(value: str) -> str:
    """Map a grade such as ``01.High`` to its ordinal score. Unmapped numeric prefixes keep their value."""
    prefix = f"substring_index({value}, '.', 1)"
    when_clauses = " ".join(
        f"WHEN {prefix} = {text(grade)} THEN {number(score)}"
        for grade, score in GRADE_SCORES.items()
    )
    digits_pattern = text(r"\A[0-9]{1,15}\z")
    return f"CASE {when_clauses} WHEN {prefix} RLIKE {digits_pattern} THEN double({prefix}) END"


def is_invalid_grade(value: str) -> str:
    """Check whether a grade is non-null but cannot be mapped to a score."""
    return f"({value} IS NOT NULL AND {grade_score(value)} IS NULL)"


def recoded(
    value: str,
    exact_map: Mapping[str, str | None],
    substring_map: Mapping[str, str] | None = None,
) -> str:
    """Recode a value by exact match, falling back to substring match. Nulls and unmatched values are unchanged."""
    cases = [(f"{value} = {text(old)}", new) for old, new in exact_map.items()]
    for substring, new in (substring_map or {}).items():
        pattern = rf"(?iu)\Q{substring}\E"
        cases.append((f"{value} RLIKE {text(pattern)}", new))
    when_clauses = " ".join(
        f"WHEN {condition} THEN {text(new)}" for condition, new in cases
    )
    return f"CASE {when_clauses} ELSE {value} END" if cases else value


def recode_category(column: str, value: str) -> str:
    """Apply the recoding rules for the given lead column."""
    return recoded(value, RECODES[column], SUBSTRING_RECODES.get(column))


def collapse_to_other(value: str, allowed_values: Iterable[str]) -> str:
    """Replace values outside ``allowed_values``, including null, with ``Other``."""
    return f"IF({is_one_of(value, allowed_values)}, {value}, {text(OTHER)})"
