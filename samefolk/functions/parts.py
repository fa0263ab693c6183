"""Split person attributes into parts, so a typo affects one or two parts, not the whole field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

# Part name -> (source column, regex whose first group extracts the part from the lowercased value).
FIELD_PART_PATTERNS = {
    "given_start": ("given_name", r"(\pL{1,3})"),
    "given_middle": ("given_name", r"\pL{2}(\pL{1,3})"),
    "given_end": ("given_name", r"(\pL{1,3})\PL*\z"),
    "family_start": ("family_name", r"(\pL{1,3})"),
    "family_middle": ("family_name", r"\pL{3}(\pL{1,3})"),
    "family_end": ("family_name", r"(\pL{1,3})\PL*\z"),
    "birth_year": ("birth_date", r"(\d{4})"),
    "birth_month": ("birth_date", r"(?:\d{4}-?|\d\d/)(\d\d)"),
    "birth_day": ("birth_date", r"\A(?:\d{4}-?\d\d-?)?(\d\d)"),
    "house_number": ("street", r"(\d+)"),
    "street_start": ("street", r"(\pL{1,4})"),
    "street_rest": ("street", r"\pL{4}(\pL+)"),
    "town_start": ("town", r"(\pL{1,4})"),
    "town_end": ("town", r"(\pL{1,4})\PL*\z"),
    "postal_area": ("postcode", r"0*(\d+)\d\d\z"),
    "postal_district": ("postcode", r"(\d\d)\z"),
    "phone_exchange": ("phone", r"(\d{3})\D*(?:\d\D*){4}\z"),
    "phone_line": ("phone", r"(\d{4})\D*\z"),
    "email_name": ("email", r"\A *([^@ ]+)@"),
    "email_domain": ("email", r"@([^@ ]+)"),
}


def extract_field_parts() -> list[Column]:
    """Return one column per entry in ``FIELD_PART_PATTERNS``. Missing parts are null."""
    return [
        nullif(regexp_extract(lower(attribute), pattern, 1), lit("")).alias(name)
        for name, (attribute, pattern) in FIELD_PART_PATTERNS.items()
    ]
