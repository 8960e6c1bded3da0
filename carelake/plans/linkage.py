"""Linking lists of people from outside to the patient registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import collapse_whitespace, standardize_gender
from carelake.operators.dedup import latest_per_key
from carelake.operators.linkage import link_records

IDENTITY = ("first_name", "last_name", "gender", "dob", "address")
# Two people are compared if they share a birth date or an address and nearly share a name.
BLOCKS = (("dob", "first_name"), ("dob", "last_name"), ("address", "first_name"), ("address", "last_name"))


def latest_persons(feed: DataFrame) -> DataFrame:
    """Each patient's identity by its latest delivery."""
    return latest_per_key(feed.select("patient_id", "arrived_at", *IDENTITY), ["patient_id"], "arrived_at").drop("arrived_at")


def comparable(persons: DataFrame) -> DataFrame:
    """Identity fields without differences of case and white space; blank values and unknown genders count as missing."""
    text = {c: F.nullif(F.lower(collapse_whitespace(c)), F.lit("")) for c in ("first_name", "last_name", "address")}
    return persons.withColumns({**text, "gender": F.nullif(standardize_gender("gender"), F.lit("Unknown"))})


def link_to_registry(outside: DataFrame, registry: DataFrame, outside_id: str = "outside_id") -> DataFrame:
    """For every person of ``outside``, the registered patient that is most probably the same person, or null."""
    return link_records(comparable(outside), comparable(registry), outside_id, "patient_id", IDENTITY, BLOCKS)
