"""Named RFM segments and the three-digit score codes that map to them.

A score code is the recency, frequency and monetary digits in that order, each from 1 (best)
to 5. Only 78 of the 125 possible codes carry a label; the rest keep the member's tenure band
unless the caller asks for an explicit label.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Segment label -> score codes that earn it (labels spelled exactly as published downstream).
SEGMENT_CODES: dict[str, tuple[str, ...]] = {
    "Champions": ("111", "112", "121", "122", "131", "132", "211", "212", "221", "222", "231"),
    "Hibernating": ("453", "454", "455", "524", "525", "551", "552", "553", "554", "555"),
    "Promising": ("151", "152", "153", "154", "155", "251", "252", "254", "255"),
    "Needs Attention": ("352", "353", "354", "355", "414", "415", "424", "425", "452", "514", "515"),
    "Can not loose": ("351", "411", "412", "413", "421", "422", "423", "451", "511", "512", "513",
                      "521", "522", "523"),
    "Loyalist": ("113", "123", "213", "223", "311", "312", "313", "321", "322", "323"),
    "Potential Loyalist": ("114", "115", "124", "125", "214", "215", "224", "225", "253", "314",
                           "315", "324", "325"),
}

#: Tenure bands given to members without a real score.
BAND_NEW, BAND_RECENT, BAND_OLD = "RNP_60", "RNP_120", "RNP_120+"
NO_SCORE = "000"
UNMAPPED = "Unmapped"


def code_to_label() -> dict[str, str]:
    mapping: dict[str, str] = {}
    for label, codes in SEGMENT_CODES.items():
        for code in codes:
            if mapping.setdefault(code, label) != label:
                raise ValueError(f"score code {code} has two labels")
    return mapping


def segment_label(code: Column, mapping: dict[str, str] | None = None) -> Column:
    """Label of a score code, NULL when the code has none. One map lookup, fully JVM-side."""
    mapping = mapping or code_to_label()
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(mapping.items()))])
    return F.try_element_at(lookup, code)


def tenure_band(days: Column) -> Column:
    """Band by days since sign-up: up to 60, 61 to 120, else (NULL included) older."""
    return (F.when(days <= 60, F.lit(BAND_NEW))
            .when(days.between(61, 120), F.lit(BAND_RECENT))
            .otherwise(F.lit(BAND_OLD)))
