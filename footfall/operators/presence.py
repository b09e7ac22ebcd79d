"""The positions job: sightings placed in zones, out-of-range ones dropped.

Each valid sighting is matched to the setting in force for its sensor when it
arrived (the defaults when none is), classified into IN, LIMIT, OUT or
NO_POSITION, and kept when it is in range.  The settings lookup is a
broadcast join while the settings history is within its size bound, so the
sightings are not shuffled for it; past the bound both sides shuffle on the
sensor key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.zones import in_range
from footfall.operators.settings import enrich_with_setting_asof, with_position
from footfall.sources.topics import one_per_seq


def classify_asof(sightings: DataFrame, history: DataFrame) -> DataFrame:
    """Every sighting with ``matched``, its setting and its ``position``."""
    return with_position(enrich_with_setting_asof(sightings, history))


def presence_positions(sightings: DataFrame, history: DataFrame,
                       distinct_seq: bool = True) -> DataFrame:
    """In-range sightings with their zone, classified with the setting at arrival.

    ``distinct_seq`` keeps one row per seq; it may be turned off when the
    caller only counts distinct keys, which landing copies cannot change, and
    saves a shuffle.
    """
    positions = classify_asof(sightings, history).where(in_range("position"))
    return one_per_seq(positions) if distinct_seq else positions
