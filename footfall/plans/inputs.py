"""Decoded inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.settings import settings_history, settings_latest
from footfall.schemas import POSITIONS, SETTINGS, SIGHTINGS, SIGNUPS
from footfall.sources.decode import (
    decode_positions, decode_settings, decode_sightings, decode_signups,
)
from footfall.sources.topics import read_topic


def sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sightings, landing copies included."""
    return decode_sightings(read_topic(spark, tables_dir, SIGHTINGS))


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid position records, landing copies included."""
    return decode_positions(read_topic(spark, tables_dir, POSITIONS))


def signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sign-ups, landing copies included."""
    return decode_signups(read_topic(spark, tables_dir, SIGNUPS))


def settings_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded settings log, deletions included."""
    return decode_settings(read_topic(spark, tables_dir, SETTINGS))


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current settings table."""
    return settings_latest(settings_log(spark, tables_dir))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of all setting versions."""
    return settings_history(settings_log(spark, tables_dir))
