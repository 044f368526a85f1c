"""Jobs over the maintenance notes and note requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators import notes as ops
from fieldcheck.plans.defaults import DEFAULT_DEVICE, DEFAULT_NOTE_SEARCH, DEFAULT_SITE
from fieldcheck.sources.tables import read_note_requests, read_notes, read_tests


def noted_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.noted_equipment(read_notes(spark, data_dir))


def notes_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.notes_summary(read_notes(spark, data_dir))


def notes_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.notes_profile(read_notes(spark, data_dir))


def note_history(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE, equipment_id: str = DEFAULT_DEVICE) -> DataFrame:
    return ops.note_history(read_notes(spark, data_dir), site, equipment_id)


def note_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.note_lines(read_notes(spark, data_dir))


def search_noted_equipment(spark: SparkSession, data_dir: str, text: str = DEFAULT_NOTE_SEARCH) -> DataFrame:
    return ops.search_noted_equipment(read_notes(spark, data_dir), text)


def flag_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flag_notes(read_tests(spark, data_dir), read_notes(spark, data_dir))


def latest_matching_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_matching_notes(read_notes(spark, data_dir), read_note_requests(spark, data_dir))


def delete_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.delete_notes(read_notes(spark, data_dir), read_note_requests(spark, data_dir))


def apply_note_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.apply_note_requests(read_notes(spark, data_dir), read_note_requests(spark, data_dir))
