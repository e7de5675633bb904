"""Entry points that run the refinement reports and jobs on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import refine
from tidemark.operators.nearest import filter_valid_points
from tidemark.plans.refinement import reports
from tidemark.plans.refinement.jobs import Refinement
from tidemark.sources.tables import read_table
from tidemark.storage import create_scratch_path


def _read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_points(read_table(spark, data_dir, "points"))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_valid_points(spark, data_dir), read_table(spark, data_dir, "anchors")


def nearest_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with its nearest anchor."""
    return reports.nearest_anchor(*_read_inputs(spark, data_dir))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial mean of a refinement and the counts of valid and invalid points."""
    return reports.global_mean(read_table(spark, data_dir, "points"))


def offset_from_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's signed deviation from the global mean."""
    return refine.add_deviation_from_mean(_read_valid_points(spark, data_dir)).drop("x")


def shrink_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's position before and after one round."""
    return refine.shrink_step(*_read_inputs(spark, data_dir))


def point_refinement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the points after each of 500 rounds."""
    return Refinement(
        *_read_inputs(spark, data_dir), create_scratch_path(spark, "refinement")
    ).write_trace()


def refine_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's final position after 500 rounds."""
    return Refinement(
        *_read_inputs(spark, data_dir), create_scratch_path(spark, "refinement")
    ).write_points()


def fit_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the anchor positions to the points with 20 rounds of k-means."""
    return refine.fit_anchors(*_read_inputs(spark, data_dir))


def approx_refine_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean after each of 500 rounds for three anchor weights."""
    return reports.approx_refine_trace(*_read_inputs(spark, data_dir))
