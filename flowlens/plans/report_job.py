"""The report job: quality, profiling and training in order, then the
report's quality figures. A failing step raises and stops the job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowlens.plans.profile_job import profile_job
from flowlens.plans.quality_job import quality_job
from flowlens.plans.training_job import TrainingRun, training_job
from flowlens.sources.tables import record_view


@dataclass
class ReportRun:
    clean: DataFrame
    manifest: DataFrame
    quality: DataFrame
    moments: DataFrame
    training: TrainingRun


def migration_report_job(raw: DataFrame, out: str) -> ReportRun:
    """Run the quality, profiling and training jobs on ``raw`` under
    ``out`` and return their outputs; ``quality`` holds the figures."""
    clean, manifest, summary = quality_job(record_view(raw), f"{out}/quality")
    moments = profile_job(clean, f"{out}/profile")
    training = training_job(clean, f"{out}/training")
    return ReportRun(clean, manifest, summary, moments, training)
