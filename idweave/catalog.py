"""Catalog of all jobs, keyed by command name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from idweave.jobs import (
    addresses,
    consent,
    consolidation,
    deliveries,
    duplicates,
    extracts,
    fhir,
    quality,
    registry,
    statistics,
    steps,
)
from idweave.streaming import monitoring, patients

MODULES = (
    consolidation,
    addresses,
    consent,
    registry,
    fhir,
    extracts,
    deliveries,
    quality,
    duplicates,
    statistics,
    patients,
    monitoring,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in MODULES for name in module.__all__
}
