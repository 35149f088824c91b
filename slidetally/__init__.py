"""Reconcile a catalog of image files with the manifest of assets rendered from them, on Spark."""

from slidetally.operators.backlog import build_backlog
from slidetally.operators.catalog import Catalog
from slidetally.plans.launcher import launch_sheet
from slidetally.sources.sheets import (
    InvalidSheet,
    read_samplesheet,
    validate_samplesheet,
)
from slidetally.sources.tables import Tables, read_catalog

__all__ = [
    "Catalog",
    "InvalidSheet",
    "Tables",
    "build_backlog",
    "launch_sheet",
    "read_catalog",
    "read_samplesheet",
    "validate_samplesheet",
]
