"""Turn captured job-site pages into deduplicated, parsed and published tables with Spark."""

__version__ = "0.1.0"
