"""Batch jobs that load, build, repair and publish the stored tables."""
