"""Batch jobs that load, publish and maintain the stored tables."""
