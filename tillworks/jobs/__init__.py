"""Batch jobs that compute tables and publish them under a data lake root."""
