"""Readers and writers. All locations are URIs accessible to Spark."""
