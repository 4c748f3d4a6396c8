"""Scalar column functions built from Spark expressions."""
