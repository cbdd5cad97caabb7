"""Idempotent batch jobs that execute the plans and write the results to a lake."""
