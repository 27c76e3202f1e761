"""Idempotent batch jobs that compose operators and save their output."""
