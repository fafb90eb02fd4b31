"""Composite dataflows: cleaning chain, report set, SQL reports and the batch jobs."""
