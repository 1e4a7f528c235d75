"""End-to-end batch jobs that read inputs and persist their results."""
