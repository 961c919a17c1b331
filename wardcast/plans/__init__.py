"""End-to-end pipelines that compose operators, from source tables to persisted results."""
