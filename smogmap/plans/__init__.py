"""End-to-end jobs: the operators wired to tables, stores and writers."""
