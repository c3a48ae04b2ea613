"""The persisted star schema and gold tables, and the jobs that load, validate and publish them."""
