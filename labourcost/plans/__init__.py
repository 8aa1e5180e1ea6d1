"""The payroll jobs: full refresh, strict full refresh, upsert from export files,
staging load and incremental refresh."""
