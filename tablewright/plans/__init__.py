"""End-to-end batch jobs and reports, one module per data domain."""
