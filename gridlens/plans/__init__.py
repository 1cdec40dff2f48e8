"""Multi-step jobs: idempotent loads into stored tables, maintenance, view publishing, report suites."""
