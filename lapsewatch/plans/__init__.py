"""Multi-step jobs: weekly history, report runs, snapshots and backfills."""
