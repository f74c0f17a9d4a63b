"""Jobs that build, store and backfill the daily trend reports, plus the legacy versions for comparison."""
