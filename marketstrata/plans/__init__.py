"""Multi-step jobs: the full build, the daily run and compaction."""
