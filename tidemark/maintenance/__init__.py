"""Table maintenance jobs: setup, repair, history, compaction and retention."""
