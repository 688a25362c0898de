"""Market feed readers and storage for the jobs' output tables."""
