"""Writers of the job outputs: CSV exports, the state file, the mentions table."""
