"""Jobs that write tables: publishing the report, incremental runs, landing
merges, quarantines and audit counts."""
