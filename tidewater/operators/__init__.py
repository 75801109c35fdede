"""DataFrame -> DataFrame operators: quality, deduplication, master, metrics, run-log reports."""
