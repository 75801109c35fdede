"""The daily job, backfills and the named jobs that compose the operators over stored tables."""
