"""Readers of the warehouse inputs: landing lines and listings, master extracts, run log, JDBC."""
