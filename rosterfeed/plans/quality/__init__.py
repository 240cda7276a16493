"""Data quality checks for the source tables and the rosters derived from them."""
