"""Data quality audits covering fetch results and dropped, nulled, late or missing data."""
