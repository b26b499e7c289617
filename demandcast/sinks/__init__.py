"""Writers: CSV reports, SQL tables and merged tables."""
