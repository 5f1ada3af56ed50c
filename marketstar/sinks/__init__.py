"""Writers: the stored warehouse, stored report tables and CSV exports."""
