"""Row rules, derived columns, reports, checks, ride panels, data quality and table maintenance."""
