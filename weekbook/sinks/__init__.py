"""Writers for stored tables and for the spreadsheets that owners receive."""
