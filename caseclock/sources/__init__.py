"""Sources and sinks: raw extracts, calendars, workbook folders and published tables."""
