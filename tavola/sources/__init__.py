"""Sources and sinks: raw till feed, CSV exports, spreadsheet workbooks, the sales table."""
