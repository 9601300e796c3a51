"""Sources and sinks: season tables, CSV extracts and spreadsheet workbooks."""
