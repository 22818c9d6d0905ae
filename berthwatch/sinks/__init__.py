"""Writers: tables, JDBC, console, CSV exports and the report topic."""
