-- One row per distinct report row, NULL equal to NULL.
SELECT DISTINCT * FROM position_reports
