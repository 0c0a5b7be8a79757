"""Jobs over stored tables: one function per report, check, load or update, taking a Spark session and a table folder."""
