"""The jobs and reports.  Each public function takes (spark, table folder) and returns a DataFrame."""
