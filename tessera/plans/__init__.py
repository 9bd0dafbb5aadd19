"""End-to-end jobs: each public function takes ``(spark, tables_dir)`` plus
keyword parameters and returns its result as a DataFrame."""
