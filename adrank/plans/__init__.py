"""Query plans: each public function takes (spark, tables_dir) and returns a lazy DataFrame."""
