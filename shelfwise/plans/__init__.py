"""Queries and jobs over a folder of input tables; each public function takes (spark, tables_dir)."""
