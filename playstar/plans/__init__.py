"""Jobs and reports: each public function takes (spark, folder) or DataFrames and returns a DataFrame."""
