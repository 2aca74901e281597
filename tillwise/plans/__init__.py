"""Predefined queries. Each public function takes a SparkSession and an input directory and returns a DataFrame.

Queries run the operators, models and jobs with their default settings. Those that use a warehouse also take its root
directory as `warehouse_dir`. If it is omitted, output tables exist only for the lifetime of the Spark application.
"""
