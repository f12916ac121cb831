"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take `output_dir`. Each `x_sql` module holds plain DuckDB SQL reference queries for
module `x`, which the tests compare the job results against.
"""
