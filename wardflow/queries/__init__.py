"""Predefined jobs that run on an extract. Each takes a SparkSession and the extract folder and returns a DataFrame.

Jobs that write tables use a new lakehouse in the shared folder and never modify the extract.
Each job has an equivalent SQL query in a ``.sql`` file of the same name; see ``statements``.
"""
