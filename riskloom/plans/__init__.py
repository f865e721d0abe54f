"""Credit-scoring jobs that apply the operators to the lender's tables.

Each job is a function that takes a SparkSession and the directory containing the source tables.
Jobs that write output also take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. If a job can be expressed in plain SQL, an equivalent `.sql` file of the
same name is stored next to its code.
"""
