"""Reports, defined as logical plans over the three datasets.

Each report has two forms: a DataFrame transformation for use in other jobs, and an entry point named after
the report that takes `(spark, data_dir)` and loads the data itself. Where the result can be expressed in SQL,
a `.sql` file of the same name is stored alongside it (see `staylake.specs`).
"""
