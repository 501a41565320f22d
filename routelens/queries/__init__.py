"""Built-in queries. Each takes a session and a dataset, or the path of a dataset folder, and returns a DataFrame.

Queries pass the dataset's tables to the operators and jobs. Those that run a job do so in a new scratch
location and return its output. Where a query can be expressed in SQL, `sql/NAME.sql` holds a reference
implementation, and the tests compare the two.
"""
