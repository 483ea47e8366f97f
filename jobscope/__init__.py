"""jobscope: job-market analytics on Spark.

Turns stored search listings and posting pages into a clean, de-duplicated
postings table, ranks postings against resumes by TF-IDF cosine similarity,
and summarises salary and demand by job, city and map cell.  Every operator
is a plain function over Spark DataFrames or Columns, so Catalyst plans the
whole job and the work runs on the cluster's executors.
"""

__version__ = "0.1.0"
