"""newsdesk: review analytics, rating models, post sentiment, news event coding and
actor discovery as Spark DataFrame jobs.

Every public function takes and returns DataFrames (trainers also return a fitted
model). Jobs that read a folder of Parquet tables take that folder as an argument.
"""

__version__ = "0.1.0"
