"""shopscope: retail customer analytics as Spark DataFrame jobs.

Orders, order lines, logins, campaign documents and support tickets go in;
top spenders, churn risk, fraud suspects, cross-channel profiles, price
trends and their supporting reports come out.  Every analysis is a function
of DataFrames that returns a lazy DataFrame, so Catalyst plans the whole job
and the caller decides when and where to write it.
"""

__version__ = "0.1.0"
