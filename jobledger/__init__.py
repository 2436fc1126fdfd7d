"""Work-order profitability analytics on Spark.

Field-service jobs arrive as four exports: work orders, and their labor, material and
travel lines. The package computes what each job earned, enriches the orders for
analysis, answers the service's list/detail/KPI/closure questions, audits data quality
and finds revenue leaks. Every transformation is a DataFrame-to-DataFrame function built
from Spark's own expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
