"""churnwise: customer-retention analytics on Spark.

Lands and conforms customer, payment, session and support-ticket feeds,
rolls them up into per-customer churn signals, scores and bands churn risk,
prices the revenue at stake, queues retention actions without repeating
open ones, escalates urgent tickets and audits customer changes, in batch
or with Structured Streaming.
"""

__version__ = "0.5.0"
