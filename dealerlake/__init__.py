"""dealerlake: Spark jobs that clean, load and report a vehicle dealer's
customer, sales and workshop data.

Layout:
  functions  column builders for the business rules (dates, prices, names)
  operators  reusable DataFrame operators (duplicate flags, membership,
             latest row per key, dense ids, constraints, components)
  sources    readers for the lake tables and the daily address feed files
  sinks      versioned tables with atomic publishing
  plans      the batch jobs: cleaning, marts, feed loads, reports
  streaming  the same jobs fed by Structured Streaming
"""

__version__ = "0.1.0"
