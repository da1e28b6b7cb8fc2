"""Link-graph analytics on Spark.

The package turns wiki dumps into a link graph and scores every page with a
damped random-surfer iteration:

* ``linkrank.functions`` - column expressions (link matching, title
  normalisation, tab-separated line codecs, Java double text form).
* ``linkrank.sources`` - readers and writers for parquet tables, text lines
  and XML page records.
* ``linkrank.operators`` - DataFrame-to-DataFrame transforms: extraction,
  cleaning, degrees, ranking steps, saved-state handling, sketches.
* ``linkrank.plans`` - whole jobs that read paths and write results.
* ``linkrank.streaming`` - Structured Streaming versions of the extraction
  and validation jobs.
"""

DAMPING = 0.85
ITERATIONS = 8
REPORT_FACTOR = 5.0
REPORT_ITERATIONS = (1, 8)
