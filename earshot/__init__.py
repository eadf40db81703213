"""earshot: listening-log analytics on Spark DataFrames.

The package counts plays, builds each artist's audience, compresses audiences
into mergeable 20-slot MinHash signatures, finds artists with similar
audiences (exactly, or estimated from signatures), loads cluster-center
tables and counts words.  Every operator is a function from DataFrames to a
lazy DataFrame made of built-in Spark expressions, so Catalyst plans it and
the caller decides when to run it.

Layout:

* ``earshot.functions``  - column expressions (Java string hash, trimming,
  MinHash slots, tuple-line formats, tokenizing)
* ``earshot.sources``    - readers and parsers for the tables and saved text
  formats, plus the text sink
* ``earshot.operators``  - DataFrame operators (plays, sets, signatures,
  similarity, pairs, centers, words, data quality, sketches)
* ``earshot.plans``      - ready-made reports and batch jobs over a folder of
  tables
* ``earshot.streaming``  - Structured Streaming versions of the counters
"""

__version__ = "0.1.0"
